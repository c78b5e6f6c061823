WITH {RESULTS_BASE}
SELECT result_id, race_id, driver_id, grid, position, CAST(grid - position AS INTEGER) AS gained
FROM res_state WHERE grid > 0 AND position IS NOT NULL
