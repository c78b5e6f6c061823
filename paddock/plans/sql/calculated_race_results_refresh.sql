WITH {SCORED_BASE}
SELECT race_year, team, driver_id, driver_name, race_id, position, points, calculated_points, updated
FROM scored
