WITH {RESULTS_BASE},
latest AS (SELECT race_id, max(file_date) AS f FROM res_dedup GROUP BY race_id)
SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.number, r.grid, r.position,
       r.position_text, r.position_order, r.points, r.laps, r.time, r.milliseconds, r.fastest_lap,
       r.rank, r.fastest_lap_time, r.fastest_lap_speed, r.file_date
FROM res_dedup r JOIN latest l ON l.race_id = r.race_id AND l.f = r.file_date
