WITH {RESULTS_BASE}
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
       position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time,
       fastest_lap_speed, file_date
FROM res_state
