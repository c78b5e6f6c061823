WITH {PRESENTATION_BASE}
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_id, driver_name,
       driver_number, driver_nationality, team, grid, fastest_lap, time AS race_time, points, position,
       file_date
FROM race_results
