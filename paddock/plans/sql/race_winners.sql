WITH {PRESENTATION_BASE}
SELECT race_id, race_year, race_name, driver_id, driver_name, team, points
FROM race_results WHERE position = 1
