WITH {PRESENTATION_BASE},
{SCORED_FRAGMENT},
dd AS (SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION SELECT file_date FROM races UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying))
SELECT 'processed' AS layer, 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits WHERE file_date <= (SELECT d FROM dd)))
UNION ALL
SELECT 'processed' AS layer, 'races' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM dd)))
UNION ALL
SELECT 'processed' AS layer, 'constructors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM dd)))
UNION ALL
SELECT 'processed' AS layer, 'drivers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM dd)))
UNION ALL
SELECT 'processed' AS layer, 'results' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM res_dedup WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1)
UNION ALL
SELECT 'processed' AS layer, 'pit_stops' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM pit_stops WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)
UNION ALL
SELECT 'processed' AS layer, 'lap_times' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM lap_times WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
UNION ALL
SELECT 'processed' AS layer, 'qualifying' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT file_date FROM qualifying WHERE file_date <= (SELECT d FROM dd) AND raceId IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1)
UNION ALL
SELECT 'presentation', 'race_results', CAST(count(*) AS BIGINT) FROM race_results
UNION ALL SELECT 'presentation', 'driver_standings', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT race_year, driver_id FROM race_results)
UNION ALL SELECT 'presentation', 'constructor_standings', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT race_year, team FROM race_results)
UNION ALL SELECT 'presentation', 'calculated_race_results', CAST(count(*) AS BIGINT) FROM scored
