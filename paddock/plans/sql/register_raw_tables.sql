SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuits
UNION ALL
SELECT 'races' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM races
UNION ALL
SELECT 'constructors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM drivers
UNION ALL
SELECT 'results' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM results
UNION ALL
SELECT 'pit_stops' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pit_stops
UNION ALL
SELECT 'lap_times' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM lap_times
UNION ALL
SELECT 'qualifying' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM qualifying
