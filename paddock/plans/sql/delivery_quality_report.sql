SELECT 'circuits' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE circuitId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN circuitRef = '\N' THEN 1 ELSE 0 END + CASE WHEN name = '\N' THEN 1 ELSE 0 END + CASE WHEN location = '\N' THEN 1 ELSE 0 END + CASE WHEN country = '\N' THEN 1 ELSE 0 END + CASE WHEN url = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM circuits GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM circuits) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'races' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE raceId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN name = '\N' THEN 1 ELSE 0 END + CASE WHEN time = '\N' THEN 1 ELSE 0 END + CASE WHEN url = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM races GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM races) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'constructors' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE constructorId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN constructorRef = '\N' THEN 1 ELSE 0 END + CASE WHEN name = '\N' THEN 1 ELSE 0 END + CASE WHEN nationality = '\N' THEN 1 ELSE 0 END + CASE WHEN url = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM constructors GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM constructors) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'drivers' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE driverId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN driverRef = '\N' THEN 1 ELSE 0 END + CASE WHEN code = '\N' THEN 1 ELSE 0 END + CASE WHEN name.forename = '\N' THEN 1 ELSE 0 END + CASE WHEN name.surname = '\N' THEN 1 ELSE 0 END + CASE WHEN nationality = '\N' THEN 1 ELSE 0 END + CASE WHEN url = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM drivers GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM drivers) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'results' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN positionText = '\N' THEN 1 ELSE 0 END + CASE WHEN time = '\N' THEN 1 ELSE 0 END + CASE WHEN fastestLapTime = '\N' THEN 1 ELSE 0 END + CASE WHEN fastestLapSpeed = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM results GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM results) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'pit_stops' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN time = '\N' THEN 1 ELSE 0 END + CASE WHEN duration = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM pit_stops GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'lap_times' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN time = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM lap_times GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM lap_times) GROUP BY file_date) d
  ON a.file_date = d.file_date
UNION ALL
SELECT 'qualifying' AS feed, a.file_date, a.rows, a.rows - d.n AS repeated_rows, a.null_key_rows, a.escaped_null_cells
FROM (SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE qualifyId IS NULL OR raceId IS NULL) AS BIGINT) AS null_key_rows,
             CAST(sum(CASE WHEN q1 = '\N' THEN 1 ELSE 0 END + CASE WHEN q2 = '\N' THEN 1 ELSE 0 END + CASE WHEN q3 = '\N' THEN 1 ELSE 0 END) AS BIGINT) AS escaped_null_cells
      FROM qualifying GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM qualifying) GROUP BY file_date) d
  ON a.file_date = d.file_date
