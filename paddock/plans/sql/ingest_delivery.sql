WITH dd AS (SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION SELECT file_date FROM races UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying)),
res_clean AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         NULLIF(positionText, '\N') AS position_text, positionOrder AS position_order, points, laps,
         NULLIF(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
         NULLIF(fastestLapTime, '\N') AS fastest_lap_time,
         CASE WHEN regexp_matches(trim(fastestLapSpeed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END AS fastest_lap_speed,
         statusId AS status_id, file_date
  FROM results
  WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL),
res_dedup AS (
  SELECT * FROM res_clean
  QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id) = 1)
SELECT 'circuits' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits WHERE file_date <= (SELECT d FROM dd))) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'races' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM races WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM dd))) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'constructors' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM dd))) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'drivers' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM dd))) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'results' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM results WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM res_dedup WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'pit_stops' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM pit_stops WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'lap_times' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM lap_times WHERE file_date <= (SELECT d FROM dd)
   QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
UNION ALL
SELECT 'qualifying' AS feed, (SELECT d FROM dd) AS file_date,
       CAST((SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_delivered,
       CAST((SELECT count(*) FROM (SELECT file_date FROM qualifying WHERE file_date <= (SELECT d FROM dd) AND raceId IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1) WHERE file_date = (SELECT d FROM dd)) AS BIGINT) AS rows_stored
