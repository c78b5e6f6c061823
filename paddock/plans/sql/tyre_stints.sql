WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1), stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, NULLIF(time, '\N') AS time,
         NULLIF(duration, '\N') AS duration, milliseconds, file_date
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
last AS (SELECT race_id, driver_id, max(lap) AS last FROM laps GROUP BY 1, 2),
ends AS (
  SELECT DISTINCT s.race_id, s.driver_id, s.lap AS end_lap FROM stops s
  JOIN last l ON l.race_id = s.race_id AND l.driver_id = s.driver_id
  WHERE s.lap BETWEEN 1 AND l.last - 1
  UNION
  SELECT race_id, driver_id, last FROM last WHERE last >= 1),
s AS (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) AS stint,
             lag(end_lap, 1, 0) OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) AS prev FROM ends)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, CAST(prev + 1 AS INTEGER) AS first_lap,
       CAST(end_lap AS INTEGER) AS last_lap, CAST(end_lap - prev AS INTEGER) AS laps
FROM s
