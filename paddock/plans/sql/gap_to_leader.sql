WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
e AS (
  SELECT race_id, driver_id, lap,
         (SELECT CASE WHEN count(*) FILTER (WHERE p.milliseconds IS NOT NULL) = l.lap
                      THEN sum(p.milliseconds) END
          FROM laps p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id
            AND p.lap BETWEEN 1 AND l.lap) AS elapsed
  FROM laps l)
SELECT race_id, driver_id, lap,
       CAST(elapsed - min(elapsed) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM e
