WITH stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, NULLIF(time, '\N') AS time,
         NULLIF(duration, '\N') AS duration, milliseconds, file_date
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms
FROM stops GROUP BY 1, 2
