WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps_led FROM laps WHERE position = 1 GROUP BY 1, 2
