WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
best AS (SELECT race_id, min(milliseconds) AS ms FROM laps GROUP BY race_id)
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, l.time
FROM laps l JOIN best b ON b.race_id = l.race_id AND l.milliseconds = b.ms
