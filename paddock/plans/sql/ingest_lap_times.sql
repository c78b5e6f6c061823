SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
FROM lap_times
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
