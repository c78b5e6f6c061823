SELECT raceId AS race_id, driverId AS driver_id, stop, lap, NULLIF(time, '\N') AS time,
       NULLIF(duration, '\N') AS duration, milliseconds, file_date
FROM pit_stops
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
