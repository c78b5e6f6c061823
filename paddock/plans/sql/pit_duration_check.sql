WITH stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, NULLIF(time, '\N') AS time,
         NULLIF(duration, '\N') AS duration, milliseconds, file_date
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
p AS (SELECT *, CASE WHEN regexp_matches(duration, '^([0-9]+:)?[0-9]+\.[0-9]{3}$')
            AND CAST(regexp_extract(duration, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) < 60
       THEN CAST(coalesce(TRY_CAST(regexp_extract(duration, '^([0-9]+):', 1) AS BIGINT), 0) * 60000
            + CAST(regexp_extract(duration, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) * 1000
            + CAST(regexp_extract(duration, '\.([0-9]{3})$', 1) AS BIGINT) AS INTEGER) END AS parsed_ms FROM stops)
SELECT race_id, driver_id, stop, duration, milliseconds, parsed_ms FROM p
WHERE parsed_ms IS NULL OR milliseconds IS NULL OR parsed_ms <> milliseconds
