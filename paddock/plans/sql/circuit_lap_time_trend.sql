WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
cur AS (SELECT raceId, circuitId, year FROM races
        WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT max(file_date) FROM lap_times))),
j AS (SELECT c.circuitId AS circuit_id, c.year AS race_year, l.race_id, l.milliseconds
      FROM laps l JOIN cur c ON c.raceId = l.race_id WHERE l.milliseconds IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY circuit_id, race_year ORDER BY milliseconds) AS rn,
             count(*) OVER (PARTITION BY circuit_id, race_year) AS n FROM j)
SELECT circuit_id, race_year, CAST(count(DISTINCT race_id) AS BIGINT) AS races, CAST(count(*) AS BIGINT) AS laps,
       min(milliseconds) AS fastest_ms,
       CAST(min(milliseconds) FILTER (WHERE rn * 2 >= n) AS INTEGER) AS median_ms
FROM r GROUP BY 1, 2
