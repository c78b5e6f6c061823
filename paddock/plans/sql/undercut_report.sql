WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
stored AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
cuts AS (SELECT DISTINCT * FROM stored WHERE lap IS NOT NULL),
placed AS (
  SELECT c.race_id, c.driver_id, c.lap AS a, max(l.lap) AS r, arg_max(l.position, l.lap) AS p
  FROM cuts c JOIN laps l ON l.race_id = c.race_id AND l.driver_id = c.driver_id AND l.lap < c.lap AND l.position IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT s.race_id, s.driver_id, s.a, l.driver_id AS rival_id,
         (SELECT min(c.lap) FROM cuts c WHERE c.race_id = s.race_id AND c.driver_id = l.driver_id AND c.lap >= s.a) AS b
  FROM placed s JOIN laps l ON l.race_id = s.race_id AND l.lap = s.r AND l.position = s.p - 1),
first_stops AS (
  SELECT * FROM pairs p WHERE b > a AND NOT EXISTS (
    SELECT 1 FROM cuts c WHERE c.race_id = p.race_id AND c.driver_id = p.driver_id AND c.lap BETWEEN p.a + 1 AND p.b)),
compared AS (
  SELECT f.race_id, f.driver_id, f.a, f.rival_id, min(x.lap) AS lap, arg_min(x.position < y.position, x.lap) AS gained
  FROM first_stops f
  JOIN laps x ON x.race_id = f.race_id AND x.driver_id = f.driver_id AND x.lap > f.b AND x.position IS NOT NULL
  JOIN laps y ON y.race_id = f.race_id AND y.driver_id = f.rival_id AND y.lap = x.lap AND y.position IS NOT NULL
  GROUP BY ALL)
SELECT f.race_id, f.driver_id, f.a AS stop_lap, f.rival_id, f.b AS rival_stop_lap, c.lap AS compared_lap, c.gained
FROM first_stops f LEFT JOIN compared c USING (race_id, driver_id, a, rival_id)
