WITH {PRESENTATION_BASE},
cur AS (SELECT raceId, date FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM lr))),
dated AS (SELECT rr.race_year, rr.driver_id, rr.points, rr.position, c.date
          FROM race_results rr JOIN cur c ON c.raceId = rr.race_id),
days AS (SELECT DISTINCT race_year, date AS as_of FROM dated),
grid AS (
  SELECT d.race_year, d.as_of, x.driver_id,
         CAST(sum(x.points) AS DOUBLE) AS points_to_date,
         CAST(count(*) FILTER (WHERE x.position = 1) AS BIGINT) AS wins_to_date
  FROM days d JOIN dated x ON x.race_year = d.race_year AND x.date <= d.as_of
  GROUP BY 1, 2, 3)
SELECT race_year, as_of, driver_id, points_to_date, wins_to_date,
       CAST(rank() OVER (PARTITION BY race_year, as_of ORDER BY points_to_date DESC NULLS LAST, wins_to_date DESC) AS INTEGER) AS rank
FROM grid
