WITH {PRESENTATION_BASE},
agg AS (
  SELECT race_year, driver_id,
         arg_max({'n': driver_name, 'c': driver_nationality}, race_id) AS d,
         CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY race_year, driver_id)
SELECT race_year, driver_id, d.n AS driver_name, d.c AS driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg
