WITH {SCORED_BASE},
g AS (
  SELECT driver_id, arg_max({'n': driver_name}, race_id).n AS driver_name,
         CAST(count(*) AS BIGINT) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored GROUP BY driver_id HAVING count(*) >= 50),
m AS (SELECT *, ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points FROM g)
SELECT driver_id, driver_name, total_races, total_points, avg_points,
       CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM m
