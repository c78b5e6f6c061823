WITH {SCORED_BASE},
g AS (
  SELECT team AS team_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored GROUP BY team HAVING count(*) >= 100),
m AS (SELECT *, ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points FROM g)
SELECT team_name, total_races, total_points, avg_points,
       CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM m
