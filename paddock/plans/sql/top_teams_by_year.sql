WITH {SCORED_BASE},
g AS (
  SELECT team, count(*) AS total_races, sum(calculated_points) AS total_points
  FROM scored GROUP BY team HAVING count(*) >= 100),
m AS (SELECT *, ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points FROM g),
k AS (SELECT team FROM (SELECT team, rank() OVER (ORDER BY avg_points DESC) AS rk FROM m) WHERE rk <= 5),
y AS (
  SELECT race_year, team AS team_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored WHERE team IN (SELECT team FROM k) GROUP BY race_year, team)
SELECT race_year, team_name, total_races, total_points,
       ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points
FROM y ORDER BY race_year, avg_points DESC, team_name
