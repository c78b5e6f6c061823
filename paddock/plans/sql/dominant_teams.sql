WITH {SCORED_BASE},
g AS (
  SELECT team AS team_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored  GROUP BY team HAVING count(*) >= 100)
SELECT team_name, total_races, total_points,
       ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points
FROM g ORDER BY avg_points DESC, team_name NULLS LAST
