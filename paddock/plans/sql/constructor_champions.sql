WITH {PRESENTATION_BASE},
agg AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY race_year, team),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS rk
  FROM agg)
SELECT race_year, team, total_points, wins FROM ranked WHERE rk = 1
