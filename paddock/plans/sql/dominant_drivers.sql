WITH {SCORED_BASE},
g AS (
  SELECT driver_name AS driver_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored  GROUP BY driver_name HAVING count(*) >= 50)
SELECT driver_name, total_races, total_points,
       ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points
FROM g ORDER BY avg_points DESC, driver_name NULLS LAST
