WITH {SCORED_BASE},
g AS (
  SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points
  FROM scored GROUP BY driver_name HAVING count(*) >= 50),
m AS (SELECT *, ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points FROM g),
k AS (SELECT driver_name FROM (SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS rk FROM m) WHERE rk <= 10),
y AS (
  SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points
  FROM scored WHERE driver_name IN (SELECT driver_name FROM k) GROUP BY race_year, driver_name)
SELECT race_year, driver_name, total_races, total_points,
       ((200 * total_points + total_races) // (2 * total_races)) / 100::DOUBLE AS avg_points
FROM y ORDER BY race_year, avg_points DESC, driver_name
