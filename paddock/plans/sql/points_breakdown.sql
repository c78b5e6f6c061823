WITH {PRESENTATION_BASE},
r AS (SELECT race_year, team, driver_id, race_id, position, coalesce(CAST(points AS DOUBLE), 0) AS points FROM race_results),
d AS (SELECT race_year, team, driver_id, count(DISTINCT race_id) AS races, count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS total_points FROM r GROUP BY ALL),
t AS (SELECT race_year, team, count(DISTINCT race_id) AS races, count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS total_points FROM r GROUP BY ALL),
s AS (SELECT race_year, count(DISTINCT race_id) AS races, count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS total_points FROM r GROUP BY ALL),
a AS (SELECT count(DISTINCT race_id) AS races, count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS total_points FROM r)
SELECT 'driver' AS level, d.*, d.total_points / NULLIF(t.total_points, 0) AS share
FROM d JOIN t ON d.race_year IS NOT DISTINCT FROM t.race_year AND d.team IS NOT DISTINCT FROM t.team
UNION ALL
SELECT 'team', t.race_year, t.team, NULL, t.races, t.wins, t.total_points, t.total_points / NULLIF(s.total_points, 0)
FROM t JOIN s ON t.race_year IS NOT DISTINCT FROM s.race_year
UNION ALL
SELECT 'season', s.race_year, NULL, NULL, s.races, s.wins, s.total_points, s.total_points / NULLIF(a.total_points, 0) FROM s, a
UNION ALL
SELECT 'all', NULL, NULL, NULL, races, wins, coalesce(total_points, 0), NULL FROM a
