WITH {PRESENTATION_BASE},
cars AS (SELECT race_id, race_year, team, driver_id, position FROM race_results
         WHERE team IS NOT NULL AND position IS NOT NULL)
SELECT a.race_year, a.team, a.driver_id AS driver_a, b.driver_id AS driver_b,
       CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE a.position < b.position) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.position < a.position) AS BIGINT) AS b_ahead
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.team = b.team AND a.driver_id < b.driver_id
GROUP BY 1, 2, 3, 4
