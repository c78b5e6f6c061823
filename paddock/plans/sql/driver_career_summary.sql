WITH {PRESENTATION_BASE}
SELECT driver_id, arg_max({'n': driver_name}, race_id).n AS driver_name,
       min(race_year) AS first_year, max(race_year) AS last_year,
       CAST(count(DISTINCT race_year) AS BIGINT) AS seasons, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(sum(points) AS DOUBLE) AS total_points
FROM race_results GROUP BY driver_id
