WITH {PRESENTATION_BASE}
SELECT race_year, lower(regexp_replace(driver_nationality, '^\s+|\s+$', '', 'g')) AS nationality,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers, CAST(sum(points) AS DOUBLE) AS total_points
FROM race_results GROUP BY 1, 2
