WITH {RESULTS_BASE},
cur AS (SELECT raceId, year FROM races
        WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM lr)))
SELECT c.year AS race_year, r.driver_id, CAST(count(*) AS BIGINT) AS starts,
       avg(CASE WHEN r.grid > 0 THEN r.grid END) AS mean_grid, avg(r.position) AS mean_finish,
       CAST(count(*) FILTER (WHERE r.grid BETWEEN 1 AND 10) AS BIGINT) AS top_ten_starts,
       CAST(count(*) FILTER (WHERE r.grid BETWEEN 1 AND 10 AND r.position BETWEEN 1 AND 10) AS BIGINT) AS top_ten_kept
FROM res_state r JOIN cur c ON c.raceId = r.race_id GROUP BY 1, 2
