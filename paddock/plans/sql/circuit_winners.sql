WITH {RESULTS_BASE},
cur AS (SELECT raceId, circuitId FROM races
        WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM lr)))
SELECT c.circuitId AS circuit_id, r.driver_id, CAST(count(*) AS BIGINT) AS wins
FROM res_state r JOIN cur c ON c.raceId = r.race_id WHERE r.position = 1 GROUP BY 1, 2
