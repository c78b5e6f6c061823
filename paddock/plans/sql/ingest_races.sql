SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, NULLIF(name, '\N') AS name,
       date, CASE WHEN time = '\N' OR time = '' THEN NULL ELSE time END AS time,
       CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
            THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp,
       file_date
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
