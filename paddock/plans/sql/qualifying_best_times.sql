WITH q AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         NULLIF(q1, '\N') AS q1, NULLIF(q2, '\N') AS q2, NULLIF(q3, '\N') AS q3
  FROM qualifying WHERE raceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1)
SELECT qualify_id, race_id, driver_id,
       CAST(least(CASE WHEN regexp_matches(q1, '^([0-9]+:)?[0-9]+\.[0-9]{3}$')
            AND CAST(regexp_extract(q1, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) < 60
       THEN CAST(coalesce(TRY_CAST(regexp_extract(q1, '^([0-9]+):', 1) AS BIGINT), 0) * 60000
            + CAST(regexp_extract(q1, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) * 1000
            + CAST(regexp_extract(q1, '\.([0-9]{3})$', 1) AS BIGINT) AS INTEGER) END, CASE WHEN regexp_matches(q2, '^([0-9]+:)?[0-9]+\.[0-9]{3}$')
            AND CAST(regexp_extract(q2, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) < 60
       THEN CAST(coalesce(TRY_CAST(regexp_extract(q2, '^([0-9]+):', 1) AS BIGINT), 0) * 60000
            + CAST(regexp_extract(q2, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) * 1000
            + CAST(regexp_extract(q2, '\.([0-9]{3})$', 1) AS BIGINT) AS INTEGER) END, CASE WHEN regexp_matches(q3, '^([0-9]+:)?[0-9]+\.[0-9]{3}$')
            AND CAST(regexp_extract(q3, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) < 60
       THEN CAST(coalesce(TRY_CAST(regexp_extract(q3, '^([0-9]+):', 1) AS BIGINT), 0) * 60000
            + CAST(regexp_extract(q3, '([0-9]+)\.[0-9]{3}$', 1) AS BIGINT) * 1000
            + CAST(regexp_extract(q3, '\.([0-9]{3})$', 1) AS BIGINT) AS INTEGER) END) AS INTEGER) AS best_ms
FROM q
