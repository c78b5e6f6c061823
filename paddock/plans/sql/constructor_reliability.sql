WITH {PRESENTATION_BASE}
SELECT race_year, team, CAST(count(*) AS BIGINT) AS starts, CAST(count(position) AS BIGINT) AS classified,
       CAST(count(*) - count(position) AS BIGINT) AS unclassified,
       (count(*) - count(position)) / count(*)::DOUBLE AS unclassified_share
FROM race_results GROUP BY race_year, team
