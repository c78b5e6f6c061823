WITH {PRESENTATION_BASE},
{SCORED_FRAGMENT}
SELECT 'race_results' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM race_results
UNION ALL SELECT 'driver_standings', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT race_year, driver_id FROM race_results)
UNION ALL SELECT 'constructor_standings', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT race_year, team FROM race_results)
UNION ALL SELECT 'calculated_race_results', CAST(count(*) AS BIGINT) FROM scored
