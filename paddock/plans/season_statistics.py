"""Each driver's season in figures, answered from the published SQL tables of both layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DRIVER_SEASONS = """
WITH seasons AS (SELECT DISTINCT race_id, race_year FROM {processed}.races),
counted AS (
  SELECT race_year, driver_id, count(*) AS podiums, 0 AS poles, 0 AS laps, 0 AS pit_stops
  FROM {presentation}.race_results WHERE position BETWEEN 1 AND 3 GROUP BY race_year, driver_id
  UNION ALL
  SELECT race_year, driver_id, 0, count(DISTINCT race_id), 0, 0
  FROM {processed}.qualifying JOIN seasons USING (race_id) WHERE position = 1 GROUP BY race_year, driver_id
  UNION ALL
  SELECT race_year, driver_id, 0, 0, laps, 0
  FROM (SELECT race_id, driver_id, count(*) AS laps FROM {processed}.lap_times GROUP BY race_id, driver_id)
  JOIN seasons USING (race_id)
  UNION ALL
  SELECT race_year, driver_id, 0, 0, 0, stops
  FROM (SELECT race_id, driver_id, count(*) AS stops FROM {processed}.pit_stops GROUP BY race_id, driver_id)
  JOIN seasons USING (race_id)),
totals AS (
  SELECT race_year, driver_id, sum(podiums) AS podiums, sum(poles) AS poles, sum(laps) AS laps, sum(pit_stops) AS pit_stops
  FROM counted GROUP BY race_year, driver_id)
SELECT s.race_year, s.driver_id, s.driver_name, s.rank, s.total_points, s.wins, coalesce(t.podiums, 0) AS podiums,
       coalesce(t.poles, 0) AS poles, coalesce(t.laps, 0) AS laps, coalesce(t.pit_stops, 0) AS pit_stops
FROM {presentation}.driver_standings s
LEFT JOIN totals t ON s.race_year <=> t.race_year AND s.driver_id = t.driver_id
"""


def driver_season_statistics(spark: SparkSession, processed: str, presentation: str) -> DataFrame:
    """Rank, points, wins, podiums, poles, laps and pit stops per season and driver.

    Races that the races table lacks count nowhere; races without a season count
    for a season of their own.
    """
    return spark.sql(DRIVER_SEASONS.replace("{processed}", processed).replace("{presentation}", presentation))
