"""Points and wins by season, team and driver, with all subtotals in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.tables import temp_view

# grouping_id has a bit for each column that a row is not grouped by, so it tells a subtotal from a real NULL.
POINTS_BREAKDOWN = """
WITH totals AS (
  SELECT CASE grouping_id(race_year, team, driver_id) WHEN 0 THEN 'driver' WHEN 1 THEN 'team' WHEN 3 THEN 'season' ELSE 'all' END AS level,
         race_year, team, driver_id, count(DISTINCT race_id) AS races, count_if(position = 1) AS wins,
         coalesce(sum(CAST(points AS DOUBLE)), 0) AS total_points
  FROM {results}
  GROUP BY GROUPING SETS ((race_year, team, driver_id), (race_year, team), (race_year), ()))
SELECT *, CASE WHEN level <> 'all' THEN try_divide(total_points, sum(total_points) OVER (
         PARTITION BY level, CASE WHEN level <> 'season' THEN race_year END, CASE WHEN level = 'driver' THEN team END)) END AS share
FROM totals
"""


def points_breakdown(race_results: DataFrame) -> DataFrame:
    """One row per driver in a team, team in a season, season, and for all; `level` says which.

    `share` is the part of the points of the group one level up, NULL if that has none.
    A season or team that is NULL itself is a group of its own.
    """
    temp_view(race_results, "points_breakdown_results")
    totals = race_results.sparkSession.sql(POINTS_BREAKDOWN.replace("{results}", "points_breakdown_results"))
    race_results.sparkSession.catalog.dropTempView("points_breakdown_results")
    return totals
