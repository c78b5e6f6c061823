"""Dominance reports over scored top-ten finishes.

A report groups scored finishes by a competitor column, keeps groups with a
minimum number of finishes (after any season filter), and reports the count,
the summed position score and its mean rounded half up to two decimals. Ranked
variants add a competition rank on the rounded mean; the yearly variants break
the all-time leaders down by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import rounded_mean
from paddock.operators.ranking import rank_overall, top_k_with_ties

# Era presets. The earlier team era ends in 2011 and so overlaps the later one by
# a season; the driver eras do not overlap.
DRIVER_ERAS = {"2011_2020": (2011, 2020), "2001_2010": (2001, 2010)}
TEAM_ERAS = {"2011_2020": (2011, 2020), "2001_2011": (2001, 2011)}
DRIVER_MIN_FINISHES = 50
TEAM_MIN_FINISHES = 100


def _stats(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("total_races"),
                   F.sum("calculated_points").cast("bigint").alias("total_points"))
              .withColumn("avg_points", rounded_mean("total_points", "total_races")))


def dominance(crr: DataFrame, by: str, out_name: str, min_finishes: int,
              years: tuple | None = None) -> DataFrame:
    """Groups of at least `min_finishes` finishes by `by`, best rounded mean first.

    The season filter applies before the minimum count.
    """
    if years is not None:
        crr = crr.where(F.col("race_year").between(years[0], years[1]))
    g = _stats(crr, [by]).where(F.col("total_races") >= min_finishes)
    return (g.select(F.col(by).alias(out_name), "total_races", "total_points", "avg_points")
             .orderBy(F.col("avg_points").desc_nulls_last(), F.col(out_name).asc_nulls_last()))


def dominant_drivers(crr: DataFrame, years: tuple | None = None,
                     min_finishes: int = DRIVER_MIN_FINISHES) -> DataFrame:
    return dominance(crr, "driver_name", "driver_name", min_finishes, years)


def dominant_teams(crr: DataFrame, years: tuple | None = None,
                   min_finishes: int = TEAM_MIN_FINISHES) -> DataFrame:
    return dominance(crr, "team", "team_name", min_finishes, years)


def ranked(report: DataFrame, rank_name: str) -> DataFrame:
    """A report plus its competition rank on the rounded mean."""
    return rank_overall(report, "avg_points", rank_name)


def ranked_drivers(crr: DataFrame) -> DataFrame:
    return ranked(dominant_drivers(crr), "driver_rank")


def ranked_teams(crr: DataFrame) -> DataFrame:
    return ranked(dominant_teams(crr), "team_rank")


def dominant_drivers_by_id(crr: DataFrame, min_finishes: int = DRIVER_MIN_FINISHES) -> DataFrame:
    """Dominance grouped by driver id, so namesakes stay apart; the name is the latest race's."""
    g = (crr.groupBy("driver_id")
            .agg(F.max_by("driver_name", "race_id").alias("driver_name"),
                 F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"))
            .where(F.col("total_races") >= min_finishes)
            .withColumn("avg_points", rounded_mean("total_points", "total_races")))
    return ranked(g.select("driver_id", "driver_name", "total_races", "total_points", "avg_points"),
                  "driver_rank")


def leaders_by_year(crr: DataFrame, leaders: DataFrame, by: str, out_name: str) -> DataFrame:
    """Season-by-season figures of the given leaders, with no yearly minimum.

    Sorted by season, best mean first, then name; a missing season sorts last.
    """
    # Ties at rank k can admit any number of leaders, so the join strategy is left
    # to adaptive execution, which broadcasts only when the measured side is small.
    keep = crr.join(leaders.select(F.col(out_name).alias(by)), by, "left_semi")
    g = _stats(keep, ["race_year", by])
    return (g.select("race_year", F.col(by).alias(out_name), "total_races", "total_points",
                     "avg_points")
             .orderBy(F.col("race_year").asc_nulls_last(), F.col("avg_points").desc_nulls_last(),
                      F.col(out_name).asc_nulls_last()))


def top_drivers_by_year(crr: DataFrame, k: int = 10) -> DataFrame:
    """Yearly figures of the all-time top `k` drivers, every tie at rank k included."""
    leaders = top_k_with_ties(ranked_drivers(crr), "driver_rank", k)
    return leaders_by_year(crr, leaders, "driver_name", "driver_name")


def top_teams_by_year(crr: DataFrame, k: int = 5) -> DataFrame:
    """Yearly figures of the all-time top `k` teams, every tie at rank k included."""
    leaders = top_k_with_ties(ranked_teams(crr), "team_rank", k)
    return leaders_by_year(crr, leaders, "team", "team_name")


# The stored views, written in SQL over a registered scored-finishes table. The
# rank counts rows with a strictly better rounded mean, so only the distinct
# means (at most 901) pass through the single ordered window.
RANKED_VIEW_SQL = """
WITH g AS (
  SELECT {by} AS {out}, count(*) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points,
         CAST((CAST(sum(calculated_points) AS BIGINT) * 200 + count(*)) div (2 * count(*)) AS DOUBLE)
           / 100 AS avg_points
  FROM {source}
  GROUP BY {by}
  HAVING count(*) >= {min_finishes}
), c AS (
  SELECT avg_points, count(*) AS n FROM g GROUP BY avg_points
), r AS (
  SELECT avg_points,
         CAST(1 + coalesce(sum(n) OVER (ORDER BY avg_points DESC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS INT) AS {rank}
  FROM c
)
SELECT g.{out}, g.total_races, g.total_points, g.avg_points, r.{rank}
FROM g JOIN r ON g.avg_points = r.avg_points
"""


def create_ranked_views(spark: SparkSession, source: str, database: str = "presentation") -> None:
    """Save `v_dominant_drivers` and `v_dominant_teams` as views over `source`.

    `source` is a table name or a path relation such as parquet.`/path`; the
    views are evaluated again on every read, so they follow later refreshes.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, by, out, rank, n in (
            ("v_dominant_drivers", "driver_name", "driver_name", "driver_rank", DRIVER_MIN_FINISHES),
            ("v_dominant_teams", "team", "team_name", "team_rank", TEAM_MIN_FINISHES)):
        q = RANKED_VIEW_SQL.format(by=by, out=out, rank=rank, source=source, min_finishes=n)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {q}")
