"""Competition ranks (ties share a rank, the next rank skips: 1, 1, 3)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, part, order, name: str = "rank") -> DataFrame:
    """Rank rows inside each `part` group by the `order` columns (all descending).

    Used after aggregation, where a group (a season) holds one row per
    competitor, so each window partition is small.
    """
    w = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(name, F.rank().over(w).cast("int"))


def rank_overall(df: DataFrame, value: str, name: str, bounded_values: bool = True) -> DataFrame:
    """Rank all rows by `value` descending, without gathering the rows in one task.

    The rank of a row is 1 plus the number of rows with a strictly greater value.
    Rows are first counted per distinct value (a partial aggregation); only those
    counts are ordered in a single window. For rounded mean scores the distinct
    values are bounded (two decimals between 1 and 10: at most 901), so the
    counts table is tiny and broadcast back to the rows. Pass
    `bounded_values=False` for values without such a bound; the join strategy
    is then left to adaptive execution.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
                          .cast("int").alias(name))
    side = F.broadcast(ranks) if bounded_values else ranks
    return df.join(side, value, "left").select(*df.columns, name)


def top_k_with_ties(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked `k` or better; a tie at rank k keeps every tied row."""
    return df.where(F.col(rank_col) <= F.lit(k))
