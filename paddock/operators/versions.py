"""Choosing one version of a keyed row among deliveries and snapshots.

All choices are aggregations (`min_by` / `max_by` over a struct of the row), not
windows: the map side combines repeats before the shuffle, so a key that holds a
large share of the rows, or a pile of exact copies, never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys, order: str, how: str) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    agg = F.min_by(row, F.col(order)) if how == "min" else F.max_by(row, F.col(order))
    return (df.groupBy(*keys).agg(agg.alias("_row"))
              .select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])
              .select(*df.columns))


def dedupe_lowest(df: DataFrame, keys, order: str) -> DataFrame:
    """One row per `keys`: the one with the lowest `order` (exact repeats collapse)."""
    return _pick(df, list(keys), order, "min")


def latest_per_key(df: DataFrame, keys, order: str = "file_date") -> DataFrame:
    """One row per `keys`: the one from the latest delivery.

    Rows equal in key and delivery are copies, so any of them may be kept.
    """
    return _pick(df, list(keys), order, "max")


def delivery_dates(df: DataFrame, upto: str | None = None) -> DataFrame:
    """Distinct delivery dates of a feed, optionally up to a date."""
    d = df.select("file_date")
    if upto is not None:
        d = d.where(F.col("file_date") <= F.lit(upto))
    return d.distinct()


def snapshot_dates(feeds: dict, upto: str | None = None) -> dict:
    """Distinct delivery dates of several snapshot feeds, in one job.

    Snapshots are resent whole a few times a year, so these lists are bounded
    by the calendar and small enough to hold on the driver.
    """
    parts = None
    for name, df in feeds.items():
        d = df.select(F.lit(name).alias("feed"), "file_date")
        if upto is not None:
            d = d.where(F.col("file_date") <= F.lit(upto))
        d = d.distinct()
        parts = d if parts is None else parts.unionByName(d)
    out = {name: [] for name in feeds}
    for r in parts.collect():
        out[r["feed"]].append(r["file_date"])
    return {k: sorted(v) for k, v in out.items()}


def asof_date(col: str, dates: list[str]):
    """The greatest of `dates` on or before the value of `col` (NULL if none), as an expression.

    A CASE chain over a short, calendar-bounded list replaces a join with a
    date map: no shuffle and no broadcast.
    """
    expr = F.lit(None).cast("string")
    for d in sorted(dates):
        expr = F.when(F.col(col) >= F.lit(d), F.lit(d)).otherwise(expr)
    return expr


def snapshot_date_at(df: DataFrame, upto: str) -> str | None:
    """The greatest delivery date of a snapshot feed on or before `upto`."""
    row = df.where(F.col("file_date") <= F.lit(upto)).agg(F.max("file_date")).first()
    return row[0] if row else None


def current_snapshot(df: DataFrame, upto: str) -> DataFrame:
    """The rows of the snapshot current at `upto`: its latest delivery up to then."""
    d = snapshot_date_at(df, upto)
    if d is None:
        return df.where(F.lit(False))
    return df.where(F.col("file_date") == F.lit(d))


def latest_date(df: DataFrame) -> str | None:
    """The greatest delivery date in a feed."""
    return df.agg(F.max("file_date")).first()[0]
