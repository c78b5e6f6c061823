"""Data-quality views of the raw feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import feeds as FD
from paddock.feeds import ESCAPED_NULL, Feed
from paddock.plans.processed import clean, usable
from paddock.operators.versions import dedupe_lowest

# Key columns whose NULL makes a delivered row unusable, per feed.
QUALITY_KEYS = {
    "circuits": ("circuitId",), "constructors": ("constructorId",), "drivers": ("driverId",),
    "races": ("raceId",), "results": ("resultId", "raceId", "driverId"),
    "qualifying": ("qualifyId", "raceId"), "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}


def _text_leaves(schema: T.StructType, prefix=""):
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            yield from _text_leaves(f.dataType, name + ".")
        elif isinstance(f.dataType, T.StringType) and name != "file_date":
            yield name


def feed_quality(name: str, raw: DataFrame) -> DataFrame:
    """Rows, exact repeats, rows missing a key and escaped-null text cells per delivery.

    Rows are first grouped by all their columns (copies collapse map-side, so a
    pile of repeats costs little); per-row flags are then weighted by the copy
    count. NULLs compare equal in the grouping, as in SQL DISTINCT.
    """
    cols = raw.columns
    null_key = F.lit(False)
    for k in QUALITY_KEYS[name]:
        null_key = null_key | F.col(k).isNull()
    escaped = [F.when(F.col(c) == F.lit(ESCAPED_NULL), 1).otherwise(0)
               for c in _text_leaves(raw.schema)]
    n_escaped = sum(escaped[1:], escaped[0]) if escaped else F.lit(0)
    groups = (raw.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
              .select("file_date", "_c", null_key.alias("_nk"), n_escaped.alias("_ne")))
    return (groups.groupBy("file_date")
            .agg(F.sum("_c").cast("bigint").alias("rows"),
                 (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 F.sum(F.when(F.col("_nk"), F.col("_c")).otherwise(0)).cast("bigint").alias("null_key_rows"),
                 F.sum(F.col("_ne") * F.col("_c")).cast("bigint").alias("escaped_null_cells"))
            .select(F.lit(name).alias("feed"), "file_date", "rows", "repeated_rows",
                    "null_key_rows", "escaped_null_cells"))


def delivery_quality_report(raws: dict) -> DataFrame:
    """`feed_quality` for every feed, one row per feed and delivery."""
    out = None
    for feed in FD.FEEDS:
        if feed.name in raws:
            q = feed_quality(feed.name, raws[feed.name])
            out = q if out is None else out.unionByName(q)
    return out


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Stored results that inner joins would drop, naming what is missing."""
    r = races.select("race_id", F.lit(True).alias("_r")).distinct()
    d = drivers.select("driver_id", F.lit(True).alias("_d")).distinct()
    c = constructors.select("constructor_id", F.lit(True).alias("_k")).distinct()
    j = (results.select("result_id", "race_id", "driver_id", "constructor_id")
         .join(r, "race_id", "left").join(d, "driver_id", "left").join(c, "constructor_id", "left"))
    missing = F.concat_ws(",", F.when(F.col("_r").isNull(), F.lit("race")),
                          F.when(F.col("_d").isNull(), F.lit("driver")),
                          F.when(F.col("_k").isNull(), F.lit("constructor")))
    return (j.where(F.col("_r").isNull() | F.col("_d").isNull() | F.col("_k").isNull())
            .select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing")))


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Later deliveries that changed a result's position, points, classification or status.

    The classification is compared as delivered, so an escaped null that becomes a real one counts.
    """
    feed: Feed = FD.RESULTS
    cleaned = clean(feed, usable(feed, raw_results), keep=("statusId", "positionText"))
    per = dedupe_lowest(cleaned.select("file_date", "race_id", "driver_id", "result_id", "position",
                                       "points", F.col("positionText").alias("position_text"),
                                       F.col("statusId").alias("status_id")),
                        ["file_date", "race_id", "driver_id"], "result_id")
    w = Window.partitionBy("result_id", "race_id").orderBy("file_date")
    prev = per.select(
        "result_id", "race_id", "file_date", "position", "points", "position_text", "status_id",
        F.lag("file_date").over(w).alias("previous_file_date"),
        F.lag("position").over(w).alias("old_position"),
        F.lag("points").over(w).alias("old_points"),
        F.lag("position_text").over(w).alias("_old_text"),
        F.lag("status_id").over(w).alias("_old_status"))
    changed = (~F.col("position").eqNullSafe(F.col("old_position"))
               | ~F.col("points").eqNullSafe(F.col("old_points"))
               | ~F.col("position_text").eqNullSafe(F.col("_old_text"))
               | ~F.col("status_id").eqNullSafe(F.col("_old_status")))
    return (prev.where(F.col("previous_file_date").isNotNull() & changed)
            .select("result_id", "race_id", "file_date", "previous_file_date", "old_position",
                    F.col("position").alias("new_position"), "old_points",
                    F.col("points").alias("new_points")))


def _next_snapshot(raw: DataFrame) -> DataFrame:
    """Each snapshot date with the following one (distinct dates, bounded by the calendar)."""
    dates = raw.select("file_date").distinct()
    return F.broadcast(dates.withColumn("_next", F.lead("file_date").over(Window.orderBy("file_date"))))


def constructor_snapshot_changes(raw: DataFrame) -> DataFrame:
    """Teams added, removed, renamed or with changed nationality between consecutive snapshots."""
    nxt = _next_snapshot(raw)
    first = raw.agg(F.min("file_date")).first()[0]
    old = (raw.join(nxt, "file_date").where(F.col("_next").isNotNull())
           .select(F.col("constructorId").alias("constructor_id"), F.col("_next").alias("file_date"),
                   F.col("name").alias("old_name"), F.col("nationality").alias("old_nationality"),
                   F.lit(True).alias("_o")))
    new = (raw.where(F.col("file_date") > F.lit(first))
           .select(F.col("constructorId").alias("constructor_id"), "file_date",
                   F.col("name").alias("new_name"), F.col("nationality").alias("new_nationality"),
                   F.lit(True).alias("_n")))
    j = old.join(new, ["constructor_id", "file_date"], "full_outer")
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(~F.col("old_name").eqNullSafe(F.col("new_name"))
                    | ~F.col("old_nationality").eqNullSafe(F.col("new_nationality")), F.lit("changed")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("constructor_id", "file_date", "change", "old_name", "new_name",
                    "old_nationality", "new_nationality"))


DRIVER_ATTRIBUTES = ("number", "code", "forename", "surname", "dob", "nationality")


def driver_snapshot_changes(raw: DataFrame) -> DataFrame:
    """One row per driver, later snapshot and attribute whose value changed."""
    nxt = _next_snapshot(raw)

    def attrs(df):
        return [F.col("number").cast("string").alias("number"), F.col("code").alias("code"),
                F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
                F.date_format("dob", "yyyy-MM-dd").alias("dob"),
                F.col("nationality").alias("nationality")]

    old = (raw.join(nxt, "file_date").where(F.col("_next").isNotNull())
           .select(F.col("driverId").alias("driver_id"), F.col("_next").alias("file_date"),
                   F.struct(*attrs(raw)).alias("_old")))
    new = raw.select(F.col("driverId").alias("driver_id"), "file_date",
                     F.struct(*attrs(raw)).alias("_new"))
    j = old.join(new, ["driver_id", "file_date"])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_old.{a}").alias("old_value"),
                               F.col(f"_new.{a}").alias("new_value")) for a in DRIVER_ATTRIBUTES])
    return (j.select("driver_id", "file_date", F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
