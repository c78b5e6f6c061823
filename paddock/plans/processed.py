"""The processed layer: cleaning the raw feeds and loading deliveries.

Two ways to reach the same stored tables:

* `feed_state(feed, raw, upto)` computes, in one distributed pass, the table
  that loading every delivery up to `upto` in date order leaves behind. Keyed
  feeds keep per key the row of the latest delivery, which is exactly what a
  sequence of upserts in date order leaves, so a backfill or rebuild needs no
  delivery-by-delivery loop.
* `ingest_feed(...)` loads one delivery into the stored table: snapshot feeds
  replace the table, keyed feeds are upserted into the race buckets the
  delivery touches. Replaying a delivery rewrites the same rows (only the
  ingestion stamp changes), so a stopped load can simply be run again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.feeds import Feed
from paddock.functions import (
    audit_timestamp,
    combine_timestamp,
    flatten_name,
    lenient_double,
    null_escaped,
    null_escaped_struct,
)
from paddock.operators import tables as K
from paddock.operators.versions import current_snapshot, dedupe_lowest, latest_per_key
from paddock.plans.layers import BUCKET, Warehouse, with_bucket
from paddock.session import at_once, written

# Processed column order of each table (lineage columns last).
COLUMNS = {f.name: [*f.renames.values()] for f in FD.FEEDS}
COLUMNS["races"] = ["race_id", "race_year", "round", "circuit_id", "name", "date", "time",
                    "race_timestamp"]
COLUMNS = {k: v + list(FD.LINEAGE) for k, v in COLUMNS.items()}


def usable(feed: Feed, raw: DataFrame) -> DataFrame:
    """Raw rows whose key columns are all present."""
    cond = F.lit(True)
    for k in feed.raw_keys:
        cond = cond & F.col(k).isNotNull()
    return raw.where(cond)


def rejected(feed: Feed, raw: DataFrame) -> DataFrame:
    """Raw rows set aside because a key column is NULL, with the missing names as `reason`."""
    cond = F.lit(False)
    for k in feed.raw_keys:
        cond = cond | F.col(k).isNull()
    reason = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in feed.raw_keys])
    return raw.where(cond).withColumn("reason", reason)


def clean(feed: Feed, raw: DataFrame, zone: str = "UTC", keep=()) -> DataFrame:
    """Typed, renamed rows of a feed with `file_date`; escaped nulls become NULL in text.

    `keep` names raw columns to carry through unchanged (such as a dropped status).
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    cols = []
    for src, dst in feed.renames.items():
        t = types[src]
        if feed is FD.DRIVERS and src == "name":
            c = flatten_name(null_escaped_struct(src, t))
        elif feed is FD.RESULTS and src == "fastestLapSpeed":
            c = lenient_double(null_escaped(src))
        elif feed is FD.RACES and src == "time":
            c = F.when(F.col(src) == F.lit(""), F.lit(None).cast("string")).otherwise(
                null_escaped(src))
        elif t.typeName() == "string":
            c = null_escaped(src)
        else:
            c = F.col(src).cast(t)
        cols.append(c.alias(dst))
    out = raw.select(*cols, *[F.col(k) for k in keep], F.col("file_date"))
    if feed is FD.RACES:
        out = out.withColumn("race_timestamp", combine_timestamp("date", "time", zone))
    return out


def stamp(df: DataFrame, data_source: str, now=None) -> DataFrame:
    """Add the lineage columns after the feed columns."""
    return (df.withColumn("data_source", F.lit(data_source))
              .withColumn("ingestion_date", audit_timestamp(now)))


def order(feed: Feed, df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS[feed.name])


def deliveries_deduped(feed: Feed, raw: DataFrame, zone: str = "UTC", columns=None) -> DataFrame:
    """Cleaned usable rows of every delivery, one row per key within a delivery.

    Results keep one row per (race, driver) in a delivery: the lowest result id.
    Other feeds' rows equal in key and delivery are copies and collapse.
    `columns` limits the carried columns (keys and `file_date` always stay), so
    the scan reads only what the caller needs.
    """
    c = cleaned(feed, raw, zone, columns)
    if feed is FD.RESULTS:
        return dedupe_lowest(c, ["file_date", "race_id", "driver_id"], "result_id")
    return latest_per_key(c, ["file_date", *feed.keys])


def cleaned(feed: Feed, raw: DataFrame, zone: str = "UTC", columns=None) -> DataFrame:
    """Cleaned usable rows with the keys, `file_date` and the columns asked for."""
    c = clean(feed, usable(feed, raw), zone)
    if columns is not None:
        need = ["file_date", *feed.keys] + (["driver_id"] if feed is FD.RESULTS else [])
        keep = list(dict.fromkeys(need + [x for x in columns if x not in need]))
        c = c.select(*keep)
    return c


def feed_state(feed: Feed, raw: DataFrame, upto: str | None, data_source: str, now=None,
               zone: str = "UTC", columns=None) -> DataFrame:
    """The processed table after loading every delivery up to `upto` in date order.

    With `columns`, only those processed columns are returned (and read). A keyed
    feed without `upto` takes every delivery. Only results need one row per car
    of each delivery first; elsewhere the newest row per key already settles it.
    """
    if feed.kind == "snapshot":
        rows = current_snapshot(raw, upto)
        out = order(feed, stamp(clean(feed, rows, zone), data_source, now))
        return out if columns is None else out.select(*columns)
    rows = raw if upto is None else raw.where(F.col("file_date") <= F.lit(upto))
    latest = newest_rows(feed, cleaned(feed, rows, zone, columns).repartition("race_id"), "race_id")
    if columns is not None:
        return latest.select(*columns)
    return order(feed, stamp(latest, data_source, now))


def newest_rows(feed: Feed, rows: DataFrame, together: str) -> DataFrame:
    """The newest cleaned row per key of a keyed feed, whose rows have each value of `together` in one task.

    `together` is the race or its stored partition. Every key includes the race, so rows that were
    moved once, before anything is sorted, stay in place here and in steps by race that follow.
    """
    by = [together] if together not in feed.keys else []
    if feed is FD.RESULTS:
        rows = dedupe_lowest(rows, [*by, "file_date", "race_id", "driver_id"], "result_id")
    return latest_per_key(rows, [*by, *feed.keys])


def stored_state(feed: Feed, raw: DataFrame, data_source: str, now=None, zone: str = "UTC") -> DataFrame:
    """A keyed feed's rows after all deliveries in `raw`, as stored, each race bucket in one task."""
    rows = K.gathered(with_bucket(cleaned(feed, raw, zone), feed.bucket_width), BUCKET, raw.count())
    return stamp(newest_rows(feed, rows, BUCKET), data_source, now).select(*COLUMNS[feed.name], BUCKET)


def write_state(wh: Warehouse, feed: Feed, raw: DataFrame, upto: str, data_source: str, now=None, zone: str = "UTC") -> None:
    """Replace a whole processed table with its state after every delivery up to `upto`."""
    table = wh.table("processed", feed.name)
    if feed.bucket_width:
        rows = stored_state(feed, raw.where(F.col("file_date") <= F.lit(upto)), data_source, now, zone)
        K.replace_partitioned(rows, table, BUCKET, together=True)
        return
    df = feed_state(feed, raw, upto, data_source, now, zone)
    if feed.partition:
        K.replace_partitioned(df, table, feed.partition)
    else:
        K.replace_table(df, table)


def ingest_feed(spark: SparkSession, wh: Warehouse, feed: Feed, raw: DataFrame, file_date: str,
                data_source: str, now=None, zone: str = "UTC") -> int:
    """Load one delivery of one feed into its processed table.

    Returns the rows the delivery held for the feed, repeats included; 0 means
    the delivery lacks the feed and the table is left as it was.
    """
    # Read from the raw history once; the steps below all start from these rows.
    rows = written(raw.where(F.col("file_date") == F.lit(file_date)), f"delivered-{feed.name}")
    delivered = rows.count()
    if delivered == 0:
        return 0
    table = wh.table("processed", feed.name)
    if feed.kind == "snapshot":
        df = order(feed, stamp(clean(feed, rows, zone), data_source, now))
        if feed.partition:
            K.replace_partitioned(df, table, feed.partition)
        else:
            K.replace_table(df, table)
        return delivered
    if feed is FD.RESULTS:
        write_rejects(wh, rejected(feed, rows))
    staged = stored_state(feed, rows, data_source, now, zone)
    # The staged rows come from an aggregation on the merge key, so the key is
    # unique and non-NULL by construction; no separate check job is needed.
    K.upsert(staged, table, feed.keys, BUCKET, check=False, newer_only="file_date", together=True)
    return delivered


REJECT_COLUMNS = [f.name for f in FD.RESULTS.schema.fields] + ["file_date", "reason"]


def write_rejects(wh: Warehouse, rejects: DataFrame) -> None:
    """Quarantine rejected results rows, one partition per delivery (replays rewrite it)."""
    K.overwrite_partitions(rejects.select(*REJECT_COLUMNS), wh.table("quarantine", "results_rejects"),
                           "file_date")


def read_processed(wh: Warehouse, name: str) -> DataFrame | None:
    return wh.read("processed", name, COLUMNS[name])


def read_or_empty(wh: Warehouse, name: str) -> DataFrame:
    """A processed table, without rows where no delivery held its feed yet."""
    stored = read_processed(wh, name)
    if stored is None:
        feed = FD.BY_NAME[name]
        none = wh.spark.createDataFrame([], FD.raw_schema(feed))
        stored = order(feed, stamp(clean(feed, none), ""))
    return stored


def all_dates(raws: dict) -> list[str]:
    """Every delivery date present in any feed, ascending.

    One delivery per week bounds this list by the calendar, not the data.
    """
    dates = None
    for df in raws.values():
        d = df.select("file_date").distinct()
        dates = d if dates is None else dates.unionByName(d)
    return sorted(r[0] for r in dates.distinct().collect())


def catch_up(spark: SparkSession, wh: Warehouse, raws: dict, upto: str, data_source: str,
             now=None, zone: str = "UTC", names=None) -> None:
    """Bring the processed tables (all, or those named) to their state after `upto`.

    One pass per feed replaces the delivery-by-delivery loop of a rebuild.
    """
    def load(feed: Feed) -> None:
        raw = raws[feed.name]
        write_state(wh, feed, raw, upto, data_source, now, zone)
        if feed is FD.RESULTS:
            rej = rejected(feed, raw.where(F.col("file_date") <= F.lit(upto)))
            K.replace_partitioned(rej.select(*REJECT_COLUMNS), wh.table("quarantine", "results_rejects"), "file_date")

    wanted = [f for f in FD.FEEDS if raws.get(f.name) is not None and (names is None or f.name in names)]
    at_once(*[partial(load, feed) for feed in wanted])


def ingest_delivery(spark: SparkSession, wh: Warehouse, raws: dict, file_date: str,
                    data_source: str, now=None, zone: str = "UTC") -> DataFrame:
    """Load all eight feeds of one delivery and report delivered and stored row counts.

    A feed missing from the delivery leaves its table unchanged and counts 0.
    """
    def load(feed: Feed) -> tuple:
        raw = raws.get(feed.name)
        delivered = 0 if raw is None else ingest_feed(spark, wh, feed, raw, file_date, data_source, now, zone)
        stored = wh.read_stored("processed", feed.name).where(F.col("file_date") == F.lit(file_date)).count() if delivered else 0
        return feed.name, file_date, delivered, stored

    return spark.createDataFrame(at_once(*[partial(load, feed) for feed in FD.FEEDS]),
                                 "feed string, file_date string, rows_delivered bigint, rows_stored bigint")


def reset_processed(spark: SparkSession, wh: Warehouse) -> None:
    """Drop every processed table with its data (a rebuild starts from nothing)."""
    K.reset_layer(spark, wh.database("processed"))


def table_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count and latest delivery date of each processed table."""
    parts = []
    for feed in FD.FEEDS:
        t = wh.read_stored("processed", feed.name)
        if t is None:
            parts.append(spark.createDataFrame([(feed.name, 0, None)],
                                               "table_name string, row_count bigint, max_file_date string"))
            continue
        parts.append(t.agg(F.lit(feed.name).alias("table_name"),
                           F.count(F.lit(1)).alias("row_count"),
                           F.max("file_date").alias("max_file_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_rejects(wh: Warehouse) -> DataFrame | None:
    """The quarantined results rows, with the feed's own columns and the reason."""
    df = wh.read_stored("quarantine", "results_rejects")
    if df is None:
        schema = FD.with_columns(FD.RESULTS.schema, "file_date", "reason")
        return wh.spark.createDataFrame([], schema)
    return df.withColumn("file_date", F.col("file_date").cast("string")).select(*REJECT_COLUMNS)


# ---------------------------------------------------------------- alternative results loads
#
# Three other ways to store results, kept for comparison with the keyed upsert.
# Two of them replace whole races. A folder per race would mean hundreds of thousands
# of folders, so rows are stored by delivery, and a small table lists which delivery
# holds each race now. Replacing a race lists it anew; no other race's files change.
# The table that readers see is a view of the listed rows.

def _cleaned_deliveries(raw: DataFrame, data_source: str, now=None) -> DataFrame:
    staged = stamp(deliveries_deduped(FD.RESULTS, raw), data_source, now)
    return order(FD.RESULTS, staged)


def alternative_results_load(spark: SparkSession, wh: Warehouse, raw: DataFrame, file_date: str,
                             prev: str | None, mode: str, data_source: str, now=None) -> None:
    """Bring an alternative results table to `prev` in one pass, then load `file_date`.

    `append` keeps every delivered version; `partition_overwrite` replaces each
    race the delivery contains with the delivery's rows; `drop_and_append`
    drops those races first, so that readers miss them until the new rows are there.
    A delivery loaded again replaces what it brought before.
    """
    table = wh.table("processed", f"results_{mode}")
    delivered = _cleaned_deliveries(raw.where(F.col("file_date") == F.lit(file_date)), data_source, now)
    hist = None if prev is None else _cleaned_deliveries(raw.where(F.col("file_date") <= F.lit(prev)), data_source, now)
    if mode == "append":
        if hist is not None:
            K.replace_partitioned(hist, table, "file_date")
        K.append_table(delivered, table, "file_date")
        return
    if mode not in ("partition_overwrite", "drop_and_append"):
        raise ValueError(f"unknown load mode {mode}")
    rows, races = f"{table}_rows", f"{table}_races"
    if hist is not None:
        latest = hist.groupBy("race_id").agg(F.max("file_date").alias("file_date"))
        K.replace_partitioned(hist.join(latest, ["race_id", "file_date"], "left_semi"), rows, "file_date", ("race_id",))
        K.replace_table(latest, races)
    incoming = written(delivered, "delivered-races")
    listed = incoming.select("race_id", "file_date").distinct()
    K.ensure_table(spark, races, listed.schema)
    others = spark.table(races).join(listed.select("race_id"), "race_id", "left_anti")
    if mode == "partition_overwrite":
        K.overwrite_partitions(incoming, rows, "file_date", ("race_id",))
        K.replace_table(others.unionByName(listed), races)
    else:
        K.replace_table(others, races)
        K.drop_and_append(incoming, rows, "file_date")
        K.append_table(listed, races)
    K.stored_view(spark, table, f"SELECT r.* FROM {rows} r LEFT SEMI JOIN {races} h ON r.race_id = h.race_id AND r.file_date = h.file_date")
