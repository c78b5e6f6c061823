"""Structured Streaming loads of deliveries as they land.

Deliveries land in a folder partitioned by `file_date` (one sub-folder per
delivery). A file stream over that folder tells each micro-batch which
deliveries have new files; the batch then reads those deliveries whole from the
landing folder, so a delivery split across micro-batches is still cleaned and
deduplicated as one. All deliveries of a batch are merged in one distributed
upsert that keeps, per key, the row of the latest delivery, which is what
applying them one by one in ascending date order leaves behind.

Progress is checkpointed by the stream. The batch function is idempotent (it
only ever replaces a stored row by one at least as new), so a batch that is
re-run after a failure or restart changes nothing, and a stop at any point
loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.feeds import Feed
from paddock.operators import tables as K
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import BUCKET, Warehouse, with_bucket
from paddock.session import written


def _raw_schema(feed: Feed):
    return FD.raw_schema(feed)


def delivery_stream(spark: SparkSession, feed: Feed, landing: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of landed files of one feed; only `file_date` is needed from it."""
    r = spark.readStream.schema(_raw_schema(feed))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(landing).select("file_date")


def _batch_dates(batch: DataFrame) -> list[str]:
    # Bounded by the deliveries one micro-batch announces.
    return sorted(r[0] for r in batch.select("file_date").distinct().collect())


def _landed(spark: SparkSession, feed: Feed, landing: str, dates) -> DataFrame:
    """Whole deliveries read back from the landing folder (partition pruning on the dates)."""
    df = spark.read.schema(_raw_schema(feed)).parquet(landing)
    return df.where(F.col("file_date").isin(list(dates)))


def merge_deliveries(spark: SparkSession, wh: Warehouse, feed: Feed, raw: DataFrame,
                     data_source: str, now=None) -> None:
    """Upsert several deliveries of a keyed feed at once, latest delivery winning per key."""
    if feed is FD.RESULTS:
        P.write_rejects(wh, P.rejected(feed, raw))
    K.upsert(P.stored_state(feed, raw, data_source, now), wh.table("processed", feed.name), feed.keys, BUCKET,
             check=False, newer_only="file_date", together=True)


def start_feed_stream(spark: SparkSession, feed: Feed, landing: str, wh: Warehouse,
                      checkpoint: str, data_source: str, max_files_per_trigger: int | None = None,
                      on_batch=None, name: str | None = None, every: str | None = None):
    """Start the continuous load of a keyed feed; returns the running query.

    `on_batch(dates)` runs after each merged batch (for example to refresh
    presentation tables for the deliveries it held). By default the query
    processes what has landed and stops; with `every` (such as "5 minutes") it
    keeps running and picks up new deliveries at that interval.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        dates = _batch_dates(batch)
        if not dates:
            return
        merge_deliveries(spark, wh, feed, _landed(spark, feed, landing, dates), data_source)
        if on_batch is not None:
            on_batch(dates)

    w = (delivery_stream(spark, feed, landing, max_files_per_trigger).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint))
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def run_feed_stream(spark: SparkSession, feed: Feed, landing: str, wh: Warehouse, checkpoint: str,
                    data_source: str, max_files_per_trigger: int | None = None,
                    on_batch=None) -> None:
    """Process everything landed so far, then stop (a scheduled incremental run)."""
    q = start_feed_stream(spark, feed, landing, wh, checkpoint, data_source,
                          max_files_per_trigger, on_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class LiveStandings:
    """Keeps race_results and driver standings current as results deliveries stream in.

    Snapshot feeds are read as tables; each delivery's results are joined to the
    snapshots current at that delivery. After the merged upsert of race_results,
    only the seasons the batch touched are recomputed and rewritten.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse, snapshots: dict, landing: str,
                 zone: str = "UTC"):
        self.spark, self.wh, self.snapshots, self.landing, self.zone = (
            spark, wh, snapshots, landing, zone)

    def refresh(self, dates) -> None:
        raws = dict(self.snapshots)
        raws["results"] = _landed(self.spark, FD.RESULTS, self.landing, dates)
        upto = max(dates)
        rows = G._race_results_rows(G.staged_results(raws, upto, self.zone))
        rest = [c for c in G.RACE_RESULTS_COLUMNS if c not in ("race_id", "driver_id")]
        latest = (rows.groupBy("race_id", "driver_id")
                      .agg(F.max_by(F.struct(*rest), F.col("file_date")).alias("_r"))
                      .select("race_id", "driver_id", *[F.col("_r").getField(c).alias(c) for c in rest])
                      .select(*G.RACE_RESULTS_COLUMNS))
        latest = written(latest, "live-results")
        table = self.wh.table("presentation", "race_results")
        K.upsert(with_bucket(latest, G.RACE_BUCKET_WIDTH), table, ["race_id", "driver_id"], BUCKET,
                 check=False, newer_only="file_date", sort_by=G.PRESENTATION_SORT)
        seasons = K.touched_values(latest, "race_year")
        if seasons:
            rr = G.read_race_results(self.wh)
            K.overwrite_partitions(G.driver_standings(rr.where(K.in_partitions("race_year", seasons))),
                                   self.wh.table("presentation", "driver_standings"), "race_year")


def run_live_standings(spark: SparkSession, landing: str, wh: Warehouse, snapshots: dict,
                       checkpoint: str, data_source: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Stream results deliveries into processed results, race_results and driver standings."""
    live = LiveStandings(spark, wh, snapshots, landing)
    run_feed_stream(spark, FD.RESULTS, landing, wh, checkpoint, data_source,
                    max_files_per_trigger, on_batch=live.refresh)
