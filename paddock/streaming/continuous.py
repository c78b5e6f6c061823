"""The whole load, run continuously: one delivery after another, both layers current after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import Warehouse
from paddock.session import path_exists
from paddock.sources.deliveries import delivery_announcements

LEADERS = ["file_date", "race_year", "driver_id", "driver_name", "total_points", "wins"]


def landed_feeds(spark: SparkSession, landing: str) -> dict:
    """The feeds that have landed so far, by name."""
    return {feed.name: spark.read.schema(FD.raw_schema(feed)).parquet(f"{landing}/{feed.name}")
            for feed in FD.FEEDS if path_exists(spark, f"{landing}/{feed.name}")}


def load_and_log(spark: SparkSession, wh: Warehouse, landing: str, file_date: str, data_source: str) -> None:
    """Load one delivery, refresh the presentation tables and log who leads each season it touched.

    The log has one partition per delivery, written last: a delivery that stopped part-way
    is loaded again and logged once.
    """
    P.ingest_delivery(spark, wh, landed_feeds(spark, landing), file_date, data_source)
    seasons = G.update_presentation(spark, wh, file_date)
    if seasons:
        leaders = (wh.read("presentation", "driver_standings").where(K.in_partitions("race_year", seasons)).where("rank = 1")
                   .withColumn("file_date", F.lit(file_date)).select(*LEADERS))
        K.overwrite_partitions(leaders, wh.table("presentation", "season_leaders"), "file_date")


def start_continuous_load(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str, data_source: str, every: str = "1 minute"):
    """Load deliveries as they land, each finished before the next begins; returns the running query.

    Who led a season after each delivery is kept in `presentation.season_leaders`.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        for date in sorted({r["file_date"] for r in batch.collect()}):
            load_and_log(spark, wh, landing, date, data_source)

    return (delivery_announcements(spark, landing, [feed.name for feed in FD.FEEDS]).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
