"""Tables about races in progress, kept current while laps and pit stops stream in.

Each batch of deliveries is merged into the processed tables. What is derived from
them is then computed again for the race buckets that the batch touched, and only
those partitions are replaced. All state is in tables: a batch that runs twice, or
a delivery that corrects an earlier one, leaves what one clean load would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.plans import processed as P
from paddock.plans.layers import BUCKET, Warehouse, with_bucket
from paddock.sources.deliveries import delivery_announcements
from paddock.streaming.deliveries import merge_deliveries

CAR = ["race_id", "driver_id"]
CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def timing_board(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every car's lap, position, last and best lap time, stops, and laps since its last stop."""
    cars = lap_times.groupBy(*CAR).agg(
        F.max("lap").alias("lap"), F.expr("max_by(position, lap) FILTER (WHERE position IS NOT NULL)").alias("position"),
        F.max_by("milliseconds", "lap").alias("last_ms"), F.min("milliseconds").alias("best_ms"))
    stops = pit_stops.select(*CAR, F.col("lap").alias("stop_lap"), F.lit(1).alias("stop"))
    before = F.when((F.col("stop_lap") >= 1) & (F.col("stop_lap") < F.col("lap")), F.col("stop_lap"))
    return (cars.join(stops, CAR, "left").groupBy(*cars.columns).agg(F.count("stop").alias("stops"), F.max(before).alias("changed"))
            .withColumn("tyre_age", F.col("lap") - F.coalesce("changed", F.lit(0))).drop("changed"))


def pit_lane_rushes(pit_stops: DataFrame, gap: int = 30) -> DataFrame:
    """Runs of stops in a race, each at most `gap` seconds after the one before, by several cars.

    Stops without a readable clock time are left out; midnight isn't bridged.
    """
    order = Window.partitionBy("race_id").orderBy("second")
    hours, minutes, seconds = [F.substring("time", at, 2).cast("int") for at in (1, 4, 7)]
    timed = pit_stops.where(F.col("time").rlike(CLOCK)).withColumn("second", hours * 3600 + minutes * 60 + seconds)
    opens = F.when(F.col("second") - F.lag("second").over(order) <= gap, 0).otherwise(1)
    runs = timed.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("race_id", "run").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count("*").alias("stops"),
                                               F.count_distinct("driver_id").alias("cars"))
            .where("cars > 1").drop("run"))


def refresh_races(spark: SparkSession, wh: Warehouse, landing: str, announced: list, table: str,
                  derive: Callable[..., DataFrame], feeds: list[str], data_source: str) -> None:
    """Merge the announced (feed, file_date) pairs, then derive the touched races' rows again.

    All `feeds` must store their races in buckets of the same width.
    """
    buckets = set()
    for name in feeds:
        dates = [date for feed, date in announced if feed == name]
        if dates:
            feed = FD.BY_NAME[name]
            raw = spark.read.schema(FD.raw_schema(feed)).parquet(f"{landing}/{name}").where(F.col("file_date").isin(dates))
            merge_deliveries(spark, wh, feed, raw, data_source)
            buckets |= set(K.touched_values(with_bucket(P.usable(feed, raw), feed.bucket_width, "raceId"), BUCKET))
    stored = [(wh.read_stored("processed", name), name) for name in feeds]
    rows = derive(*[P.read_or_empty(wh, name) if t is None else t.where(K.in_partitions(BUCKET, buckets)) for t, name in stored])
    K.replace_parts(with_bucket(rows, FD.RACES_PER_PARTITION), wh.table("presentation", table), BUCKET, buckets)


def start_race_table(spark: SparkSession, wh: Warehouse, landing: str, table: str, derive: Callable[..., DataFrame], feeds: list[str],
                     checkpoint: str, data_source: str, deliveries: int = 1, every: str = "0 seconds"):
    """Keep `presentation.<table>` current as deliveries land; returns the running query.

    `derive` gets the stored tables of `feeds`, in that order, and returns rows with a race_id.
    Call `processAllAvailable()` on the query to wait for what has landed so far.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        announced = [tuple(r) for r in batch.distinct().collect()]
        if announced:
            refresh_races(spark, wh, landing, announced, table, derive, feeds, data_source)

    return (delivery_announcements(spark, landing, feeds, deliveries).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
