"""Race analyses that combine several feeds: lap rankings, time lost in the pits, tyre wear, completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import parse_clock_ms
from paddock.operators.versions import latest_per_key
from paddock.plans.analysis import tyre_stints

CAR = ["race_id", "driver_id"]


def _place(time: str) -> Column:
    """Rank within the race, least time first; equal times share a rank, a NULL takes none."""
    return F.when(F.col(time).isNotNull(), F.rank().over(Window.partitionBy("race_id").orderBy(F.asc_nulls_last(time))))


def fastest_lap_ranking(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Every car's fastest lap as reported and as found in the lap history, with its rank by both."""
    newest = latest_per_key(results.select(*CAR, "fastest_lap", "rank", "fastest_lap_time", "file_date"), CAR)
    history = laps.groupBy(*CAR).agg(F.min("milliseconds").alias("history_ms"))
    cars = (newest.join(history, CAR, "left")
            .select(*CAR, "fastest_lap", F.col("rank").alias("reported_rank"),
                    parse_clock_ms("fastest_lap_time").cast("int").alias("reported_ms"), "history_ms"))
    return cars.select(*CAR, "fastest_lap", "reported_rank", "reported_ms", _place("reported_ms").alias("lap_rank"), "history_ms",
                       _place("history_ms").alias("history_rank"), (F.col("reported_ms") - F.col("history_ms")).alias("difference_ms"))


def pit_stop_time_loss(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Each driver's pit time against the race's lower median; drivers who never stopped count with none."""
    pits = stops.groupBy(*CAR).agg(F.count("*").alias("stops"), F.sum(F.col("milliseconds").cast("long")).alias("pit_ms"))
    driven = laps.groupBy(*CAR).agg(F.sum(F.col("milliseconds").cast("long")).alias("lap_ms"))
    cars = (driven.join(pits, CAR, "full").join(stops.select("race_id").distinct(), "race_id", "left_semi")
            .select(*CAR, F.coalesce("stops", F.lit(0)).alias("stops"),
                    F.when(F.col("stops").isNull(), 0).otherwise(F.col("pit_ms")).alias("pit_ms"), "lap_ms"))
    median = cars.groupBy("race_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY pit_ms)").cast("long").alias("median_ms"))
    share = F.when(F.col("lap_ms") != 0, F.col("pit_ms") / F.col("lap_ms"))
    return cars.join(median, "race_id").select(*CAR, "stops", "pit_ms", "median_ms", (F.col("pit_ms") - F.col("median_ms")).alias("loss_ms"),
                                               share.alias("pit_share"))


def race_completeness(races: DataFrame, results: DataFrame, qualifying: DataFrame, laps: DataFrame, stops: DataFrame) -> DataFrame:
    """How many cars each feed knows of every race, and where the feeds disagree."""
    newest = latest_per_key(results.select(*CAR, "laps", "file_date"), CAR)
    feeds = {"result": newest, "qualifying": qualifying, "lap": laps, "pit": stops}
    rows = None
    for name, feed in feeds.items():
        part = feed.groupBy(*CAR).agg(F.count("*").alias(name), *([F.max("laps").alias("reported")] if name == "result" else []))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    cars = rows.groupBy(*CAR).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in feeds], F.max("reported").alias("reported"))
    known = F.col("driver_id").isNotNull()
    report = cars.groupBy("race_id").agg(
        *[F.count_if(known & (F.col(c) > 0)).alias(f"{c}_cars") for c in feeds],
        F.count_if(known & (F.col("result") == 0)).alias("cars_without_result"),
        F.count_if(known & (F.col("reported") != F.col("lap"))).alias("mismatch"), F.sum("lap").alias("lap_rows"))
    counts = ["result_cars", "qualifying_cars", "lap_cars", "pit_cars", "cars_without_result"]
    return (report.join(races.select("race_id", F.lit(True).alias("in_races")).distinct(), "race_id", "full")
            .select("race_id", F.coalesce("in_races", F.lit(False)).alias("in_races"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.when(F.col("lap_rows") > 0, F.col("mismatch")).otherwise(0).alias("lap_mismatch_cars")))


def tyre_wear_trend(laps: DataFrame, stops: DataFrame, races: DataFrame) -> DataFrame:
    """How much slower a lap gets per lap of tyre age, by circuit and season.

    One least-squares slope per group in which every stint has its own level.
    The first and last lap of a stint, spent partly in the pit lane, are left out.
    """
    raced = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
    stints = tyre_stints(raced, stops)
    aged = (raced.where(F.col("milliseconds").isNotNull()).join(stints.drop("laps"), CAR)
            .where((F.col("lap") > F.col("first_lap")) & (F.col("lap") < F.col("last_lap")))
            .select(*CAR, "stint", (F.col("lap") - F.col("first_lap")).cast("long").alias("age"), F.col("milliseconds").cast("long").alias("ms")))
    n, age, ms = F.count("*"), F.sum("age"), F.sum("ms")
    by_stint = (aged.groupBy(*CAR, "stint")
                .agg(n.alias("n"), (F.sum(F.col("age") * F.col("ms")) - age * ms / n).alias("both"),
                     (F.sum(F.col("age") * F.col("age")) - age * age / n).alias("spread"))
                .where("n >= 2"))
    return (by_stint.join(races.select("race_id", "circuit_id", "race_year"), "race_id").groupBy("circuit_id", "race_year")
            .agg(F.count("*").alias("stints"), F.sum("n").alias("laps"), (F.sum("both") / F.sum("spread")).alias("ms_per_lap")))
