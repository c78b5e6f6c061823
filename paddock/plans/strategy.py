"""Race strategy: which cars gained a place by stopping before the car ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAR = ["race_id", "driver_id"]


def stops_with_position(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Each distinct stop lap with the car's position last known before it, and its next stop lap.

    Laps and stops of a car are sorted together once, so laps that are missing in
    between cost nothing and no lap is compared with every stop.
    """
    known = laps.where(F.col("position").isNotNull()).select(*CAR, "lap", F.struct("lap", "position").alias("at"), F.lit(1).alias("kind"))
    cuts = stops.where(F.col("lap").isNotNull()).select(*CAR, "lap").distinct().withColumn("kind", F.lit(0))
    # Within a lap the stop comes first, so it sees only the laps below its own.
    order = Window.partitionBy(*CAR).orderBy("lap", "kind")
    seen = (known.unionByName(cuts, allowMissingColumns=True)
            .withColumn("before", F.last("at", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("kind = 0"))
    return seen.select(*CAR, F.col("lap").alias("stop_lap"), F.lead("lap").over(Window.partitionBy(*CAR).orderBy("lap")).alias("next_stop"),
                       F.col("before.lap").alias("seen_lap"), F.col("before.position").alias("position"))


def undercut_report(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stop made before the car right ahead stopped, and whether it gained the place.

    The rival is the car one position ahead on the last lap before the stop with a known
    position. Both are compared on the first lap after the rival's stop on which both
    positions are known. A car's stops and positions are held as arrays, no longer than a race has laps.
    """
    own = stops_with_position(laps, stops)
    ahead = laps.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("seen_lap"), (F.col("position") + 1).alias("position"))
    rival_stops = (stops.where(F.col("lap").isNotNull()).groupBy("race_id", F.col("driver_id").alias("rival_id"))
                   .agg(F.collect_set("lap").alias("stops")))
    pairs = (own.join(ahead, ["race_id", "seen_lap", "position"]).join(rival_stops, ["race_id", "rival_id"])
             .withColumn("rival_stop_lap", F.array_min(F.filter("stops", lambda lap: lap >= F.col("stop_lap"))))
             .where("rival_stop_lap > stop_lap AND (next_stop IS NULL OR next_stop > rival_stop_lap)")
             .select(*CAR, "stop_lap", "rival_id", "rival_stop_lap"))
    driven = (laps.where(F.col("position").isNotNull()).groupBy(*CAR)
              .agg(F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("positions")))
    both = (pairs.join(driven.withColumnRenamed("positions", "own"), CAR, "left")
            .join(driven.select("race_id", F.col("driver_id").alias("rival_id"), F.col("positions").alias("rival")), ["race_id", "rival_id"], "left"))
    later = F.filter(F.array_intersect(F.map_keys("own"), F.map_keys("rival")), lambda lap: lap > F.col("rival_stop_lap"))
    lap = F.col("compared_lap")
    return both.withColumn("compared_lap", F.array_min(later)).select(
        *CAR, "stop_lap", "rival_id", "rival_stop_lap", "compared_lap", (F.col("own")[lap] < F.col("rival")[lap]).alias("gained"))
