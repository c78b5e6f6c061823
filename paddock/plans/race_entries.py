"""One documented table for analysis: every car in every race, from all eight feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.plans.analysis import qualifying_best_times
from paddock.plans.layers import BUCKET, Warehouse, with_bucket

CAR = ["race_id", "driver_id"]

# What each column means, stored with the table.
DESCRIPTIONS = {
    "race_id": "Race, as numbered by the feeds",
    "driver_id": "Driver, as numbered by the feeds",
    "race_year": "Season of the race",
    "race_date": "Day of the race",
    "circuit": "Name of the circuit",
    "driver_name": "Forename and surname",
    "team": "Name of the constructor that entered the car",
    "qualifying_position": "Place in qualifying",
    "qualifying_ms": "Best qualifying time in milliseconds",
    "grid": "Place on the starting grid; 0 is the pit lane",
    "position": "Classified finishing place; NULL if not classified",
    "points": "Points scored in the race",
    "laps": "Laps with a stored time",
    "laps_led": "Of these, laps ended in the lead",
    "best_lap_ms": "Fastest lap in milliseconds",
    "stops": "Stored pit stops",
    "pit_ms": "Time of all pit stops in milliseconds",
}

# What is read of the four large feeds; texts and stamps of all laps would only be moved about.
NEEDED = {
    "results": [*CAR, "constructor_id", "grid", "position", "points", "file_date"],
    "qualifying": ["qualify_id", *CAR, "constructor_id", "position", "q1", "q2", "q3", "file_date"],
    "lap_times": [*CAR, "position", "milliseconds"],
    "pit_stops": [*CAR, "milliseconds"],
}


def race_entries(tables: dict) -> DataFrame:
    """Combine the eight processed tables into one row per car and race.

    A car is there if results, qualifying, laps or stops know it. Each feed is brought to one
    row per car first, so resent rows repeat none; the four then meet on the same keys.
    """
    results = tables["results"].groupBy(*CAR).agg(F.max_by(F.struct("grid", "position", "points", "constructor_id"), "file_date").alias("r"))
    timed = tables["qualifying"].join(qualifying_best_times(tables["qualifying"]).select("qualify_id", "race_id", "best_ms"), ["qualify_id", "race_id"])
    qualifying = timed.groupBy(*CAR).agg(
        F.max_by(F.struct("position", "best_ms", "constructor_id"), F.struct("file_date", -F.col("qualify_id"))).alias("q"))
    laps = tables["lap_times"].groupBy(*CAR).agg(F.count("*").alias("laps"), F.count_if(F.col("position") == 1).alias("laps_led"),
                                                 F.min("milliseconds").alias("best_lap_ms"))
    stops = tables["pit_stops"].groupBy(*CAR).agg(F.count("*").alias("stops"), F.sum(F.col("milliseconds").cast("long")).alias("pit_ms"))
    cars = (reduce(lambda a, b: a.join(b, CAR, "full"), [results, qualifying, laps, stops]).dropna(subset=CAR)
            .withColumn("constructor_id", F.coalesce("r.constructor_id", "q.constructor_id")))
    races = tables["races"].select("race_id", "race_year", F.col("date").alias("race_date"), "circuit_id")
    named = (cars.join(races, "race_id", "left")
             .join(tables["circuits"].select("circuit_id", F.col("name").alias("circuit")), "circuit_id", "left")
             .join(tables["drivers"].select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
             .join(tables["constructors"].select("constructor_id", F.col("name").alias("team")), "constructor_id", "left"))
    return named.select(
        *CAR, "race_year", "race_date", "circuit", "driver_name", "team", F.col("q.position").alias("qualifying_position"),
        F.col("q.best_ms").cast("int").alias("qualifying_ms"), "r.grid", "r.position", "r.points",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("laps", "laps_led")], "best_lap_ms", F.coalesce("stops", F.lit(0)).alias("stops"), "pit_ms")


def store_race_entries(wh: Warehouse, tables: dict) -> DataFrame:
    """Save the combined table as `race_entries` in the presentation layer, each column with its description."""
    name = wh.table("presentation", "race_entries")
    K.replace_partitioned(with_bucket(race_entries(tables), FD.RACES_PER_PARTITION), name, BUCKET, ("race_year", "race_id"))
    for column, text in DESCRIPTIONS.items():
        wh.spark.sql(f"ALTER TABLE {name} ALTER COLUMN {column} COMMENT '{text}'")
    return wh.read("presentation", "race_entries", list(DESCRIPTIONS))
