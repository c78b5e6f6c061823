"""The chance of each driver to win a season's title, seen from half-season.

What is still open is played out many times: every open race repeats one of the races
that have been run, drawn by chance. Drivers too far behind to matter are set aside
first, so that a simulation only handles those who may still win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS, RUNS = 16, 2048
CELLS = 1 << 22
# Stands for a season that isn't known, as groups are handed over in arrays without NULL.
NO_YEAR = -(1 << 31)
SCORE = "season int, driver_id long, chance double"


def half_seasons(results: DataFrame, races: DataFrame) -> DataFrame:
    """The results of each season's first half, rounded up, with how many races were run and are open."""
    season = F.coalesce("race_year", F.lit(NO_YEAR))
    dated = (results.select(season.alias("season"), "race_id").distinct().join(races.select("race_id", "date"), "race_id", "left"))
    order = Window.partitionBy("season").orderBy(F.asc_nulls_last("date"), "race_id")
    held = (dated.withColumn("at", F.row_number().over(order)).withColumn("n", F.count("*").over(Window.partitionBy("season")))
            .withColumn("run", F.ceil(F.col("n") / 2).cast("int")).where("at <= run")
            .select("season", "race_id", "run", (F.col("n") - F.col("run")).cast("int").alias("open")))
    return (results.select(season.alias("season"), "race_id", "driver_id", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points"),
                           F.coalesce((F.col("position") == 1).cast("int"), F.lit(0)).alias("win"))
            .join(held, ["season", "race_id"]))


def contenders(half: DataFrame) -> DataFrame:
    """Drivers who may still win: expected to end within eight standard deviations and eight best races of the first."""
    expected = F.sum("points") * (1 + F.first("open") / F.first("run"))
    spread = F.sum(F.col("points") ** 2) * F.first("open") / F.first("run")
    drivers = half.groupBy("season", "driver_id").agg(expected.alias("expected"), spread.alias("spread"), F.max("points").alias("best"))
    first = drivers.groupBy("season").agg(F.max("expected").alias("most"), F.max_by("spread", "expected").alias("first_spread"), F.max("best").alias("best_race"))
    reach = 8 * F.sqrt(2 * (F.col("spread") + F.col("first_spread"))) + 8 * F.col("best_race")
    return drivers.join(first, "season").where(F.col("most") - F.col("expected") <= reach).select("season", "driver_id")


def play_out(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One block of simulations of a season: how often each driver is champion, shared if equal in points and wins."""
    season, block = int(key[0]), int(key[1])
    rows = rows.sort_values(["driver_id", "race_id"])
    drivers, first = np.unique(rows["driver_id"], return_index=True)
    races, race = np.unique(rows["race_id"], return_inverse=True)
    run, left = int(rows["run"].iloc[0]), int(rows["open"].iloc[0])
    # One number per result, not per race and driver: most drivers miss most races of a long season.
    scores = [rows[name].to_numpy(dtype=float) for name in ("points", "win")]
    # The last chance stands for all races in which none of these drivers took part.
    chance = np.append(np.full(len(races), 1 / run), max(0.0, 1 - len(races) / run))
    rng, champion = np.random.default_rng([season - NO_YEAR, block]), np.zeros(len(drivers))
    at_once = max(1, CELLS // max(len(chance), len(rows)))
    for low in range(0, RUNS, at_once):
        times = rng.multinomial(left, chance / chance.sum(), min(at_once, RUNS - low))
        # A result counts once for the race as run and once for every open race that repeats it.
        points, wins = (np.add.reduceat((times[:, race] + 1) * score, first, axis=1) for score in scores)
        leads = points >= points.max(axis=1, keepdims=True) - 1e-6
        wins = np.where(leads, wins, -1)
        leads &= wins == wins.max(axis=1, keepdims=True)
        champion += (leads / leads.sum(axis=1, keepdims=True)).sum(axis=0)
    return pd.DataFrame({"season": season, "driver_id": drivers, "chance": champion / (RUNS * BLOCKS)})


def title_odds(results: DataFrame, races: DataFrame, standings: DataFrame) -> DataFrame:
    """Each driver of a season's first half with their points then, chance of the title and final rank.

    Chances come from 32,768 simulations, the same on every run; their standard error is below 0.003.
    """
    half = half_seasons(results, races)
    chances = (half.join(contenders(half), ["season", "driver_id"])
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
               .groupBy("season", "block").applyInPandas(play_out, SCORE)
               .groupBy("season", "driver_id").agg(F.sum("chance").alias("chance")))
    ranks = standings.select(F.coalesce("race_year", F.lit(NO_YEAR)).alias("season"), "driver_id", F.col("rank").cast("int").alias("final_rank"))
    return (half.groupBy("season", "driver_id").agg(F.sum("points").alias("points_at_half"))
            .join(chances, ["season", "driver_id"], "left").join(ranks, ["season", "driver_id"], "left")
            .select(F.nullif("season", F.lit(NO_YEAR)).alias("race_year"), "driver_id", "points_at_half",
                    F.coalesce("chance", F.lit(0.0)).alias("title_chance"), "final_rank"))
