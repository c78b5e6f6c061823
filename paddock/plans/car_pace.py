"""How fast each team's car was in a season, apart from who drove it.

Every car in a race has a typical lap time. Its logarithm is taken as the race's
level plus an effect of the driver plus one of the car, and the effects are those of
least squares with a penalty on their size. Races are held as rows, so their levels
are removed within each row. The rest is solved by conjugate gradients: every step is
one pass over the races, and only a number per driver and car is kept outside of Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import written

ENTRY = ["race_id", "driver_id"]
CAR = ["race_year", "constructor_id"]


def race_entries(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each car of a race with its season, team and the logarithm of its lower median lap time."""
    typical = (laps.where("milliseconds > 0").groupBy(*ENTRY)
               .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").alias("typical")))
    team = results.groupBy(*ENTRY).agg(F.max_by(F.struct("constructor_id"), "file_date").alias("_t")).select(*ENTRY, "_t.constructor_id")
    return (typical.join(team, ENTRY).join(races.select("race_id", "race_year"), "race_id").where("constructor_id IS NOT NULL")
            .select(*ENTRY, *CAR, F.log("typical").alias("y")))


def least_squares(races: DataFrame, entries: np.ndarray, error: float = 1e-6) -> np.ndarray:
    """The effects that fit best, none of them further than `error` from the exact value.

    `races` has a row per race with the arrays `y`, `driver` and `car`; the last two are places among the effects.
    `entries` says how many entries each effect has; steps are scaled by it, which takes far fewer of them.
    """
    size = len(entries)

    def summed(effects: np.ndarray | None) -> np.ndarray:
        """Add up by effect what lies above the race's mean: of the fit by these effects, or of `y`."""
        def partial(frames):
            total = np.zeros(size)
            for frame in frames:
                if len(frame):
                    cars = frame["y"].str.len().to_numpy()
                    driver, car, value = (np.concatenate(frame[c].to_numpy()) for c in ("driver", "car", "y"))
                    value = value if effects is None else effects[driver] + effects[car]
                    race = np.repeat(np.arange(len(frame)), cars)
                    value = value - (np.bincount(race, value) / cars)[race]
                    total += np.bincount(driver, value, size) + np.bincount(car, value, size)
            met = np.flatnonzero(total)
            yield pd.DataFrame({"i": met, "value": total[met]})

        out = np.zeros(size)
        for i, value in races.mapInPandas(partial, "i int, value double").groupBy("i").agg(F.sum("value")).collect():
            out[i] = value
        return out

    found, left = np.zeros(size), summed(None)
    step = left / (entries + 1)
    now = left @ step
    # The penalty keeps every eigenvalue at 1 or above, so the error is no larger than what is left.
    while np.linalg.norm(left) > error:
        image = summed(step) + step
        length = now / (step @ image)
        found, left = found + length * step, left - length * image
        scaled = left / (entries + 1)
        before, now = now, left @ scaled
        step = scaled + now / before * step
    return found


def car_pace_rating(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each car's entries and pace: 1.01 means that its laps take one percent longer than an average car's.

    A car is a team's in a season; a NULL season is one of its own. Entries without a race or team are left out.
    """
    entries = written(race_entries(laps, results, races), "race-entries")
    spark = entries.sparkSession
    drivers = [tuple(r) for r in entries.groupBy("driver_id").count().orderBy("driver_id").collect()]
    cars = [tuple(r) for r in entries.groupBy(*CAR).count().orderBy(*CAR).collect()]
    driver_at = spark.createDataFrame([(d, i) for i, (d, _) in enumerate(drivers)], "driver_id long, driver int")
    car_at = spark.createDataFrame([(*c, len(drivers) + i) for i, c in enumerate(cars)], "race_year int, constructor_id long, entries long, car int")
    same_car = entries["race_year"].eqNullSafe(car_at["race_year"]) & (entries["constructor_id"] == car_at["constructor_id"])
    rows = (entries.join(car_at, same_car).join(driver_at, "driver_id").groupBy("race_id")
            .agg(*[F.collect_list(c).alias(c) for c in ("y", "driver", "car")]))
    effects = least_squares(written(rows, "race-rows"), np.array([count for *_, count in drivers + cars]))
    paces = [(*car, float(np.exp(effect))) for car, effect in zip(cars, effects[len(drivers):])]
    return spark.createDataFrame(paces, "race_year int, constructor_id long, entries long, pace double")
