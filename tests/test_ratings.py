"""Car pace and title odds against plain versions. All results are made up for the tests."""

import datetime
import itertools
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.plans.car_pace import car_pace_rating
from paddock.plans.rating import driver_skill_rating
from paddock.plans.title_odds import play_out, title_odds


def test_car_pace_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    laps, results, entries = [], [], []
    for race in range(30):
        year = [2020, 2021, None][race % 3]
        for driver in rng.choice(12, 8, replace=False):
            team = int((driver + (year or 0)) % 5)
            times = [int(t) for t in rng.integers(80000, 90000, 4)]
            laps += [(race, int(driver), n, t) for n, t in enumerate([*times, None, 0])]
            results += [(race, int(driver), 99, "2024-01-07"), (race, int(driver), team, "2024-01-14")]
            entries.append((race, int(driver), (year, team), np.log(sorted(times)[1])))
    laps += [(0, 50, 1, 80000), (99, 1, 1, 80000)]  # no result; no race
    results += [(99, 1, 1, "2024-01-07"), (1, 60, 1, "2024-01-07"), (0, 51, None, "2024-01-07")]
    laps.append((0, 51, 1, 80000))
    races = spark.createDataFrame([(race, [2020, 2021, None][race % 3]) for race in range(30)], "race_id long, race_year int")
    out = car_pace_rating(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int"),
                          spark.createDataFrame(results, "race_id long, driver_id long, constructor_id long, file_date string"), races)
    found = {(r.race_year, r.constructor_id): (r.entries, r.pace) for r in out.collect()}
    cars = sorted({e[2] for e in entries}, key=repr)
    x = np.zeros((len(entries), 12 + len(cars) + 30))
    for i, (race, driver, car, _) in enumerate(entries):
        x[i, [driver, 12 + cars.index(car), 12 + len(cars) + race]] = 1
    penalty = np.diag([1.0] * (12 + len(cars)) + [0.0] * 30)
    exact = np.linalg.lstsq(x.T @ x + penalty, x.T @ [e[3] for e in entries], rcond=None)[0]
    assert found == {car: (sum(e[2] == car for e in entries), pytest.approx(np.exp(exact[12 + i]), abs=1e-6)) for i, car in enumerate(cars)}


def test_title_odds_equal_all_outcomes(spark):
    """Six races: three run, three open, so 27 equally likely endings. The last season is one race long."""
    scores = {1: [(25.0, 1), (0.0, None), (10.0, 3)], 2: [(18.0, 2), (25.0, 1), (None, None)], 3: [(0.0, 9), (18.0, 2), (25.0, 1)]}
    results = [(2024, race, driver, *score) for driver, all_ in scores.items() for race, score in enumerate(all_, 1)]
    results += [(2024, race, 4, 26.0, 1) for race in (4, 5, 6)] + [(None, 9, 1, 5.0, 1), (None, 9, 2, 5.0, 1), (None, 9, 3, 5.0, 2)]
    races = [(r, datetime.date(2024, r, 1)) for r in range(1, 6)] + [(6, None), (9, None)]
    standings = spark.createDataFrame([(2024, 4, 1), (2024, 1, 2), (None, 1, 1)], "race_year int, driver_id long, rank int")
    out = title_odds(spark.createDataFrame(results, "race_year int, race_id long, driver_id long, points float, position int"),
                     spark.createDataFrame(races, "race_id long, date date"), standings)
    found = {(r.race_year, r.driver_id): (r.points_at_half, r.title_chance, r.final_rank) for r in out.collect()}
    chance = dict.fromkeys(scores, 0.0)
    for ending in itertools.product(range(3), repeat=3):
        total = {d: (sum((s[r][0] or 0) for r in (0, 1, 2, *ending)), sum(s[r][1] == 1 for r in (0, 1, 2, *ending))) for d, s in scores.items()}
        first = [d for d in total if total[d] == max(total.values())]
        for d in first:
            chance[d] += 1 / len(first) / 27
    assert found == {(2024, 1): (35.0, pytest.approx(chance[1], abs=0.015), 2), (2024, 2): (43.0, pytest.approx(chance[2], abs=0.015), None),
                     (2024, 3): (43.0, pytest.approx(chance[3], abs=0.015), None), (None, 1): (5.0, 0.5, 1), (None, 2): (5.0, 0.5, None),
                     (None, 3): (5.0, 0.0, None)}


def test_title_simulations_of_a_long_season_need_little_memory():
    """10,000 drivers with one race each: memory follows the results, not races times drivers."""
    n = 10_000
    rows = pd.DataFrame({"driver_id": range(n), "race_id": range(n), "run": n, "open": 10, "points": 1.0, "win": 1})
    tracemalloc.start()
    chances = play_out((2000, 0), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and chances["chance"].sum() == pytest.approx(1 / 16)


def test_skill_rating_reads_the_duels_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(wins):
        read.add(1)
        return wins

    duels = spark.createDataFrame([(1, 2, 3, 1), (2, 3, 2, 2), (1, 3, 4, 0)], "driver_a long, driver_b long, a_ahead long, b_ahead long")
    found = {r.driver_id: r.strength for r in driver_skill_rating(duels.withColumn("a_ahead", counted("a_ahead"))).collect()}
    assert found[1] > found[2] > found[3]
    assert read.value == 2 * 3  # once from the view of either driver
