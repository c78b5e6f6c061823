"""Approximate answers checked against exact ranks and counts computed by brute force."""

import math

from pyspark.sql import functions as F

from paddock import jobs


def _within_rank(values, got, q):
    """`got` is one of the values whose 1-based rank is within ceil(0.01 n) of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_lap_time_quantiles(spark, sf001):
    raws = jobs.load_feeds(spark, sf001, ["lap_times"])
    laps = jobs.state(raws, "lap_times", columns=jobs.LAP_COLS).where(F.col("milliseconds").isNotNull())
    per_race = {r.race_id: r.ms for r in laps.groupBy("race_id").agg(F.collect_list("milliseconds").alias("ms")).collect()}
    got = {r.race_id: r for r in jobs.lap_time_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(per_race)
    for race, ms in per_race.items():
        assert _within_rank(ms, got[race].p50_ms, 0.5), race
        assert _within_rank(ms, got[race].p90_ms, 0.9), race


def test_pit_duration_quantiles(spark, sf001):
    raws = jobs.load_feeds(spark, sf001, ["pit_stops", "races"])
    L = raws["pit_stops"].agg(F.max("file_date")).first()[0]
    stops = (jobs.state(raws, "pit_stops", L, jobs.STOP_COLS).where(F.col("milliseconds").isNotNull())
             .join(jobs._races_current(raws, L).select("race_id", "race_year"), "race_id"))
    per_year = {r.race_year: r.ms for r in stops.groupBy("race_year").agg(F.collect_list("milliseconds").alias("ms")).collect()}
    got = {r.race_year: r for r in jobs.pit_duration_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(per_year)
    for y, ms in per_year.items():
        assert _within_rank(ms, got[y].p50_ms, 0.5) and _within_rank(ms, got[y].p95_ms, 0.95), y


def test_distinct_drivers(spark, sf001):
    raws = jobs.load_feeds(spark, sf001, ["results", "races"])
    L = raws["results"].agg(F.max("file_date")).first()[0]
    exact = {r.race_year: r.n for r in
             jobs.state(raws, "results", L).join(jobs._races_current(raws, L), "race_id")
             .groupBy("race_year").agg(F.countDistinct("driver_id").alias("n")).collect()}
    got = {r.race_year: r.drivers for r in jobs.distinct_drivers_per_season_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        if n <= 100:
            assert got[y] == n, y
        else:
            assert abs(got[y] - n) <= 0.05 * n, y
