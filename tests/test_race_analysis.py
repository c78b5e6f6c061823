"""Race analyses on a few made-up rows with results worked out by hand."""

import datetime

import pytest

from paddock.plans import race_analysis as R
from paddock.plans.layers import Warehouse
from paddock.plans.race_entries import DESCRIPTIONS, store_race_entries
from paddock.plans.season_points import points_breakdown
from paddock.plans.strategy import undercut_report


@pytest.fixture(scope="module")
def laps(spark):
    rows = [(1, 7, n, 90000 + 100 * n) for n in range(1, 6)] + [(1, 8, 1, 90100), (1, 8, 2, None), (1, 9, 1, 90100), (2, 7, 1, 80000)]
    return spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int")


@pytest.fixture(scope="module")
def stops(spark):
    rows = [(1, 7, 1, 5, 20000), (1, 8, 1, 1, None), (1, 10, 1, 3, 30000), (1, 10, 2, 4, 31000)]
    return spark.createDataFrame(rows, "race_id long, driver_id long, stop int, lap int, milliseconds int")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fastest_lap_ranking(spark, laps):
    results = spark.createDataFrame(
        [(1, 7, 1, 1, "1:30.000", "2024-01-07"), (1, 7, 2, 3, "1:30.200", "2024-01-14"), (1, 8, 1, 2, "1:30.200", "2024-01-07"),
         (1, 9, 4, 4, "1:31.000", "2024-01-07"), (1, 11, None, 0, None, "2024-01-07")],
        "race_id long, driver_id long, fastest_lap int, rank int, fastest_lap_time string, file_date string")
    assert rows(R.fastest_lap_ranking(results, laps)) == [
        (1, 11, None, 0, None, None, None, None, None), (1, 7, 2, 3, 90200, 1, 90100, 1, 100),
        (1, 8, 1, 2, 90200, 1, 90100, 1, 100), (1, 9, 4, 4, 91000, 3, 90100, 1, 900)]


def test_pit_stop_time_loss(laps, stops):
    out = rows(R.pit_stop_time_loss(stops, laps))
    assert [r[:6] for r in out] == [(1, 10, 2, 61000, 20000, 41000), (1, 7, 1, 20000, 20000, 0), (1, 8, 1, None, 20000, None),
                                    (1, 9, 0, 0, 20000, -20000)]
    assert [r[6] for r in out] == [None, pytest.approx(20000 / 451500), None, 0]


def test_race_completeness(spark, laps, stops):
    races = spark.createDataFrame([(1,), (5,)], "race_id long")
    results = spark.createDataFrame([(1, 7, 9, "a"), (1, 7, 5, "b"), (1, 8, 1, "a"), (1, 12, None, "a"), (6, 7, 4, "a")],
                                    "race_id long, driver_id long, laps int, file_date string")
    qualifying = spark.createDataFrame([(1, 7), (1, 7), (1, None), (4, None)], "race_id long, driver_id long")
    assert rows(R.race_completeness(races, results, qualifying, laps, stops)) == [
        (1, True, 3, 1, 3, 3, 2, 1), (2, False, 0, 0, 1, 0, 1, 0), (4, False, 0, 0, 0, 0, 0, 0), (5, True, 0, 0, 0, 0, 0, 0),
        (6, False, 1, 0, 0, 0, 0, 0)]


def test_tyre_wear_trend(spark, laps, stops):
    races = spark.createDataFrame([(1, 3, None), (2, 3, 2020)], "race_id long, circuit_id long, race_year int")
    assert rows(R.tyre_wear_trend(laps, stops, races)) == [(3, None, 1, 3, pytest.approx(100.0))]


def test_undercut_compares_where_both_are_known(spark):
    """Car 1 runs behind cars 2 and 3 (which share a position), stops first and gains one of the places.

    Car 3 also stops before car 2, but both are never seen together afterwards.
    """
    laps = [(1, 1, n, p) for n, p in [(1, 3), (2, None), (5, 3), (7, 1), (8, 1)]]
    laps += [(1, 2, n, p) for n, p in [(1, 2), (2, 1), (7, None), (8, 2)]] + [(1, 3, n, p) for n, p in [(1, 2), (2, 2), (5, 2)]]
    stops = [(1, 1, 1, 3), (1, 1, 2, 3), (1, 2, 1, 6), (1, 3, 1, 4), (1, 3, 2, None), (2, 1, 1, 5)]
    out = rows(undercut_report(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int"),
                               spark.createDataFrame(stops, "race_id long, driver_id long, stop int, lap int")))
    assert out == [(1, 1, 3, 2, 6, 8, True), (1, 1, 3, 3, 4, 5, False), (1, 3, 4, 2, 6, None, None)]


def test_points_breakdown_keeps_real_nulls_apart(spark):
    results = spark.createDataFrame(
        [(2024, "Red", 1, 10, 1, 25.0), (2024, "Red", 1, 11, 2, 18.0), (2024, None, 2, 10, 2, 7.0), (None, None, 2, 12, 1, None)],
        "race_year int, team string, driver_id long, race_id long, position int, points float")
    out = {r[:4]: r[4:] for r in rows(points_breakdown(results))}
    assert len(out) == 3 + 3 + 2 + 1
    assert out["all", None, None, None] == (3, 2, 50.0, None)
    assert out["season", None, None, None] == (1, 1, 0.0, 0.0) and out["season", 2024, None, None] == (2, 1, 50.0, 1.0)
    assert out["team", 2024, None, None] == (1, 0, 7.0, 0.14) and out["team", None, None, None] == (1, 1, 0.0, None)
    assert out["driver", 2024, "Red", 1] == (2, 1, 43.0, 1.0) and out["driver", None, None, 2] == (1, 1, 0.0, None)


def test_race_entries_hold_every_car_once(spark, tmp_path):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "results": table([(1, 10, 1, 5, 3, 2, 18.0, "2024-01-07"), (2, 10, 1, 5, 3, 1, 25.0, "2024-01-14"), (3, 10, 2, None, 0, None, 0.0, "2024-01-07")],
                         "result_id long, race_id long, driver_id long, constructor_id long, grid int, position int, points float, file_date string"),
        "qualifying": table([(7, 10, 2, 6, 4, "1:10.500", "1:10.250", None, "2024-01-07"), (8, 10, 2, 5, 9, None, None, None, "2024-01-07"),
                             (9, 10, None, 5, 1, None, None, None, "2024-01-07")],
                            "qualify_id long, race_id long, driver_id long, constructor_id long, position int, q1 string, q2 string, q3 string, file_date string"),
        "lap_times": table([(10, 1, 1, 1, 90000), (10, 1, 2, 2, None), (11, 3, 1, None, 80000)], "race_id long, driver_id long, lap int, position int, milliseconds int"),
        "pit_stops": table([(10, 1, 1, 20000), (10, 1, 2, None), (10, 4, 1, None)], "race_id long, driver_id long, stop int, milliseconds int"),
        "races": table([(10, 2024, datetime.date(2024, 1, 6), 3)], "race_id long, race_year int, date date, circuit_id long"),
        "circuits": table([(3, "Ring")], "circuit_id long, name string"),
        "drivers": table([(1, "Ann One"), (2, "Bo Two")], "driver_id long, name string"),
        "constructors": table([(5, "Red"), (6, "Blue")], "constructor_id long, name string")}
    wh = Warehouse(spark, str(tmp_path))
    day = datetime.date(2024, 1, 6)
    assert rows(store_race_entries(wh, tables)) == sorted([
        (10, 1, 2024, day, "Ring", "Ann One", "Red", None, None, 3, 1, 25.0, 2, 1, 90000, 2, 20000),
        (10, 2, 2024, day, "Ring", "Bo Two", "Blue", 4, 70250, 0, None, 0.0, 0, 0, None, 0, None),
        (10, 4, 2024, day, "Ring", None, None, None, None, None, None, None, 0, 0, None, 1, None),
        (11, 3, None, None, None, None, None, None, None, None, None, None, 1, 0, 80000, 0, None)], key=repr)
    described = {c.name: c.description for c in spark.catalog.listColumns(wh.table("presentation", "race_entries"))}
    assert {c: described[c] for c in DESCRIPTIONS} == DESCRIPTIONS
