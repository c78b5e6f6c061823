"""Late and withdrawn deliveries, resets and restated names, against tables computed afresh."""

import math

import pytest
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.plans import maintenance as M
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import LAYER_TABLES, Warehouse
from paddock.plans.rating import driver_skill_rating
from paddock.plans.season_statistics import driver_season_statistics
from paddock.session import new_work_dir

from fixtures import D1, D2, D3, D4, raw_feeds

STAMPS = {"ingestion_date", "created_date", "updated_date", "data_source"}


def loaded(spark, raws):
    wh = Warehouse(spark, new_work_dir(spark, "test-maintenance"))
    P.catch_up(spark, wh, raws, D4, "test")
    G.write_presentation_state(spark, wh, raws, D4)
    return wh


def without(raws, date):
    return {name: raw.where(F.col("file_date") != date) for name, raw in raws.items()}


def content(wh):
    """All rows of all tables, apart from audit columns."""
    found = {}
    for layer, tables in LAYER_TABLES.items():
        for name in tables:
            table = wh.read(layer, name)
            columns = sorted(set(table.columns) - STAMPS) if table is not None else []
            found[name] = sorted((tuple(r) for r in table.select(*columns).collect()), key=repr) if columns else []
    return found


@pytest.mark.parametrize("late", [D2, D3, D4])
def test_late_delivery_ends_as_if_in_time(spark, late):
    raws = raw_feeds(spark)
    wh = loaded(spark, without(raws, late))
    expected = content(loaded(spark, raws))
    M.load_late_delivery(spark, wh, raws, late, "late source")
    assert content(wh) == expected
    sources = {(r.file_date == late, r.data_source) for f in FD.INCREMENTAL_FEEDS for r in P.read_processed(wh, f.name).collect()}
    assert sources <= {(True, "late source"), (False, "test")}
    M.load_late_delivery(spark, wh, raws, late, "late source")
    assert content(wh) == expected


@pytest.mark.parametrize("faulty", [D1, D3, D4])
def test_withdrawn_delivery_leaves_no_trace(spark, faulty):
    raws = raw_feeds(spark)
    wh = loaded(spark, raws)
    before = {(r.race_year, r.driver_id): r for r in wh.read("presentation", "driver_standings").collect()}
    changes = M.withdraw_delivery(spark, wh, raws, faulty, "test").collect()
    assert content(wh) == content(loaded(spark, without(raws, faulty)))
    after = {(r.race_year, r.driver_id): r for r in wh.read("presentation", "driver_standings").collect()}

    def figures(row):
        return (row.total_points, row.wins, row.rank) if row else (None, None, None)

    expected = {k: (figures(before.get(k)), figures(after.get(k))) for k in before.keys() | after.keys()
                if figures(before.get(k)) != figures(after.get(k))}
    got = {(r.race_year, r.driver_id): ((r.points_before, r.wins_before, r.rank_before), (r.points_after, r.wins_after, r.rank_after))
           for r in changes}
    assert got == expected and len(changes) == len(got)
    assert M.withdraw_delivery(spark, wh, raws, faulty, "test").isEmpty()


def test_reset_leaves_nothing_and_the_next_load_starts_afresh(spark):
    raws = raw_feeds(spark)
    wh = loaded(spark, raws)
    held = {name: len(rows) for name, rows in content(wh).items()}
    assert {r.table_name: r.rows_dropped for r in M.reset_layers(spark, wh).collect()} == held
    assert not any(content(wh).values())
    assert M.reset_layers(spark, wh).isEmpty()
    for date in (D1, D2):
        P.ingest_delivery(spark, wh, raws, date, "test")
        G.refresh_presentation(spark, wh, date)
    early = {name: raw.where(F.col("file_date") <= D2) for name, raw in raws.items()}
    assert content(wh) == content(loaded(spark, early))


def test_restated_names(spark):
    raws = raw_feeds(spark)
    wh = loaded(spark, raws)
    changes = {(r.race_id, r.driver_id, r.attribute): (r.old_value, r.new_value)
               for r in M.restate_race_results(spark, wh, raws).collect()}
    # Race 10 was loaded when the team had its old name; driver 1 had number 7 then.
    assert changes[10, 1, "team"] == ("Red Team", "Red Racing")
    assert changes[10, 1, "driver_number"] == ("7", "8")
    assert changes[11, 2, "driver_nationality"] == (" Feloni", "feloni")
    assert not any(attribute in ("race_name", "race_date") for *_, attribute in changes)
    results = G.read_race_results(wh)
    assert "Red Team" not in {r.team for r in results.collect()}
    assert "Red Team" not in {r.team for r in G.read_calculated_race_results(wh).collect()}
    teams = wh.read("presentation", "constructor_standings", G.CONSTRUCTOR_STANDINGS_COLUMNS)
    assert sorted(map(tuple, teams.collect())) == sorted(map(tuple, G.constructor_standings(results).collect()))
    assert M.restate_race_results(spark, wh, raws).isEmpty()


def test_season_statistics_from_named_tables(spark):
    wh = loaded(spark, raw_feeds(spark))
    rows = driver_season_statistics(spark, wh.database("processed"), wh.database("presentation"))
    found = {(r.race_year, r.driver_id): (r.podiums, r.poles, r.laps, r.pit_stops) for r in rows.collect()}
    assert found[2023, 1] == (2, 1, 4, 1)
    # Race 12 was in no snapshot yet when its results came, so its winner has no podium; laps and stops count.
    assert found[2024, 1] == (0, 1, 8, 1)
    assert found[2024, 4] == (1, 0, 4, 1)
    assert found[2023, 3] == (1, 0, 0, 0)


def test_ratings_maximise_the_penalised_likelihood(spark):
    # Made-up duels: the sixth driver only tied, so there is nothing to learn about them.
    duels = [(1, 2, 7, 1), (2, 3, 4, 4), (1, 3, 3, 0), (4, 5, 0, 9), (3, 4, 1, 2), (2, 1, 1, 2), (5, 6, 0, 0)]
    table = spark.createDataFrame(duels, "driver_a bigint, driver_b bigint, a_ahead bigint, b_ahead bigint")
    found = {r.driver_id: r for r in driver_skill_rating(table).collect()}
    rating = {d: math.log(r.strength / (1 - r.strength)) for d, r in found.items()}
    # At the maximum the gradient is zero: wins less expected wins equal the rating.
    for driver in rating:
        gradient = -rating[driver]
        for a, b, won, lost in duels:
            if driver in (a, b):
                chance = 1 / (1 + math.exp(rating[b] - rating[a]))
                gradient += (won - (won + lost) * chance) * (1 if driver == a else -1)
        assert abs(gradient) < 1e-3
    assert (found[1].duels, found[1].won) == (14, 12)
    assert found[6].strength == 0.5 and found[6].duels == 0
    assert driver_skill_rating(table.where("a_ahead < 0")).isEmpty()
