"""Continuous loads of deliveries that land one by one. All rows are made up for the tests."""

import pytest

from paddock import feeds as FD
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import Warehouse
from paddock.sources.deliveries import DeliveryReader, delivery_announcements
from paddock.streaming import deliveries
from paddock.streaming.continuous import start_continuous_load
from paddock.streaming.race_tables import pit_lane_rushes, start_race_table, timing_board

from fixtures import D1, D2, D3, D4, raw_feeds

OPEN = {"ingestion_date", "created_date", "updated_date"}


def rows(df):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in OPEN]).collect()), key=repr)


@pytest.fixture(scope="module")
def raws(spark):
    return raw_feeds(spark)


def land(raws, landing, dates):
    """Latest first, so that the files' times tell nothing about the order."""
    for name, raw in raws.items():
        for date in sorted(dates, reverse=True):
            part = raw.where(raw.file_date == date).drop("file_date")
            if not part.isEmpty():
                part.coalesce(1).write.parquet(f"{landing}/{name}/file_date={date}")


def test_deliveries_are_announced_in_date_order(spark, tmp_path, raws):
    land({n: raws[n] for n in ("results", "pit_stops")}, str(tmp_path), [D1, D2, D3, D4])
    seen = []
    query = (delivery_announcements(spark, str(tmp_path), ["results", "pit_stops"]).writeStream
             .foreachBatch(lambda batch, _: seen.append(sorted(tuple(r) for r in batch.collect()))).start())
    query.processAllAvailable()
    query.stop()
    assert [b for b in seen if b] == [[("pit_stops", d), ("results", d)] for d in (D1, D2, D3)] + [[("results", D4)]]
    reader = DeliveryReader({"path": f"file:{tmp_path}", "feeds": "results,missing", "deliveries": "3"})
    assert reader.read({"date": D1})[1] == {"date": D4} and reader.read({"date": D4})[1] == {"date": D4}
    assert list(reader.readBetweenOffsets({"date": D1}, {"date": D3})) == [("results", D2), ("results", D3)]


def test_continuous_load_equals_rebuild_after_each_delivery(spark, tmp_path, raws):
    """The first two deliveries, then a restart with the others: nothing is lost, and nothing logged twice."""
    wh = Warehouse(spark, f"{tmp_path}/tables")
    landing = f"{tmp_path}/landing"
    for dates in ([D1, D2], [D3, D4]):
        land(raws, landing, dates)
        query = start_continuous_load(spark, wh, landing, f"{tmp_path}/checkpoint", "test", every="0 seconds")
        query.processAllAvailable()
        query.stop()
    for feed in FD.FEEDS:
        assert rows(P.read_processed(wh, feed.name)) == rows(P.feed_state(feed, raws[feed.name], D4, "test")), feed.name
    assert rows(G.read_calculated_race_results(wh)) == rows(G.calculated_race_results_state(raws, D4))
    expected = []
    for date in (D1, D2, D3, D4):
        results = G.race_results_state(raws, date)
        touched = {r[0] for r in results.where(results.file_date == date).select("race_year").collect()}
        expected += [(date, r.race_year, r.driver_id, r.driver_name, r.total_points, r.wins)
                     for r in G.driver_standings(results).where("rank = 1").collect() if r.race_year in touched]
    assert rows(wh.read("presentation", "season_leaders").select("file_date", "race_year", "driver_id", "driver_name", "total_points", "wins")) == sorted(expected, key=repr)


def test_timing_board_follows_corrections_and_restarts(spark, tmp_path, raws):
    wh = Warehouse(spark, f"{tmp_path}/tables")
    landing = f"{tmp_path}/landing"
    for dates in ([D1, D2], [D3]):
        land({n: raws[n] for n in ("lap_times", "pit_stops")}, landing, dates)
        query = start_race_table(spark, wh, landing, "timing_board", timing_board, ["lap_times", "pit_stops"], f"{tmp_path}/checkpoint", "test")
        query.processAllAvailable()
        query.stop()
    # race, driver, lap, position, last and best lap, stops, tyre age; race 10's second lap was corrected later
    assert rows(wh.read("presentation", "timing_board")) == [
        (10, 1, 4, 1, 90104, 89999, 1, 2), (10, 2, 4, 2, 90204, 90201, 1, 1), (12, 1, 4, 1, 90104, 90101, 1, 2), (12, 3, 4, 3, 90304, 90301, 0, 4),
        (13, 1, 4, 1, 90104, 90101, 0, 4), (13, 4, 4, 4, 90404, 90401, 1, 3)]


def test_rushes_join_stops_within_the_gap(spark):
    stops = [(1, 1, "10:00:00"), (1, 2, "10:00:30"), (1, 1, "10:01:00"), (1, 3, "10:01:31"), (1, 3, "10:01:40"), (1, 4, None), (1, 4, "25:00:00"),
             (2, 1, "23:59:55"), (2, 2, "00:00:05"), (2, 3, "00:00:05")]
    table = spark.createDataFrame(stops, "race_id long, driver_id long, time string")
    assert rows(pit_lane_rushes(table)) == [(1, "10:00:00", "10:01:00", 3, 2), (2, "00:00:05", "00:00:05", 2, 2)]


def test_live_standings_join_a_batch_once(spark, tmp_path, raws, monkeypatch):
    """The merge and the search for touched seasons start from stored rows, not from the joins again."""
    land({"results": raws["results"]}, str(tmp_path), [D1, D2])
    wh = Warehouse(spark, str(tmp_path / "tables"))
    plans, upsert = [], deliveries.K.upsert
    monkeypatch.setattr(deliveries.K, "upsert", lambda df, *a, **b: (plans.append(df._jdf.queryExecution().toString()), upsert(df, *a, **b)))
    deliveries.LiveStandings(spark, wh, raws, str(tmp_path / "results")).refresh([D1, D2])
    assert len(plans) == 1 and "Join" not in plans[0]
    assert rows(wh.read("presentation", "driver_standings", G.DRIVER_STANDINGS_COLUMNS)) == rows(G.driver_standings(G.race_results_state(raws, D2)))
