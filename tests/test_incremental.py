"""Loading deliveries one by one through the upserts equals the one-pass rebuild."""

import pytest
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.operators.tables import held_folders
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import Warehouse
from paddock.session import new_work_dir

from fixtures import D4, raw_feeds

OPEN = {"ingestion_date", "created_date", "updated_date"}


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in OPEN and c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark):
    raws = raw_feeds(spark)
    wh = Warehouse(spark, new_work_dir(spark, "test-seq"))
    for d in P.all_dates(raws):
        P.ingest_delivery(spark, wh, raws, d, "test")
        G.refresh_presentation(spark, wh, d)
    return raws, wh


@pytest.mark.parametrize("feed", [f.name for f in FD.FEEDS])
def test_processed_tables_equal_rebuild(spark, loaded, feed):
    raws, wh = loaded
    stored = P.read_processed(wh, feed)
    rebuilt = P.feed_state(FD.BY_NAME[feed], raws[feed], D4, "test")
    assert _rows(stored) == _rows(rebuilt)


def test_race_results_equal_rebuild(spark, loaded):
    raws, wh = loaded
    assert _rows(G.read_race_results(wh)) == _rows(G.race_results_state(raws, D4))


def test_standings_equal_rebuild(spark, loaded):
    raws, wh = loaded
    rr = G.race_results_state(raws, D4)
    stored = wh.read("presentation", "driver_standings", G.DRIVER_STANDINGS_COLUMNS)
    assert _rows(stored) == _rows(G.driver_standings(rr))
    stored = wh.read("presentation", "constructor_standings", G.CONSTRUCTOR_STANDINGS_COLUMNS)
    assert _rows(stored) == _rows(G.constructor_standings(rr))


def _updated(df):
    return sorted((r.driver_id, r.race_id, r.updated_date is None) for r in df.collect())


def test_scored_finishes_equal_rebuild(spark, loaded):
    raws, wh = loaded
    stored = G.read_calculated_race_results(wh)
    rebuilt = G.calculated_race_results_state(raws, D4)
    assert _rows(stored) == _rows(rebuilt)
    assert _updated(stored) == _updated(rebuilt)


def test_results_rules(spark, loaded):
    raws, wh = loaded
    res = {(r.result_id, r.race_id): r for r in P.read_processed(wh, "results").collect()}
    # the car sent twice in one delivery keeps the lowest id only
    assert (22, 12) in res and (23, 12) not in res
    # a car resent under a new id in a later delivery is stored twice
    assert (31, 13) in res and (33, 13) in res
    # a correction replaces the old row; NULL keys never reach the table
    assert res[(2, 10)].position is None and res[(2, 10)].file_date == "2024-03-10"
    assert all(k[0] is not None and k[1] is not None for k in res)
    # fastest lap speed is a number only when the text is one
    assert res[(5, 11)].fastest_lap_speed is None and res[(32, 13)].fastest_lap_speed is None
    assert res[(1, 10)].fastest_lap_speed == pytest.approx(201.5)
    rej = P.read_rejects(wh).collect()
    assert sorted(r.reason for r in rej) == ["raceId", "resultId", "resultId,raceId,driverId"]


def test_scored_finish_removed_after_demotion(spark, loaded):
    raws, wh = loaded
    crr = {(r.driver_id, r.race_id): r for r in G.read_calculated_race_results(wh).collect()}
    # driver 2 was corrected out of race 10's top ten; driver 1 out of race 13's
    assert (2, 10) not in crr and (1, 13) not in crr
    # the winner resent with new points was updated, keeping its insertion attributes
    r = crr[(4, 13)]
    assert r.points == 26 and r.calculated_points == 10 and r.updated_date is not None
    # half points truncate toward zero
    assert crr[(2, 11)].points == 12


def test_replay_changes_only_stamps(spark, loaded):
    raws, wh = loaded
    before = {f.name: _rows(P.read_processed(wh, f.name)) for f in FD.FEEDS}
    P.ingest_delivery(spark, wh, raws, D4, "test")
    after = {f.name: _rows(P.read_processed(wh, f.name)) for f in FD.FEEDS}
    assert before == after


def test_snapshot_feed_missing_from_delivery_keeps_table(spark, loaded):
    raws, wh = loaded
    # the last delivery has no circuits: the table holds the snapshot current before it
    stored = P.read_processed(wh, "circuits")
    assert {r.file_date for r in stored.collect()} == {"2024-03-10"}
    names = {r.name for r in stored.collect()}
    assert "North Ring" in names


def test_race_timestamps(spark, loaded):
    raws, wh = loaded
    races = {r.race_id: r for r in P.read_processed(wh, "races").collect()}
    assert races[10].race_timestamp is not None
    assert races[11].race_timestamp is None and races[11].time == "TBC"
    assert races[12].race_timestamp is None
    assert races[13].time is None


@pytest.mark.parametrize("feed", [f for f in FD.FEEDS if f.kind == "incremental"], ids=lambda f: f.name)
def test_rows_are_moved_once_and_sorted_only_then(spark, feed):
    """Sorting whole input files before rows are moved would spill most of a long history to disk."""
    raw = raw_feeds(spark)[feed.name]
    for rows in (P.stored_state(feed, raw, "test").sortWithinPartitions("race_bucket"), P.feed_state(feed, raw, None, "test")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        before = plan[plan.index("Exchange"):]
        assert "Sort" not in before and "Aggregate" not in before


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    """Few tasks for many rows would sort them on disk, whatever number of shuffle partitions the session has."""
    monkeypatch.setattr(K, "ROWS_PER_TASK", 2)
    raw = raw_feeds(spark)["lap_times"]
    rows = P.stored_state(FD.LAP_TIMES, raw, "test")
    assert rows.rdd.getNumPartitions() >= raw.count() / 2
    columns = [c for c in P.COLUMNS["lap_times"] if c not in ("data_source", "ingestion_date")]
    assert _rows(rows.select(*columns)) == _rows(P.feed_state(FD.LAP_TIMES, raw, None, "test", columns=columns))


@pytest.mark.parametrize("mode", ["partition_overwrite", "drop_and_append"])
def test_races_are_replaced_without_a_folder_each(spark, mode):
    raw = raw_feeds(spark)["results"]
    raw = raw.where("raceId IS NOT NULL").withColumn("raceId", F.explode(F.array("raceId", F.col("raceId") + 10_000, F.col("raceId") + 20_000)))
    wh, dates = Warehouse(spark, new_work_dir(spark, "test-races")), P.all_dates({"results": raw})
    table = wh.table("processed", f"results_{mode}")
    for before, d in [(dates[0], dates[1]), *[(None, d) for d in [*dates[2:], dates[-1]]]]:
        files = set(spark.table(f"{table}_rows").where(F.col("file_date") != d).inputFiles()) if before is None else set()
        P.alternative_results_load(spark, wh, raw, d, before, mode, "test")
        assert files <= set(spark.table(f"{table}_rows").inputFiles())
    every = P.deliveries_deduped(FD.RESULTS, raw)
    newest = every.groupBy("race_id").agg(F.max("file_date").alias("file_date"))
    expected = every.join(newest, ["race_id", "file_date"], "left_semi")
    columns = [c for c in P.COLUMNS["results"] if c not in ("data_source", "ingestion_date")]
    assert _rows(spark.table(table).select(*columns)) == _rows(expected.select(*columns))
    assert len(held_folders(spark, f"{table}_rows")) <= len(dates)


def test_appended_results_have_a_partition_per_delivery(spark):
    """However many races a delivery holds, it adds one partition."""
    raw = raw_feeds(spark)["results"].where("raceId IS NOT NULL").withColumn("raceId", F.explode(F.array("raceId", F.col("raceId") + 10_000)))
    wh, dates = Warehouse(spark, new_work_dir(spark, "test-append")), P.all_dates({"results": raw})
    P.alternative_results_load(spark, wh, raw, dates[-1], dates[-2], "append", "test")
    table = wh.table("processed", "results_append")
    assert sorted(held_folders(spark, table)) == [f"file_date={d}" for d in dates]
    columns = [c for c in P.COLUMNS["results"] if c not in ("data_source", "ingestion_date")]
    assert _rows(spark.table(table).select(*columns)) == _rows(P.deliveries_deduped(FD.RESULTS, raw).select(*columns))
