"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

import pytest

from paddock import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["driver_standings", "dominant_drivers", "gap_to_leader",
                                  "fastest_laps", "tyre_stints", "teammate_head_to_head",
                                  "driver_standings_by_date", "delivery_quality_report"])
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_delivery_filter_reaches_the_scan(spark, sf001):
    raws = jobs.load_feeds(spark, sf001, ["results"])
    plan = _plan(jobs.state(raws, "results", "2024-06-30"))
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date,2024-06-30)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.fastest_laps(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan[scan.index("ReadSchema"):]
    assert "position" not in schema and "url" not in schema


def test_refresh_reads_one_delivery_through_a_pushed_filter(spark):
    from paddock.plans import presentation as G
    from paddock.plans import processed as P
    from paddock.plans.layers import Warehouse
    from paddock.session import new_work_dir

    from fixtures import D3, raw_feeds

    raws = raw_feeds(spark)
    wh = Warehouse(spark, new_work_dir(spark, "t-plan"))
    P.catch_up(spark, wh, raws, D3, "test")
    plan = _plan(G._delivered(wh, D3))
    assert f"EqualTo(file_date,{D3})" in plan


def test_race_entries_read_no_lap_texts(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "store_race_entries", lambda wh, tables: tables["lap_times"])
    plan = _plan(jobs.race_entry_table(spark, sf001))
    schema = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("ReadSchema")[1]
    assert "milliseconds" in schema and "time" not in schema


def test_stored_rows_are_sorted_once(spark):
    """Rows are written in the order in which the newest of each key was found."""
    from pathlib import Path

    import pyarrow.parquet as pq

    from paddock import feeds as FD
    from paddock.operators.tables import table_folder
    from paddock.plans import processed as P
    from paddock.plans.layers import Warehouse
    from paddock.session import new_work_dir

    # Made-up laps: the higher the race, the earlier its delivery.
    laps = spark.range(2000).selectExpr("id % 100 AS raceId", "1L AS driverId", "CAST(id AS int) AS lap", "1 AS position", "'1:30.000' AS time",
                                        "90000 AS milliseconds", "concat('2026-01-', 28 - id % 100 DIV 5) AS file_date")
    wh = Warehouse(spark, new_work_dir(spark, "t-order"))
    P.write_state(wh, FD.LAP_TIMES, laps, "2026-12-31", "test")
    files = list(Path(table_folder(spark, wh.table("processed", "lap_times")).removeprefix("file:")).rglob("*.parquet"))
    keys = [[tuple(r.values()) for r in pq.ParquetFile(f).read(["race_id", "driver_id", "lap"]).to_pylist()] for f in files]
    assert sum(map(len, keys)) == 2000 and all(k == sorted(k) for k in keys)
