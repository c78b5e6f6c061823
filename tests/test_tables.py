"""Stored-table maintenance on small invented tables."""

import threading
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paddock.operators import tables as K
from paddock.session import new_work_dir, path_exists

SCHEMA = "k bigint, v string, b int"


@pytest.fixture
def table(spark):
    """The name of a table that doesn't exist yet, in a database of its own."""
    db = f"tables_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, db)}'")
    return f"{db}.t"


def _location(spark, table, spec):
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({spec})").where("col_name = 'Location'").first()[1]


def _rows(spark, table):
    return sorted((tuple(r) for r in spark.table(table).select("k", "v", "b").collect()), key=repr)


def test_upsert_updates_inserts_and_leaves_other_partitions(spark, table):
    K.upsert(spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], SCHEMA), table, ["k"], "b")
    before = _location(spark, table, "b = 1")
    K.upsert(spark.createDataFrame([(1, "A", 0), (4, "d", 0)], SCHEMA), table, ["k"], "b")
    assert _rows(spark, table) == [(1, "A", 0), (2, "b", 0), (3, "c", 1), (4, "d", 0)]
    assert _location(spark, table, "b = 1") == before
    # replaying the same change set leaves the same rows
    K.upsert(spark.createDataFrame([(1, "A", 0), (4, "d", 0)], SCHEMA), table, ["k"], "b")
    assert _rows(spark, table) == [(1, "A", 0), (2, "b", 0), (3, "c", 1), (4, "d", 0)]


def test_upsert_rejects_null_and_repeated_keys(spark, table):
    with pytest.raises(K.DuplicateKeyError):
        K.upsert(spark.createDataFrame([(1, "a", 0), (1, "b", 0)], SCHEMA), table, ["k"], "b")
    with pytest.raises(K.DuplicateKeyError):
        K.upsert(spark.createDataFrame([(None, "a", 0)], SCHEMA), table, ["k"], "b")
    assert K.read_table(spark, table) is None


def test_newer_only_upsert_ignores_older_rows(spark, table):
    s = "k bigint, v string, file_date string, b int"
    K.upsert(spark.createDataFrame([(1, "new", "2024-02-01", 0)], s), table, ["k"], "b")
    K.upsert(spark.createDataFrame([(1, "old", "2024-01-01", 0), (2, "x", "2024-01-01", 0)], s),
             table, ["k"], "b", newer_only="file_date")
    got = sorted(tuple(r) for r in spark.table(table).select("k", "v").collect())
    assert got == [(1, "new"), (2, "x")]


def test_upsert_columns_updates_only_listed_columns_and_deletes(spark, table):
    s = "k bigint, name string, score int, b int"
    K.upsert_columns(spark.createDataFrame([(1, "one", 5, 0), (2, "two", 6, 1)], s), table, ["k"], "b",
                     ["score"], now="2024-01-01 00:00:00")
    K.upsert_columns(spark.createDataFrame([(1, "renamed", None, 0)], s), table, ["k"], "b", ["score"],
                     now="2024-02-01 00:00:00",
                     delete=spark.createDataFrame([(2,)], "k bigint"))
    rows = {r.k: r for r in spark.table(table).collect()}
    assert set(rows) == {1}
    r = rows[1]
    # the name keeps its inserted value, the score takes the update to NULL
    assert r.name == "one" and r.score is None
    assert str(r.created_date).startswith("2024-01-01") and str(r.updated_date).startswith("2024-02-01")


def test_drop_and_append_replaces_whole_partitions(spark, table):
    K.append_table(spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], SCHEMA), table, "b")
    K.drop_and_append(spark.createDataFrame([(5, "e", 0)], SCHEMA), table, "b")
    assert _rows(spark, table) == [(3, "c", 1), (5, "e", 0)]


def test_append_keeps_every_version(spark, table):
    df = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    K.append_table(df, table, "b")
    K.append_table(df, table, "b")
    assert spark.table(table).count() == 2


def test_replace_partitioned_drops_old_partitions(spark, table):
    K.replace_partitioned(spark.createDataFrame([(1, "a", 0), (2, "b", 1)], SCHEMA), table, "b")
    K.replace_partitioned(spark.createDataFrame([(3, "c", 2)], SCHEMA), table, "b")
    assert _rows(spark, table) == [(3, "c", 2)]


def test_stored_view_reads_current_data(spark, table):
    K.replace_table(spark.createDataFrame([(1, "a", 0)], SCHEMA), table)
    view = table[:-1] + "v"
    K.stored_view(spark, view, f"SELECT count(*) AS n FROM {table}")
    assert spark.table(view).first().n == 1
    K.replace_table(spark.createDataFrame([(1, "a", 0), (2, "b", 0)], SCHEMA), table)
    assert spark.table(view).first().n == 2


def test_stopped_upsert_leaves_and_restores_nothing(spark, table, monkeypatch):
    """What a run wrote before it stopped stays out of the table, also after a rebuild and the next load."""
    first = spark.createDataFrame([(i, f"v{i}", i % 3) for i in range(9)], SCHEMA)
    K.replace_partitioned(first, table, "b")
    before = _rows(spark, table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(K, "_point", stop)
        with pytest.raises(RuntimeError):
            K.upsert(spark.createDataFrame([(1, "lost", 1), (10, "lost", 1)], SCHEMA), table, ["k"], "b")
    assert _rows(spark, table) == before
    K.replace_partitioned(spark.createDataFrame([(1, "rebuilt", 1), (5, "moved", 5)], SCHEMA), table, "b")
    K.upsert(spark.createDataFrame([(7, "next", 1)], SCHEMA), table, ["k"], "b")
    assert _rows(spark, table) == [(1, "rebuilt", 1), (5, "moved", 5), (7, "next", 1)]


def test_readers_always_find_whole_partitions(spark, table):
    """A reader that never stops reading sees one version of a partition or another, with all its rows."""
    def version(n):
        return spark.range(2000).selectExpr("id AS k", f"'{n}' AS v", "0 AS b")

    K.upsert(version(0), table, ["k"], "b")
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(spark.sql(f"SELECT count(*) AS n, count(DISTINCT v) AS versions FROM {table}").first())

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 5):
        K.upsert(version(n), table, ["k"], "b")
    done.set()
    reader.join()
    assert len(seen) > 1 and {tuple(r) for r in seen} == {(2000, 1)}


def test_superseded_folders_are_no_longer_read(spark, table):
    K.replace_partitioned(spark.createDataFrame([(1, "a", 0), (2, "b", None)], SCHEMA), table, "b")
    assert K.superseded(spark, table) == []
    K.upsert(spark.createDataFrame([(1, "A", 0)], SCHEMA), table, ["k"], "b")
    old = K.superseded(spark, table)
    assert len(old) == 1 and [r.v for r in spark.read.parquet(old[0]).collect()] == ["a"]
    whole = table + "2"
    for name in "ab":
        K.replace_table(spark.createDataFrame([(1, name, 0)], SCHEMA), whole)
    assert [r.v for path in K.superseded(spark, whole) for r in spark.read.parquet(path).collect()] == ["a"]


def test_null_and_text_partitions(spark, table):
    schema = "k bigint, v string, b string"
    K.replace_partitioned(spark.createDataFrame([(1, "a", None), (2, "b", "it's 5 % / x=y"), (3, "c", "\\N")], schema), table, "b")
    K.upsert(spark.createDataFrame([(1, "A", None), (4, "d", "it's 5 % / x=y")], schema), table, ["k"], "b")
    assert _rows(spark, table) == [(1, "A", None), (2, "b", "it's 5 % / x=y"), (3, "c", "\\N"), (4, "d", "it's 5 % / x=y")]


def test_reset_layer_leaves_nothing_to_read(spark, table):
    db = table.split(".")[0]
    K.replace_partitioned(spark.createDataFrame([(1, "a", 0)], SCHEMA), table, "b")
    K.stored_view(spark, f"{db}.seen", f"SELECT * FROM {table}")
    folder = K.table_folder(spark, table)
    K.reset_layer(spark, db)
    assert spark.catalog.listTables(db) == [] and not path_exists(spark, folder)
    K.append_table(spark.createDataFrame([(2, "b", 0)], SCHEMA), table, "b")
    assert _rows(spark, table) == [(2, "b", 0)] and K.table_folder(spark, table) == folder


def test_files_keep_the_requested_order(spark, table):
    rows = spark.range(5000).selectExpr("id AS k", "uuid() AS v", "CAST(id % 2 AS int) AS b")
    K.replace_partitioned(rows, table, "b", ["v"])
    files = Path(K.table_folder(spark, table).removeprefix("file:")).rglob("*.parquet")
    values = [pq.ParquetFile(file).read(["v"])["v"].to_pylist() for file in files]
    assert sum(map(len, values)) == 5000 and all(v == sorted(v) for v in values)


def test_ensured_table_is_readable_and_typed(spark, table):
    schema = spark.createDataFrame([], SCHEMA).schema
    K.ensure_table(spark, table, schema, "b")
    stored = K.read_table(spark, table)
    assert stored.count() == 0 and dict(stored.dtypes) == {f.name: f.dataType.simpleString() for f in schema.fields}


def test_many_partitions_are_pointed_side_by_side(spark, table, monkeypatch):
    K.replace_partitioned(spark.createDataFrame([(i, "old", i) for i in range(12)], SCHEMA), table, "b")
    run, threads = type(spark).sql, set()

    def noted(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            threads.add(threading.get_ident())
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", noted)
    K.overwrite_partitions(spark.createDataFrame([(i, "new", i) for i in range(1, 12)], SCHEMA), table, "b")
    assert len(threads) > 1
    assert {(r[0], r[1]) for r in spark.table(table).collect()} == {(0, "old"), *[(i, "new") for i in range(1, 12)]}
