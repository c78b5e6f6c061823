"""Comparing a Spark DataFrame with DuckDB SQL over the same raw tables."""

import datetime
import math
import os

import duckdb

FEEDS = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops",
         "lap_times")


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(cols, data, keep):
    idx = [cols.index(c) for c in keep]
    out = [tuple(_norm(r[i]) for i in idx) for r in data]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                          for x in t))


def assert_same(df, folder, sql, exclude=(), ordered=False):
    """The DataFrame holds exactly the SQL's rows on the SQL's columns (as a multiset)."""
    cols, expected = duck(folder, sql)
    keep = [c for c in cols if c not in exclude]
    missing = [c for c in keep if c not in df.columns]
    assert not missing, f"columns missing: {missing}"
    got = df.select(*keep).collect()
    got_rows = rows(keep, [tuple(r) for r in got], keep)
    exp_rows = rows(cols, expected, keep)
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    if got_rows != exp_rows:
        diff = [(g, e) for g, e in zip(got_rows, exp_rows) if g != e][:5]
        raise AssertionError(f"rows differ, first: {diff}")
    if ordered:
        seq = [tuple(_norm(v) for v in r) for r in got]
        exp = [tuple(_norm(r[cols.index(c)]) for c in keep) for r in expected]
        assert seq == exp, "row order differs"
