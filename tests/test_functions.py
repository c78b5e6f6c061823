"""Column expressions on small rows built by the tests."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paddock.functions import (
    combine_timestamp,
    flatten_name,
    lenient_double,
    null_escaped,
    parse_clock_ms,
    position_points,
    rounded_mean,
    truncate_points,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_null_escaped_keeps_other_text(spark):
    got = _one(spark, null_escaped("s"), [("\\N",), (" \\N",), ("N",), (None,), ("Ünï",)], "s string")
    assert got == [None, " \\N", "N", None, "Ünï"]


def test_lenient_double(spark):
    got = _one(spark, lenient_double("s"),
               [("201.5",), ("\\N",), ("fast",), ("", ), ("NaN",), ("1e3",), ("-3",)], "s string")
    assert got == [201.5, None, None, None, None, 1000.0, -3.0]


def test_flatten_name(spark):
    rows = [(("Ana", "Lind"),), (("Bo", None),), ((" Cy ", "Ørn"),)]
    got = _one(spark, flatten_name("n"), rows, "n struct<forename:string,surname:string>")
    assert got == ["Ana Lind", None, " Cy  Ørn"]


def test_parse_clock_ms(spark):
    rows = [("1:23.456",), ("23.456",), ("61.000",), ("1:60.000",), ("1:23.45",), ("\\N",),
            (None,), ("10:00.001",), ("0.999",)]
    got = _one(spark, parse_clock_ms("s"), rows, "s string")
    assert got == [83456, 23456, None, None, None, None, None, 600001, 999]


def test_combine_timestamp_zone(spark):
    rows = [(datetime.date(2021, 3, 28), "15:00:00"), (datetime.date(2021, 3, 28), "TBC"),
            (datetime.date(2021, 3, 28), "15:00"), (datetime.date(2021, 3, 28), "24:00:00"),
            (datetime.date(2021, 3, 28), None)]
    df = spark.createDataFrame(rows, "d date, t string")
    utc = [r[0] for r in df.select(combine_timestamp("d", "t", "UTC").cast("string")).collect()]
    assert utc == ["2021-03-28 15:00:00", None, None, None, None]
    ny = df.select(F.unix_timestamp(combine_timestamp("d", "t", "America/New_York"))).first()[0]
    base = df.select(F.unix_timestamp(combine_timestamp("d", "t", "UTC"))).first()[0]
    assert ny - base == 4 * 3600


def test_position_points_and_truncation(spark):
    assert _one(spark, position_points("p"), [(1,), (10,)], "p int") == [10, 1]
    got = _one(spark, truncate_points("x"), [(4.5,), (0.5,), (25.0,), (None,), (-1.5,)], "x float")
    assert got == [4, 0, 25, None, -1]


def test_rounded_mean_is_exact_half_up(spark):
    cases = [(t, n) for n in range(1, 401, 7) for t in range(n, 10 * n + 1, 3)]
    cases += [(201, 200), (1005, 1000), (2, 3), (1, 8)]
    got = _one(spark, rounded_mean("t", "n"), cases, "t bigint, n bigint")
    want = [float((Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for t, n in cases]
    assert got == want
    assert got[-4] == pytest.approx(1.01)
