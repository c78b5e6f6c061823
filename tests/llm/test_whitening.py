"""Whitening against plain arithmetic, on vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from paddock.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(11)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).astype(float)
    x[50:180] = x[50]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 0), (901, [None] * 6, 0), (902, [float("nan")] * 6, 0), (903, [1.0] * 3, 0), (904, [], 0), (905, [float("-inf")] * 6, 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *odd, rows[7], (None, rows[8][1], 1)], SCHEMA)


@pytest.mark.parametrize("counted", [False, True])
def test_whitening_equals_plain_version(table, vectors, counted):
    whole = np.floor(256 * np.vstack([vectors, vectors[7:9]])).astype(np.int64)
    fit = whole if counted else np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    out = whiten(table, counted=counted).collect()
    assert len(out) == len(whole) and {r["n"] for r in out} == {n}
    for row in out:
        if row["vec_id"] is None:
            continue
        x = whole[row["vec_id"]]
        assert int(row["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for i, part in enumerate(row["components"]):
            value = np.array([float(Fraction(int(a)) - Fraction(int(s), n)) for a, s in zip(x, sums)]) @ axes[:, -1 - i] / values[-1 - i]**0.5
            assert part["component"] == i + 1 and abs(part["whitened"]) == pytest.approx(abs(value), abs=1e-9)
            assert part["explained"] == pytest.approx(values[-1 - i] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_vectors_without_variance_and_empty_tables(spark, table):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)] + [(3, [2.0, 2.0], 0)], SCHEMA)
    parts = [[p["whitened"] for p in r["components"]] for r in whiten(same).orderBy("vec_id").collect()]
    assert [p[0] for p in parts] == pytest.approx([-1, -1, -1, 1]) and {p[1] for p in parts} == {None}
    assert [p["whitened"] for p in whiten(same.limit(1)).first()["components"]] == [None, None]
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id in (900, 904)")).count() == 0


def test_huge_values_stay_exact(spark):
    rows = [(0, [3e15, 0.0], 0), (1, [-3e15, 1.0], 0), (2, [1e38, 1.0], 0)]
    out = {r["vec_id"]: r["deviation"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = [[int(np.floor(256 * float(np.float32(c)))) for c in v] for _, v, _ in rows[:2]] + [[2**63 - 1, 256]]
    sums = [sum(c) for c in zip(*x)]
    exact = [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    assert {k: None if v is None else int(v) for k, v in out.items()} == {i: v if v < 10**38 else None for i, v in enumerate(exact)}
