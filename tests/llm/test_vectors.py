"""Vector searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import vectors as V
from paddock.llm.inner_product import inner_product_search
from paddock.llm.multi_index import nearest_neighbours, thinned

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.2, 2, size=(3000, 1))
    x[100:140] = x[100]
    return x.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9000, None, 0), (9050, [None] * 16, 0), (9100, [float("nan")] * 16, 0), (9150, [1.0] * 3, 0), (9200, [], 0), (None, vectors[50].tolist(), 0), (7, vectors[7].tolist(), 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_inner_products_are_exact(table, vectors):
    whole = np.floor(256 * vectors).astype(np.int64)
    ids = np.arange(len(whole))
    expected = set()
    for q in range(0, len(whole), 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        expected |= {(q, rank, i, score[i]) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in inner_product_search(table, lambda i: i % 50 == 0).collect()} == expected


def test_nearest_neighbours_are_found(table, vectors):
    out = nearest_neighbours(table, lambda i: i % 100 == 0).toPandas()
    hits = 0
    for q, found in out.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        found = found.sort_values("rank")
        assert np.allclose(found["score"], distance[found["vec_id"]], rtol=0, atol=1e-12) and found["score"].is_monotonic_increasing
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(vectors)), distance))[:10]) & set(found["vec_id"]))
    assert len(out) == 300 and hits >= 270


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 0.0], 0), (3, [1.0, 1.0], 0)], SCHEMA)
    near = nearest_neighbours(few, lambda i: i == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in near] == [(3, 1.0), (1, 2**0.5)]
    assert [r["vec_id"] for r in inner_product_search(few, lambda i: i == 0).orderBy("rank").collect()] == [3, 1, 2]
    for search in (nearest_neighbours, inner_product_search):
        assert search(few.limit(0), lambda i: i == 0).count() == 0


def test_queries_reach_the_index_in_bounded_turns(spark, table, vectors, monkeypatch):
    packed = spark.createDataFrame([(b, b"", bytes(n)) for b, n in ((0, 60), (1, 30), (1, 10), (2, 40), (3, 500), (4, 1))], V.BLOCKS)
    assert V.turns(packed, 100) == [[0, 1], [2], [3], [4]] and V.turns(packed.limit(0), 100) == []
    expected = sorted(map(tuple, inner_product_search(table, lambda i: i % 50 == 0).collect()))
    monkeypatch.setattr(V, "turns", lambda queries: [[r[0]] for r in queries.select("block").distinct().collect()])
    assert sorted(map(tuple, inner_product_search(table, lambda i: i % 50 == 0).collect())) == expected


def test_few_rows_meet_for_a_sample(spark):
    rows = spark.range(50_000)
    few = thinned(rows, 50_000, 1000)
    assert few.count() < 2500 and few.orderBy(F.xxhash64("id")).limit(1000).collect() == rows.orderBy(F.xxhash64("id")).limit(1000).collect()
    assert thinned(rows, 50_000, 25_000).count() == 50_000
