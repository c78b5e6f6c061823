"""The corpus pipeline, stage by stage, on documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, good string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(i, 60)) for i in range(60)]
    bad = [(i, prose(i, 60).upper().replace(" ", "!! ")) for i in range(60, 90)]
    shared = prose(1000, 55)
    odd = [(100, None), (101, ""), (102, good[3][1]), (103, good[4][1] + " More."), (104, prose(104, 80) + "\n" + shared),
           (105, prose(105, 80) + "\n" + shared + "é")]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 2}", len(t or ""), "x", None) for i, t in good + bad + odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_take_effect_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for i, (name, apply) in enumerate(pipeline.STAGES):
        out = pipeline.stage(apply(spark, docs, folder), f"test-{i}")
        if i < 4:
            assert out.columns == docs.columns, name
            kept.append({r["doc_id"]: r["text"] for r in out.collect()})
        docs = out
    quality, similar, cut, mixed = kept
    assert not {100, 101} & set(quality) and len([i for i in quality if i < 60]) >= 58 and len([i for i in quality if 60 <= i < 90]) <= 2
    assert set(quality) - set(similar) == {102, 103}
    assert set(cut) == set(similar) and len(cut[105]) < len(similar[105]) - 250 and cut[104] == similar[104]
    assert 0.5 * len(cut) < len(mixed) < len(cut)
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == set(mixed)


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, apply in pipeline.STAGES:
        assert apply(spark, docs, folder).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(i, prose(i, 60), "en", "s0", 1, "x", None) for i in (1, 1, 2, 3, 3, 3)] + [(3, prose(4, 60), "en", "s0", 1, "x", None)]
    docs = pipeline.stage(pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), ""), "test-repeated")
    texts = sorted((r["doc_id"], r["text"]) for r in pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert texts == sorted({(r[0], r[1]) for r in rows})
