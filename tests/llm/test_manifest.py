"""The hash tree against a plain version. All rows are made up for the tests."""

import hashlib

import pytest

from paddock.llm.manifest import build_manifest, folded

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(hashes):
    """The root of a list of hashes, and each one's siblings joined together."""
    place, siblings, level = list(range(len(hashes))), [""] * len(hashes), list(hashes)
    while len(level) > 1:
        for i, at in enumerate(place):
            run = level[at // 16 * 16:at // 16 * 16 + 16]
            siblings[i] += "".join(run[:at % 16] + run[at % 16 + 1:])
            place[i] = at // 16
        level = [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], siblings


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, sha(*map(field, r[:5])))):
        groups.setdefault(row[1], []).append(sha(*map(field, row[:5])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree(groups[name]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return {(leaf, trees[name][0], root, own + high) for name, high in zip(names, above)
            for leaf, own in zip(groups[name], trees[name][1])}


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 18, "": 1, "big": 700, "Z": 16, "é": 17, "a": 257, "￿": 2, "𝄞": 3}
    made = [(name, i) for name, size in sizes.items() for i in range(size)] + [(f"s{i}", 0) for i in range(20)]
    out = [(n * 7919 % 10007, source, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"Text Ü {i}", 1, "clash")
           for n, (source, i) in enumerate(made)]
    return [*out, out[30], out[30], (None, "a", None, None, "", 0, None), (5, "a", "1:", None, "-", 0, None)]


def test_manifest_equals_plain_version(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), COLUMNS)
    got = [(r["leaf"], r["subroot"], r["root"], "".join(a["left"] + a["right"] for a in r["above"])) for r in manifest.collect()]
    assert len(got) == len(rows) and set(got) == plain_manifest(rows)


def test_only_changed_rows_fail(spark, rows):
    from pyspark.sql import functions as F
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, changed={"text": F.lower("text")})
    out = manifest.select("leaf", "seen", (folded(F.col("seen"), F.col("above")) == F.col("root")).alias("same")).collect()
    assert {r["leaf"] == r["seen"] for r in out} == {True, False}
    assert all(r["same"] == (r["leaf"] == r["seen"]) for r in out)


def test_one_row_and_none(spark, rows):
    table = spark.createDataFrame(rows[:1], SCHEMA)
    only = build_manifest(table, COLUMNS).collect()
    assert [(r["leaf"], r["root"], r["above"]) for r in only] == [(only[0]["subroot"], only[0]["leaf"], [])]
    assert build_manifest(table.limit(0), COLUMNS).count() == 0
