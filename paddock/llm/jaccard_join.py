"""Documents that share most of their word n-grams, found by bands of MinHash values.

Every set of n-grams gets a key per band, and two documents are candidates where a
key is equal. The number of values in a band follows from the similarity asked for
and the target recall. Candidates are then compared exactly.

Documents with equal n-gram sets are one class and are compared once. The
candidates of a pair of blocks are compared together, so a very large group is
spread over many tasks, and a task returns link counts and a spanning forest
of what it found instead of every pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import chunks, connected_components, mix, stage, text_column, words

SET_BITS = np.uint64((1 << 48) - 1)
BLOCK = 512
COLUMNS = 4096


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """Shorten the matched prefix from `depth` until the forest reaches the target recall."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def ngrams(batch: pa.RecordBatch, n: int, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted 48-bit hashes, and where each text's begin.

    A text with fewer than `n` words has one n-gram, all its words; one without words has none.
    """
    hashes, _, _, first = words(*text_column(batch, column))
    counts = np.diff(first)
    grams, text = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    if len(hashes) >= n:
        last = len(hashes) - n + 1
        grams = np.zeros(last, np.uint64)
        for i in range(n):
            grams = mix(grams + hashes[i:i + last])
        whole = rows[:last] == rows[n - 1:]
        grams, text = grams[whole], rows[:last][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [mix(np.array([sum(int(h) * (3 + 2 * i) for i, h in enumerate(hashes[first[r]:first[r + 1]]))
                               & (2**64 - 1)], np.uint64))[0] for r in short]
        grams, text = np.append(grams, np.array(whole, np.uint64)), np.append(text, short.astype(np.uint64))
    packed = np.sort((text << np.uint64(48)) | (grams & SET_BITS))
    packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))] if len(packed) else packed
    return packed & SET_BITS, np.searchsorted(packed >> np.uint64(48), np.arange(len(counts) + 1))


def forest_keys(grams: np.ndarray, first: np.ndarray, trees: int, length: int) -> np.ndarray:
    """The signature prefix of each text (at least one n-gram each) in every tree."""
    seeds = mix(np.arange(1, 2 * trees * length + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    low = mix(grams).astype(np.uint32)
    keys = np.zeros((len(first), trees), np.uint64)
    for tree in range(trees):
        key = np.full(len(first), tree + 1, np.uint64)
        for i in range(length):
            a, b = seeds[2 * (tree * length + i):][:2]
            values = low * a
            values ^= values >> np.uint32(15)
            values *= b
            key = mix(key + np.minimum.reduceat(values, first))
        keys[:, tree] = key
    return keys


def similar(sets: list[np.ndarray], similarity: float, cross: np.ndarray | None) -> np.ndarray:
    """Which of the sorted sets are at least this similar; exact, by counting common members.

    `cross` marks the sets of a first block, to be compared only with the others.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    members, row = np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(np.int64))
    _, column, count = np.unique(members, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        part = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    if cross is not None:
        linked &= cross[:, None] != cross
    return linked


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row the smallest row it is connected to."""
    head = np.arange(len(linked))
    while True:
        least = np.minimum(head, np.where(linked, head, len(head)).min(axis=1, initial=len(head)))
        least = np.minimum(least, least[least])
        if (least == head).all():
            return head
        head = least


def ngram_jaccard_join(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.8,
                       n: int = 5, recall: float = 0.9995, trees: int = 48, depth: int = 12) -> DataFrame:
    """Link documents whose sets of word n-grams have at least this Jaccard similarity.

    Returns one row per distinct id: `class_id`, the smallest id it is linked to
    directly or through others (itself if none), `copy_of`, the smallest id with
    the same n-grams, and `n_links`, how many other documents it is similar to.
    Words are separated by white space; A to Z match a to z. A text of fewer
    than `n` words is compared as a whole. NULL, empty and blank texts have no
    links. Rows that repeat an id count once, with the text that sorts first.
    """
    length = prefix_length(similarity, trees, depth, recall)
    rows = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text).alias("text"))

    def sketch(batches):
        for batch in chunks(batches):
            grams, first = ngrams(batch, n)
            size = np.diff(first)
            full = np.flatnonzero(size)
            shape = np.zeros((2, len(size)), np.uint64)
            keys = np.zeros((0, trees), np.uint64)
            if len(full):
                shape[0, full] = np.add.reduceat(mix(grams), first[full])
                shape[1, full] = np.add.reduceat(mix(grams ^ SET_BITS), first[full])
                keys = forest_keys(grams, first[full], trees, length)
            lists = np.zeros(len(size) + 1, np.int32)
            lists[1:] = np.cumsum(size > 0) * trees
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(shape[0].view(np.int64)), pa.array(shape[1].view(np.int64)), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.reshape(-1).view(np.int64)))],
                ["_id", "shape", "shape2", "size", "keys"])

    sketches = stage(rows.mapInArrow(sketch, "_id long, shape long, shape2 long, size long, keys array<long>"), "sketches")
    shape = ["shape", "shape2", "size"]
    ids = sketches.groupBy("_id").agg(F.min(F.struct(*shape)).alias("s")).select("_id", "s.*")
    classes = (ids.where("size > 0").groupBy(*shape).agg(F.min("_id").alias("copy_of"), F.count("*").alias("copies")))
    members = stage(ids.join(classes, shape, "left"), "classes")
    heads = members.where("_id = copy_of").select("_id", "copies", *shape)

    branches = (sketches.join(heads.select("_id", *shape), ["_id", *shape], "left_semi").dropDuplicates(["_id"])
                .select("_id", F.explode("keys").alias("key")))
    met = branches.groupBy("key").agg(F.min("_id").alias("dst"), F.max("_id").alias("top")).where("dst < top")
    near = branches.join(met, "key").where("_id <> dst").select(F.col("_id").alias("src"), "dst").distinct()
    groups = connected_components(near)
    groups = stage(groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()), "groups")

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    texts = (groups.join(blocks, "component")
             .join(heads, F.col("node") == F.col("_id")).select("_id", "component", "blocks", "copies", *shape)
             .join(rows, "_id"))

    def sets(batches):
        for batch in chunks(batches):
            grams, first = ngrams(batch, n)
            shape = np.zeros(batch.num_rows, np.uint64)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                shape[full] = np.add.reduceat(mix(grams), first[full])
            keep = shape.view(np.int64) == batch.column("shape").to_numpy()
            found = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("_id", "component", "blocks", "copies")],
                                              pa.array(found, pa.binary())],
                                             ["_id", "component", "blocks", "copies", "grams"]).filter(pa.array(keep))

    own = F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int")
    pairs = (texts.mapInArrow(sets, "_id long, component long, blocks int, copies long, grams binary")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("_id").sort_values("_id", ignore_index=True)
        cross = None if key[1] == key[2] else group["own"].to_numpy() == key[1]
        linked = similar([np.frombuffer(g, np.uint64) for g in group["grams"]], similarity, cross)
        return pd.DataFrame({"_id": group["_id"], "found": linked @ group["copies"].to_numpy(),
                             "head": group["_id"].to_numpy()[forest(linked)]})

    links = stage(pairs.groupBy("component", "low", "high").applyInPandas(compare, "_id long, found long, head long"), "found")
    final = connected_components(links.where("_id <> head").select(F.col("_id").alias("src"), F.col("head").alias("dst")))
    found = links.groupBy("_id").agg(F.sum("found").alias("found"))
    known = (found.join(final, F.col("_id") == F.col("node"), "left")
             .select(F.col("_id").alias("copy_of"), "found", F.coalesce("component", "_id").alias("head")))
    return (members.join(known, "copy_of", "left")
            .select(F.col("_id").alias(id_column), F.coalesce("head", "copy_of", "_id").alias("class_id"),
                    F.coalesce("copy_of", "_id").alias("copy_of"),
                    (F.coalesce("found", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))
