"""Helpers shared by the operators: working tables, word hashes and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import new_work_dir

CHUNK_BYTES = 1 << 20
# Stands for a NULL id where arrays of whole numbers can't hold one.
NO_ID = -(1 << 63)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its own tasks and not the steps before them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte; capital and small ASCII letters share theirs."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse, modulo 2**64."""
    size = max(CHUNK_BYTES, 1 << (n - 1).bit_length()) if n else CHUNK_BYTES
    if size not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size + 1, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > CHUNK_BYTES:  # a single very long text: not worth keeping
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def text_column(batch: pa.RecordBatch, name: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts; NULL reads as empty."""
    column = batch.column(name)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches, name: str = "text", size: int = CHUNK_BYTES):
    """Cut Arrow batches into runs of whole rows holding about `size` bytes of text."""
    for batch in batches:
        _, offsets = text_column(batch, name)
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
            high = min(max(high, low + 1), low + 32768, batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def words(data: np.ndarray, offsets: np.ndarray):
    """Hash every word of a chunk of texts, ignoring the case of A to Z.

    Returns the hashes, each word's first byte, the byte after its last one, and
    for each text the index of its first word (one more entry closes the last).
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:n] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of `edges` (src, dst: long) to the smallest node it is linked to.

    Alternates between hanging the larger neighbours of a node under its smallest
    neighbour and hanging the smaller ones there, until nothing moves. Sums per
    node are combined before the shuffle and each pass ends in a written table.
    Returns (node, component) for every node but the smallest of each component.
    """
    def links(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    now = stage(edges.select(*links(F.col("src"), F.col("dst"))).where("a <> b").distinct(), "links")
    before = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before or not digest[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = digest
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stage(smaller.unionByName(low.withColumnRenamed("m", "b")).distinct(), "links")
