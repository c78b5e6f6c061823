"""Vectors in packed blocks, so that searches compare whole blocks with matrix arithmetic."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import stage

BLOCK = 2048
# Bytes of query vectors that every task holds at a time.
TURN_BYTES = 32 << 20
BLOCKS = "block int, ids binary, vectors binary"


def usable(table: DataFrame, id_column: str, vector: str) -> tuple[DataFrame, int, int]:
    """The searchable rows as (id, vector: array<double>), how many there are, and their dimension.

    NULL vectors, those holding NULL or non-finite components, those of
    another length than most, and rows without an id take no part. Rows that repeat an id count once,
    with the vector that sorts first.
    """
    rows = (table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0))
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .groupBy("id").agg(F.min("vector").alias("vector")))
    count, dimension = rows.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    return rows.where(F.size("vector") == (dimension or 0)), count, dimension or 0


def packed(rows: DataFrame) -> DataFrame:
    """Pack each partition's vectors into blocks named for the partition: ids and doubles as bytes."""
    def pack(batches):
        block = TaskContext.get().partitionId()
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                     pa.array([part.column("vector").flatten().to_numpy().tobytes()], pa.binary())],
                    ["block", "ids", "vectors"])
    return rows.select("id", "vector").mapInArrow(pack, BLOCKS)


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def best(ids: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` smallest keys, ties to the smaller id."""
    if len(keys) > 4 * k:
        near = np.flatnonzero(keys <= np.partition(keys, k - 1)[k - 1])
        return near[np.lexsort((ids[near], keys[near]))[:k]]
    return np.lexsort((ids, keys))[:k]


def answers(found: list[tuple], score: type) -> pd.DataFrame:
    """One frame of what several queries found, each given as its id, the ids found and their scores."""
    queries, ids, scores = zip(*found) if found else ((), (), ())
    return pd.DataFrame({"query_id": np.repeat(np.array(queries, np.int64), [len(x) for x in ids]),
                         "vec_id": np.concatenate([np.zeros(0, np.int64), *ids]),
                         "score": np.concatenate([np.zeros(0), *scores]).astype(score)})


def turns(queries: DataFrame, size: int = TURN_BYTES) -> list[list[int]]:
    """Deal packed query blocks into turns of at most `size` bytes, or one block's partition where that holds more."""
    out, held = [], size + 1
    for block, more in sorted(queries.groupBy("block").agg(F.sum(F.length("vectors"))).collect()):
        if held + more > size:
            out.append([])
            held = 0
        out[-1].append(block)
        held += more
    return out


def search(queries: DataFrame, index: DataFrame, find: Callable[[pd.Series], pd.DataFrame], k: int, score: str,
           falling: bool = False) -> DataFrame:
    """Compare every packed query block with every packed index block and keep each query's `k` first.

    `find` takes a row holding one block of each side (q_ids, q_vectors and the
    index's columns) and returns query_id, vec_id and score. The index stays where
    it is; queries are broadcast to it once, a bounded turn at a time, so that
    memory doesn't grow with the tables. Each task returns only its `k` first for a
    query. The smallest scores come first, or the largest if `falling`.
    """
    def run(frames):
        kept = None
        for frame in frames:
            found = pd.concat([kept, *(find(row) for _, row in frame.iterrows())])
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, not falling, True])
            kept = found.groupby("query_id").head(k)
        if kept is not None:
            yield kept

    schema = f"query_id long, vec_id long, score {score}"
    found = queries.sparkSession.createDataFrame([], schema)
    for blocks in turns(queries):
        asked = queries.where(F.col("block").isin(blocks)).drop("block").withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"})
        found = found.unionByName(stage(index.crossJoin(F.broadcast(asked)).mapInPandas(run, schema), "found"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score") if falling else F.asc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
