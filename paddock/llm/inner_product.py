"""Exact largest inner products by length-sorted search.

The index is cut into blocks by descending vector length. Queries first meet the
block of the longest vectors, which gives each a score its answers must reach.
In every other block, a query is skipped if even the longest vector could not
reach that score. For the rest, vectors are rotated so that the first few
coordinates carry most of the length: their partial product plus the product of
the remaining lengths (Cauchy-Schwarz) bounds the score from above, and only
pairs whose bound reaches the query's score are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import stage
from paddock.llm.vectors import BLOCK, answers, best, packed, search, unpacked, usable

PARTIAL = 16


def rotation(vectors: np.ndarray) -> np.ndarray:
    """The right singular vectors: coordinates ordered by how much length they carry."""
    return np.linalg.svd(vectors.T @ vectors)[0]


def inner_product_search(table: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                         vector: str = "embedding") -> DataFrame:
    """For each row where `is_query` holds, the `k` other rows with the largest inner product.

    Components count as floor(scale * x), so scores are whole numbers and exact.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id, and a query with fewer candidates gets them all. Which vectors take
    part is said in `vectors.usable`. The result doesn't depend on the rotation,
    which is fitted to the block of the longest vectors.
    """
    rows, count, _ = usable(table, id_column, vector)
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    index = stage(packed(rows.withColumn("length", length)
                         .repartitionByRange(count // BLOCK + 1, F.desc("length"), "id")
                         .sortWithinPartitions(F.desc("length"), "id")), "index")
    longest = index.where(F.col("block") == (index.agg(F.min("block")).first()[0] or 0)).limit(1).collect()
    first_ids, first = unpacked(longest[0]["ids"], longest[0]["vectors"]) if longest else (np.zeros(0, np.int64), np.zeros((0, 1)))
    turn = rotation(first)

    def reach(frames):
        """Add the score each query's answers must reach."""
        for frame in frames:
            floors = []
            for _, row in frame.iterrows():
                ids, vectors = unpacked(row["ids"], row["vectors"])
                scores = vectors @ first.T
                scores[ids[:, None] == first_ids] = -np.inf
                enough = scores.shape[1] > k
                floors.append((np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(ids), -np.inf)).tobytes())
            yield frame.assign(floors=floors)

    queries = packed(rows.where(is_query(F.col("id"))).repartition(count // (16 * BLOCK) + 1, "id"))
    queries = stage(queries.mapInPandas(reach, "block int, ids binary, vectors binary, floors binary"), "queries")

    def find(row: pd.Series) -> pd.DataFrame:
        q_ids, q = unpacked(row["q_ids"], row["q_vectors"])
        ids, x = unpacked(row["ids"], row["vectors"])
        floor = np.frombuffer(row["floors"], np.float64)
        q_length, x_length = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
        slack = 1e-6 * (1 + q_length * x_length.max())
        asked = np.flatnonzero(q_length * x_length.max() + slack >= floor)
        q_ids, q, floor, slack = q_ids[asked], q[asked], floor[asked], slack[asked]
        q_turned, x_turned = q @ turn, x @ turn
        bound = (q_turned[:, :PARTIAL] @ x_turned[:, :PARTIAL].T
                 + np.outer(np.linalg.norm(q_turned[:, PARTIAL:], axis=1), np.linalg.norm(x_turned[:, PARTIAL:], axis=1)))
        found = []
        for i, possible in enumerate(bound + slack[:, None] >= floor[:, None]):
            near = np.flatnonzero(possible)
            near = near[ids[near] != q_ids[i]]
            if not len(near):
                continue
            scores = x[near] @ q[i]
            top = best(ids[near], -scores, k)
            found.append((q_ids[i], ids[near[top]], scores[top]))
        return answers(found, np.int64)

    return search(queries, index, find, k, "long", falling=True)
