"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a sample turn vectors into binary codes whose Hamming
distance follows the angle. Codes are split into substrings of one byte, and each
block of vectors is indexed by every substring. Two codes within a radius agree,
in at least one substring, up to the radius divided by the number of substrings,
so probing the substrings near the query's retrieves every code within the
radius. Retrieved vectors are ranked by their true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import stage
from paddock.llm.vectors import BLOCK, answers, best, packed, search, unpacked, usable

SAMPLE = 4096
TURNS = 2
_BYTES = np.arange(256, dtype=np.uint8)
_NEAR = [_BYTES[np.bitwise_count(_BYTES) <= d] for d in range(9)]


def learn_rotations(sample: np.ndarray, turns: int = TURNS, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotations that put vectors near the corners of a cube (iterative quantisation)."""
    centre = sample.mean(axis=0)
    x = sample - centre
    rng, turned = np.random.default_rng(seed), []
    for _ in range(turns):
        turn = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
            turn = (u @ v).T
        turned.append(turn)
    return centre, np.hstack(turned)


def codes(x: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """One bit per rotated coordinate, eight to a byte."""
    return np.packbits((x - centre) @ turn > 0, axis=1)


def learn_radius(sample: np.ndarray, code: np.ndarray, k: int, recall: float) -> int:
    """The Hamming radius that holds this share of the sample's nearest neighbours.

    Neighbours among all vectors are nearer than among a sample, so it errs on the wide side.
    """
    seen = [0]
    for i in range(0, len(sample), max(1, len(sample) // 256)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[:min(k, len(sample) - 1)]
        seen.extend(np.bitwise_count(code[near] ^ code[i]).sum(axis=1))
    return int(np.quantile(seen, recall, method="higher"))


class SubstringIndex:
    """A block's codes, listed by the value of each substring."""

    def __init__(self, code: np.ndarray):
        self.code = code
        self.order = np.argsort(code, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(code[self.order[:, j], j], np.arange(257)) for j in range(code.shape[1])])

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Every row within the radius, or the `least` nearest rows where it holds fewer."""
        met, parts = np.zeros(len(self.code), bool), self.code.shape[1]
        for j in range(parts):
            # If the first (radius mod parts) + 1 substrings differ more than the quotient, the others differ less.
            reach = radius // parts - (j > radius % parts)
            if reach < 0:
                break
            values = (_NEAR[min(reach, 8)] ^ code[j]).astype(np.int64)
            for a, b in zip(self.starts[j, values], self.starts[j, values + 1]):
                met[self.order[a:b, j]] = True
        rows = np.flatnonzero(met)
        rows = rows[np.bitwise_count(self.code[rows] ^ code).sum(axis=1) <= radius]
        if len(rows) >= min(least, len(met)):
            return rows
        distance = np.bitwise_count(self.code ^ code).sum(axis=1)
        return np.flatnonzero(distance <= np.partition(distance, min(least, len(met)) - 1)[min(least, len(met)) - 1])


def thinned(rows: DataFrame, count: int, size: int) -> DataFrame:
    """About twice `size` of the rows, those whose ids have the lowest hashes, or all if there are fewer."""
    return rows.where(F.xxhash64("id") < F.lit((2 * size << 64) // count - (1 << 63))) if count > 2 * size else rows


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, recall: float = 0.97, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """For each row where `is_query` holds, its `k` nearest other rows by Euclidean distance.

    Returns query_id, rank from 1, vec_id and score, the distance in double
    precision; ties go to the smaller vec_id, and a query with fewer candidates
    gets them all. `recall` is the share of neighbours the radius is chosen to
    hold, measured on a sample of at most 4096 vectors, to which the rotations are
    fitted too; every vector is indexed. Zero vectors take no part, nor do those
    left out by `vectors.usable`.
    """
    nonzero = table.where(F.exists(vector, lambda x: x != 0))
    rows, count, dimension = usable(nonzero, id_column, vector)
    # Every task sends the driver as many rows as the sample takes, so most are left out first.
    sample = thinned(rows, count, SAMPLE).orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    sample = np.array(sample.tolist(), np.float64).reshape(len(sample), dimension or 1)
    if not len(sample):
        sample = np.zeros((1, 1))
    centre, turn = learn_rotations(sample)
    radius = learn_radius(sample, codes(sample, centre, turn), k, recall)
    index = stage(packed(rows.repartition(count // BLOCK + 1, "id")), "index")
    queries = stage(packed(rows.where(is_query(F.col("id"))).repartition(count // (16 * BLOCK) + 1, "id")), "queries")

    def find(row: pd.Series) -> pd.DataFrame:
        q_ids, q = unpacked(row["q_ids"], row["q_vectors"])
        ids, x = unpacked(row["ids"], row["vectors"])
        tables, found = SubstringIndex(codes(x, centre, turn)), []
        for query, vector_, code in zip(q_ids, q, codes(q, centre, turn)):
            near = tables.within(code, radius, k + 1)
            near = near[ids[near] != query]
            distance = np.sqrt(((x[near] - vector_) ** 2).sum(axis=1))
            top = best(ids[near], distance, k)
            found.append((query, ids[near[top]], distance[top]))
        return answers(found, np.float64)

    return search(queries, index, find, k, "double")
