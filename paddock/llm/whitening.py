"""Embeddings whitened by the covariance of their distinct vectors.

Rows with the same vector are counted once and kept with their number, which may
serve as a weight. Partitions multiply their centred vectors into partial covariance
matrices, which Spark adds up cell by cell. Each distinct vector is then whitened
once and joined back to its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import stage

SAFE = 1 << 62


def matrix(column: pd.Series, kind=np.int64) -> np.ndarray:
    return np.array(column.tolist(), kind)


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """Whole numbers that can't overflow: as they are while results stay below `bound`, else Python's own."""
    return values if bound < SAFE else values.astype(object)


def largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def weighted_sums(groups: DataFrame) -> tuple[int, list[int]]:
    """The sum of all weights, and of the weighted vectors (exact)."""
    def partial(frames):
        for frame in frames:
            x, w = matrix(frame["x"]), frame["weight"].to_numpy(np.int64)
            sums = (exact(x, largest(x) * int(w.sum())) * w[:, None]).sum(axis=0)
            yield pd.DataFrame({"i": np.arange(-1, len(sums)), "value": [str(v) for v in (w.sum(), *sums)]})

    cells = groups.select("x", "weight").mapInPandas(partial, "i int, value string")
    found = sorted(cells.groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    return (int(found[0][1]), [int(r[1]) for r in found[1:]]) if found else (0, [])


def covariance(groups: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """The weighted covariance of an array column, centred before multiplying, divided by all weights."""
    d = len(mean)

    def partial(frames):
        part = np.zeros((d, d))
        for frame in frames:
            if len(frame):
                centred = matrix(frame[column], np.float64) - mean
                part += (centred * frame["weight"].to_numpy(np.float64)[:, None]).T @ centred
        i, j = np.triu_indices(d)
        yield pd.DataFrame({"i": i, "j": j, "value": part[i, j]})

    out = np.zeros((d, d))
    for i, j, value in groups.select(column, "weight").mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value / total
    return out


def whiten(table: DataFrame, components: int = 4, scale: int = 256, counted: bool = False, id_column: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Project every vector on the main components of all, each with a variance of one.

    Components count as floor(scale * value). `counted` weighs each distinct vector by
    its rows; else each counts once. Returns a row for each row of `table`: the id, n
    (sum of weights), `deviation` (squared distance of n times the vector from the sum
    of all: exact, as decimal(38,0), NULL if longer), `whitened` and `explained` (share
    of the variance) by component, and `identity_error`: how far the covariance of the
    whitened vectors is from the identity, measured on them.

    Rows whose vector is NULL, empty, of another length than most, or holds NULL or
    non-finite values are left out. Repeated rows each return. A component without
    variance, as when all vectors are equal, is NULL. Of a component's two signs,
    the one whose largest entry is positive is taken. Matrices have one cell for each
    pair of dimensions, whatever the number of rows.
    """
    rows = (table.select(F.col(id_column).alias("_id"), F.col(vector).cast("array<double>").alias("v")).where(F.size("v") > 0)
            .where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))))
    length = rows.agg(F.mode(F.size("v"), True)).first()[0] or 0
    rows = rows.where(F.size("v") == length).select("_id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    groups = stage(rows.groupBy("x").agg((F.count("*") if counted else F.lit(1)).cast("long").alias("weight")), "distinct")
    n, sums = weighted_sums(groups)
    mean = np.array([s / n for s in sums])
    found = covariance(groups, "x", mean, n)
    values, vectors = np.linalg.eigh(found) if length else (np.zeros(0), np.zeros((0, 0)))
    first = np.argsort(-values, kind="stable")[:components]
    values, vectors, trace = values[first], vectors[:, first], np.trace(found)
    vectors = vectors * np.where(vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1)
    flat = values <= trace * length * np.finfo(float).eps
    turn = vectors / np.sqrt(np.where(flat, 1, values))

    def project(frames):
        for frame in frames:
            if len(frame):
                x = matrix(frame["x"])
                whole = exact(x, (n * largest(x) + max(map(abs, sums))) ** 2 * length)
                off = ((whole * n - np.array(sums, whole.dtype)) ** 2).sum(axis=1)
                yield pd.DataFrame({"x": frame["x"], "weight": frame["weight"], "deviation": [str(v) for v in off],
                                    "whitened": list((x - mean) @ turn)})

    done = stage(groups.mapInPandas(project, "x array<long>, weight long, deviation string, whitened array<double>"), "whitened")
    kept = np.flatnonzero(~flat)
    error = None
    if len(kept):
        centre = done.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(len(values))]).first()
        spread = covariance(done, "whitened", np.array(centre, float), n)[np.ix_(kept, kept)]
        error = float(np.abs(spread - np.eye(len(kept))).max())
    parts = F.array(*[F.struct(F.lit(i + 1).alias("component"), (F.lit(None) if flat[i] else F.col("whitened")[i]).cast("double").alias("whitened"),
                               F.lit(float(values[i] / trace) if trace > 0 else 0.0).alias("explained")) for i in range(len(values))])
    if not len(values):
        parts = parts.cast("array<struct<component:int,whitened:double,explained:double>>")
    return rows.join(done, "x").select(
        F.col("_id").alias(id_column), F.lit(n).cast("long").alias("n"), F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"),
        F.lit(error).cast("double").alias("identity_error"), parts.alias("components"))
