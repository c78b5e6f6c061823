"""Documents sampled so that sources, languages and topics reach target shares of the tokens.

Topics come from clustering word histograms. Token weights are raked: scaled to
each set of targets in turn (iterative proportional fitting) until all hold. Each
document is then kept with a probability in proportion to its weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import chunks, stage, words, text_column

BINS = 64
MOST_CELLS = 1_000_000


def histograms(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words, and how they spread over hashed bins (square roots, unit length)."""
    hashes, _, _, first = words(*text_column(batch, column))
    count = np.diff(first)
    cell = np.repeat(np.arange(len(count)), count) * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    bins = np.bincount(cell, minlength=len(count) * BINS).reshape(-1, BINS)
    return count, np.sqrt(bins / np.maximum(count, 1)[:, None])


def flattened(tokens: pd.Series, power: float) -> pd.Series:
    """Target shares between those found (power 1) and equal ones (power 0)."""
    raised = tokens.clip(lower=0).astype(float) ** power
    return raised / max(raised.sum(), 1e-300)


def completed(target: pd.Series, tokens: pd.Series) -> pd.Series:
    """Target shares of all values found: values that `target` doesn't name keep their own, the others divide the rest."""
    wanted = {None if pd.isna(value) else value: float(part) for value, part in target.items()}
    found = [None if pd.isna(value) else value for value in tokens.index]
    named = np.array([value in wanted for value in found], bool)
    own = tokens.to_numpy(float) / max(tokens.sum(), 1)
    stated = np.array([wanted.get(value, 0.0) for value in found])
    return pd.Series(np.where(named, stated * own[named].sum() / (stated.sum() or 1.0), own), tokens.index)


def attainable(held: np.ndarray, wanted: np.ndarray, total: float) -> np.ndarray:
    """Tokens to keep of each value: in proportion to `wanted`, but no more than there are.

    What scarce values can't give is spread over the others, so the sum is `total`
    if the wanted values hold that much.
    """
    low, high = 0.0, 1.0
    while high < 1e18 and np.minimum(held, high * wanted).sum() < min(total, held[wanted > 0].sum()) * (1 - 1e-9):
        low, high = high, 4 * high
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if np.minimum(held, middle * wanted).sum() < total else (low, middle)
    return np.minimum(held, high * wanted)


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], share: float = 1.0, least: float = 0.0, rounds: int = 500,
         close: float = 1e-6) -> np.ndarray:
    """Each cell's chance to be kept, so that every column's kept tokens meet its targets.

    Every round scales all columns in turn and stops when none moves by more than
    `close`. Chances stay between `least` and 1, which comes before the targets
    where both can't hold. Cells without tokens get `share`.
    """
    tokens = cells["tokens"].to_numpy(float)
    chance = np.full(len(cells), float(share))
    marginals = []
    for column, target in targets.items():
        code, values = pd.factorize(cells[column], use_na_sentinel=False)
        held = np.bincount(code, tokens, len(values))
        wanted = {None if pd.isna(value) else value: part for value, part in target.items()}
        parts = np.array([wanted.get(None if pd.isna(value) else value, 0.0) for value in values])
        marginals.append((code, attainable(held, parts, share * tokens.sum())))
    for _ in range(rounds):
        moved = 0.0
        for code, wanted in marginals:
            kept = np.bincount(code, tokens * chance, len(wanted))
            scale = np.divide(wanted, kept, out=np.ones(len(wanted)), where=kept > 0)
            moved = max(moved, np.abs(scale - 1).max(initial=0))
            chance = np.clip(chance * scale[code], least, 1)
        if moved < close:
            break
    return chance


def calibrated_sample(docs: DataFrame, id_column: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("source", "lang"),
                      topics: int = 4, power: float = 0.9, share: float = 0.85, targets: dict[str, pd.Series] | None = None,
                      result: str = "mixture", least: float = 0.0) -> DataFrame:
    """Decide which documents to keep so that marginal token shares meet their targets.

    Returns the rows of `docs` with a struct named by `result`: topic, tokens (words),
    weight, probability and kept. `share` is the part of all tokens to keep and
    `weight` what each token counts for in the mixture, 1 on average. `targets`
    maps a column of `by`, or "topic", to wanted shares by value; a column without
    any gets its own shares, flattened by `power`. Values that a column's targets don't
    name keep their own share, and the named ones divide the rest. Where a value has fewer tokens than wanted, all are kept. No
    document's chance falls below `least`, even where targets ask for less. A NULL value is a category of its own. A document's fate
    depends on a hash of its id, so repeated rows share it. The groups of values
    that occur together are fitted in one place and may number up to a million.
    """
    def describe(batches):
        for batch in chunks(batches):
            count, bins = histograms(batch, "text")
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(len(by))], pa.array(count),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * BINS), pa.array(bins.reshape(-1)))],
                [*names, "tokens", "bins"])

    names = [f"by{i}" for i in range(len(by))]
    values = docs.select(*[F.col(c).cast("string").alias(n) for c, n in zip(by, names)], F.col(text).alias("text"))
    described = stage(values.mapInArrow(describe, ", ".join(f"{n} string" for n in names) + ", tokens long, bins array<double>"), "bins")
    filled = described.where("tokens > 0").select(array_to_vector("bins").alias("features"))
    centres = (np.array(KMeans(k=topics, seed=5, maxIter=10).fit(filled).clusterCenters())
               if topics > 1 and filled.limit(2).count() > 1 else np.zeros((1, BINS)))
    half = (centres**2).sum(axis=1) / 2

    def assign(batches):
        for batch in chunks(batches, text):
            count, bins = histograms(batch, text)
            yield batch.append_column("_tokens", pa.array(count)).append_column(
                "_topic", pa.array(np.argmin(half - bins @ centres.T, axis=1).astype(np.int32)))

    kind = type(docs.schema)
    placed = docs.mapInArrow(assign, kind([*docs.schema.fields, *kind.fromDDL("_tokens long, _topic int").fields]))

    def nearest(frames):
        for frame in frames:
            bins = np.array(frame["bins"].tolist()).reshape(len(frame), BINS)
            yield frame.drop(columns="bins").assign(topic=np.argmin(half - bins @ centres.T, axis=1))

    cells = (described.mapInPandas(nearest, ", ".join(f"{n} string" for n in names) + ", tokens long, topic int")
             .groupBy(*names, "topic").agg(F.sum("tokens").alias("tokens")).limit(MOST_CELLS + 1).toPandas())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} groups of {by} and topic: rake over coarser columns")
    wanted = {}
    for column, name in [*zip(by, names), ("topic", "topic")]:
        held = cells.groupby(name, dropna=False)["tokens"].sum()
        wanted[name] = completed(targets[column], held) if column in (targets or {}) else flattened(held, power)
    chance = rake(cells, wanted, share, least)
    table = cells[[*names, "topic"]].assign(weight=chance / share, probability=chance)
    rows = [tuple(None if v is None or v != v else v for v in r) for r in table.itertuples(index=False)]
    fitted = docs.sparkSession.createDataFrame(
        [(*r[:-3], int(r[-3]), float(r[-2]), float(r[-1])) for r in rows],
        ", ".join(f"_{n} string" for n in names) + ", _t int, _weight double, _probability double")
    same = F.col("_topic") == F.col("_t")
    for column, name in zip(by, names):
        same &= placed[column].cast("string").eqNullSafe(F.col(f"_{name}"))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("mixture")), F.lit(1 << 32)) / float(1 << 32)
    return placed.join(F.broadcast(fitted), same, "left").select(
        *[placed[c] for c in docs.columns],
        F.struct(F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"), F.col("_weight").alias("weight"),
                 F.col("_probability").alias("probability"), (draw < F.col("_probability")).alias("kept")).alias(result))
