"""Document quality from its lines, labelled good or bad by a linear-chain conditional random field.

Each line is described by a few shares (capitals, symbols, repeated words and so
on), its neighbours' included. The field scores every line by these and by how well
its label fits the labels around it; forward and backward passes give each line's
probability of being good. A document's quality is their mean, weighted by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import chunks, text_column, words

SAMPLE = 4000
UPPER, LOWER, DIGIT, SPACE, STOP, SYMBOL, OTHER = range(7)


def _kinds() -> np.ndarray:
    kind = np.full(256, OTHER, np.int64)
    kind[33:127] = SYMBOL
    kind[[*range(9, 14), 32]] = SPACE
    kind[48:58], kind[65:91], kind[97:123] = DIGIT, UPPER, LOWER
    kind[[ord(c) for c in ".,;:'\"-?()"]] = STOP
    return kind


_KIND = _kinds()
FEATURES = 11


def line_features(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that has words, its length in bytes, and where each text's lines begin."""
    data, offsets = text_column(batch, column)
    hashes, starts, ends, _ = words(data, offsets)
    if not len(hashes):
        return np.zeros((0, 3 * FEATURES + 1)), np.zeros(0), np.zeros(len(offsets), np.int64)
    begins = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)))
    begins = begins[begins < len(data)]
    line = np.searchsorted(begins, starts, "right") - 1
    sizes = np.diff(np.append(begins, len(data)))
    kinds = np.bincount(np.repeat(np.arange(len(begins)), sizes) * 7 + _KIND[data], minlength=7 * len(begins)).reshape(-1, 7)
    count = np.bincount(line, minlength=len(begins))
    text = np.searchsorted(offsets, starts, "right").astype(np.uint64)
    again = np.ones(len(hashes), bool)
    again[np.unique((text << np.uint64(48)) | (hashes >> np.uint64(16)), return_index=True)[1]] = False
    long = ends - starts >= 7
    twice = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])))
    per_line = [np.bincount(line, weights=x, minlength=len(begins)) for x in (twice, again & long, long, ends - starts)]
    full = count > 0
    last = np.zeros(len(begins), np.int64)
    last[line] = ends - 1
    letters = np.maximum(kinds[:, UPPER] + kinds[:, LOWER], 1)
    seen = np.maximum(kinds.sum(axis=1) - kinds[:, SPACE], 1)
    own = np.column_stack([
        np.log1p(count) / 3, per_line[3] / np.maximum(count, 1) / 8, 3 * kinds[:, UPPER] / letters, 3 * kinds[:, DIGIT] / seen,
        5 * kinds[:, SYMBOL] / seen, 5 * kinds[:, STOP] / seen, kinds[:, OTHER] / seen, 3 * per_line[0] / np.maximum(count, 1),
        2 * per_line[1] / np.maximum(per_line[2], 1), (data[last] == ord(".")).astype(float), np.ones(len(begins))])[full]
    begins, length = begins[full], per_line[3][full]
    first = np.searchsorted(begins, offsets)
    edge = np.zeros(len(own) + 1, bool)
    edge[first] = True
    before = np.where(edge[:-1, None], 0, np.concatenate((own[:1], own[:-1])))
    after = np.where(edge[1:, None], 0, np.concatenate((own[1:], own[:1])))
    return np.column_stack([own, before, after, 1 / (1 + np.diff(first).repeat(np.diff(first)))]), length, first


def marginals(evidence: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected label pairs along all documents.

    `evidence` is the log odds a line has by itself, `change` the log weight of
    each label pair. Documents advance together, one line a step.
    """
    sizes = np.diff(first)
    by_size = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][by_size], sizes[by_size]
    weight = np.exp(change - change.max())
    own = np.stack([np.exp(np.minimum(-evidence, 0)), np.exp(np.minimum(evidence, 0))], axis=1)
    ahead, back = np.ones((len(evidence), 2)), np.ones((len(evidence), 2))
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(longest + 1), "left")
    for t in range(longest):
        at = begin[:active[t]] + t
        now = own[at] * (ahead[at - 1] @ weight if t else 1)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        later = own[at + 1] * back[at + 1]
        both = ahead[at][:, :, None] * weight * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = later @ weight.T
        back[at] = now / now.sum(axis=1, keepdims=True)
    good = ahead * back
    return good[:, 1] / good.sum(axis=1), pairs


def train(x: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field by gradient steps (Adam); every line carries its document's label."""
    sizes = np.diff(first)
    y = np.repeat(label, sizes).astype(float)
    true = np.diag([float(np.maximum(sizes - 1, 0)[label == v].sum()) for v in (0, 1)])
    values = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        good, pairs = marginals(x @ values[:-4], first, values[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - good), (true - pairs).reshape(-1)]) / max(len(x), 1) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = SAMPLE, result: str = "good") -> DataFrame:
    """Score every text's quality as `labels` (id, label 0 or 1) marks it.

    Returns the rows of `docs` with a column named by `result`, 0 to 1. The field is fitted to
    at most `sample` labelled documents, chosen by a hash of their id; a NULL
    label is none. NULL, empty and blank texts have no lines and score 0.
    Without labels of both kinds nothing tells good from bad: all others score 1.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))

    def describe(batches):
        for batch in chunks(batches):
            x, _, first = line_features(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label"), pa.array([x[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                ["label", "x"])

    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
            .select("_label", "text").mapInArrow(describe, "label int, x binary").where(F.length("x") > 0).toPandas())
    known = rows["label"].to_numpy()
    width = 3 * FEATURES + 1
    if len(set(known)) == 2:
        x = [np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["x"]]
        weights, change = train(np.concatenate(x).astype(float), np.cumsum([0, *map(len, x)]), known)
    else:
        weights, change = np.full(width, 0.0), np.array([[-50.0, -50.0], [-50.0, 0.0]])
        weights[FEATURES - 1] = 50.0

    def score(batches):
        for batch in chunks(batches, text):
            x, length, first = line_features(batch, text)
            good, _ = marginals(x @ weights, first, change)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
            total = np.bincount(text_of, length, batch.num_rows)
            mean = np.bincount(text_of, length * good, batch.num_rows) / np.maximum(total, 1)
            yield batch.append_column(result, pa.array(np.clip(mean, 0, 1)))

    return docs.mapInArrow(score, type(docs.schema)([*docs.schema.fields, *type(docs.schema).fromDDL(f"`{result}` double").fields]))
