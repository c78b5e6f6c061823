"""Language-model scores from an interpolated modified Kneser-Ney model of any order.

The first pass over the texts counts runs of `order` words: tasks sort the hashes
they meet, and each shard of the hash range is merged and stored as one sorted
array. Every further pass looks these runs up again and describes those that are
one word shorter: how often each occurs, how many different words precede it, and
what its successors count and give up to the model below. A run met c times adds
1/c each time, so sums over occurrences count different runs. The last pass scores
the texts. Workers map the sorted arrays into memory and search them, so the model
may be larger than any worker's memory, and nothing of it passes through the driver
but totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.packed_arrays import PACKED_RUNS, PackedArrays, packed_by_shard, store_packed
from paddock.llm.shared import chunks, mix, text_column, words
from paddock.llm.sorted_arrays import summed
from paddock.session import new_work_dir

END = np.uint64(0x5EED0FE4D)
SHARD_BYTES = 32 << 20
BUFFERED = 1 << 21
SCORES = ("n_tokens long, n_known long, train_tokens long, base_score double, score double")
# Of a run of words: occurrences, different words before it (occurrences where a text starts with it), the sum of
# its successors' counts, and the part of that sum that discounts take.
GRAM_STATS = np.dtype([("count", "<i8"), ("before", "<f4"), ("follow", "<f4"), ("back", "<f4")])


def tokens(batch: pa.RecordBatch, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Token hashes of a chunk with those up to `order` - 1 places before, each token's place in its text, and where texts start.

    Each text's words are followed by one end token; ends also stand before the first word.
    """
    hashes, _, _, first = words(*text_column(batch))
    rows = len(first) - 1
    out = np.full(len(hashes) + rows, END, np.uint64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(rows), np.diff(first))] = hashes
    starts = first[:-1] + np.arange(rows)
    place = np.arange(len(out)) - np.repeat(starts, np.diff(np.append(starts, len(out))))
    return [out, *[np.where(place >= back, np.roll(out, back), END) for back in range(1, order)]], place, starts


def gram_keys(history: list[np.ndarray]) -> np.ndarray:
    """Hashes of runs of words, given from the last word to the first."""
    key = history[-1]
    for token in history[-2::-1]:
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + token)
    return key


def only_ends(size: int) -> np.ndarray:
    """The key of the run of end tokens that stands before a text."""
    return gram_keys([np.array([END])] * size)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more; a half where too few are known."""
    if not all((n1, n2, n3, n4)):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *[min(max(d, 0.05), j) for j, d in zip((1, 2, 3), raw[1:])]])


def kneser_ney_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id",
                      text_column_name: str = "text", order: int = 3) -> DataFrame:
    """Score every text with a model learned from the rows where `held_out` is false.

    The model sees `order` - 1 words before each one (`order` is 2 or more).
    Returns the id, `held_out`, the text's tokens, how many of them the model
    knows, the training tokens, the log10 probability under add-one unigrams
    and under the model. NULL texts read as empty: one end token. Without
    training rows both scores are 0. Repeated rows are scored, and learned from,
    as often as they occur.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("_held"))
    training = rows.where(~F.col("_held"))
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    folder = new_work_dir(spark, "ngrams")

    def table(size):
        return PackedArrays(folder, f"grams{size}", shards, np.int64 if size == order else GRAM_STATS)

    def counts(stats):
        """Occurrences of runs, and what they count for in the model of their length."""
        return (stats["count"], np.rint(stats["before"])) if stats.dtype.names else (stats, stats)

    def taken(size, count):
        return off[size][np.minimum(count, 3).astype(int)]

    def count_longest(batches):
        held, n = [], 0
        for batch in chunks(batches):
            held.append(gram_keys(tokens(batch, order)[0]))
            n += len(held[-1])
            if n >= BUFFERED:
                yield run(held)
                held, n = [], 0
        if held:
            yield run(held)

    def run(held):
        keys, found = np.unique(np.concatenate(held), return_counts=True)
        return packed_by_shard(keys, found.astype(np.int64), shards)

    def describe(size):
        """Statistics of runs of `size` words, from those that are one word longer."""
        def add(batches):
            longer, held, n = table(size + 1), [], 0
            for batch in chunks(batches):
                history, place, first = tokens(batch, size + 1)
                met, count = counts(longer.find(gram_keys(history)))
                stats, ends = np.zeros(len(place) + 1, GRAM_STATS), gram_keys(history[:-1])
                stats["count"][:-1], stats["before"][:-1] = 1, np.where(place < size - 1, 1, 1 / met)
                # The run before a word is the one that ends a word earlier; where a text starts, it has only end tokens.
                for field, value in (("follow", count / met), ("back", taken(size + 1, count) / met)):
                    stats[field][:-2] = np.where(place[1:] > 0, value[1:], 0)
                    stats[field][-1] = value[first].sum()
                held.append(summed(np.append(ends, only_ends(size)), stats))
                n += len(held[-1][0])
                if n >= BUFFERED:
                    yield packed_by_shard(*summed(*map(np.concatenate, zip(*held))), shards)
                    held, n = [], 0
            if held:
                yield packed_by_shard(*summed(*map(np.concatenate, zip(*held))), shards)
        return add

    totals = {order: store_packed(training.select("text").mapInArrow(count_longest, PACKED_RUNS), folder, f"grams{order}", np.int64)}
    off = {order: discounts(*totals[order][2:])}
    for size in range(order - 1, 0, -1):
        totals[size] = store_packed(training.select("text").mapInArrow(describe(size), PACKED_RUNS), folder, f"grams{size}", GRAM_STATS, "before")
        off[size] = discounts(*totals[size][2:])
    entries, total, once, twice = totals[1][:4]
    kinds = totals[2][0]
    spread = float(np.dot(off[1][1:], [once, twice, entries - once - twice])) / kinds if kinds else 1.0

    def score(batches):
        tables = {size: table(size) for size in range(1, order + 1)}
        for batch in chunks(batches):
            history, place, first = tokens(batch, order)
            word = tables[1].find(history[0])
            base = np.log10((word["count"].astype(float) + 1) / (total + entries + 1))
            model = np.full(len(base), spread / (entries + 1))
            if kinds:
                preceded = counts(word)[1]
                model += np.maximum(preceded - taken(1, preceded), 0) / kinds
            below = word
            for size in range(2, order + 1):
                found, start = tables[size].find(gram_keys(history[:size])), tables[size - 1].find(only_ends(size - 1))
                follow, back = (np.where(place > 0, np.roll(below[field], 1), start[field]) for field in ("follow", "back"))
                count = counts(found)[1]
                model = np.where(follow > 0, (count - taken(size, count) + back * model) / np.where(follow > 0, follow, 1).astype(float), model)
                below = found
            sums = [np.add.reduceat(x, first) for x in ((word["count"] > 0).astype(np.int64), base, np.log10(model))]
            n = np.diff(np.append(first, len(base)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_held"), pa.array(n), pa.array(sums[0]),
                 pa.array(np.full(len(n), total)), pa.array(sums[1]), pa.array(sums[2])],
                [id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_column}` {id_type}, held_out boolean, {SCORES}")
