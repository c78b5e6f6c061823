"""Removal of passages that already occurred, by induced suffix sorting.

Two equal passages of `length` bytes also agree in their anchor, the substring
with the smallest hash among those they hold, and in its place. So every window of
`length` bytes is sent, with the text around its anchor, to the shard that sorts
all occurrences of that anchor, if it occurs more than once. Tasks first set aside
equal stretches of text they hold themselves, so that a very common passage
reaches its shard once from each task.

A shard first sorts the suffixes that start at anchors, with the common prefix of
neighbours. The order of the suffixes that start one byte earlier is induced from
it: a queue keyed by that byte, filled in the known order, hands them out sorted,
and their common prefixes follow from the smallest value between them. Repeating
this reaches every window. Neighbours that agree in `length` bytes are the same
passage, and all but its first occurrence are removed. A shard's texts lie in files
mapped into memory; the order, a few numbers per anchor, is kept in memory.
"""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.shared import NO_ID, chunks, mix, powers, text_column
from paddock.llm.sorted_arrays import RUNS, SortedArrays, by_shard, store
from paddock.session import new_work_dir

ANCHOR = 16
SHARD_BYTES = 32 << 20
BUFFERED = 1 << 20
PLACE = np.uint64(28)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
SUFFIXES = "anchor long, doc long, version long, start long, before int, windows int, bytes binary"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows that share an anchor: first window, number of windows, anchor's place and hash, a hash of all bytes.

    A window's anchor is the substring with the smallest hash, the first of equal ones.
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
    ranked = (hashes >> PLACE << PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = length - ANCHOR + 1
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    windows = n - length + 1
    place = (np.minimum(ahead[:windows], behind[span - 1:span - 1 + windows]) & ((np.uint64(1) << PLACE) - np.uint64(1))).astype(np.int64)
    inside = np.ones(windows + 1, bool)
    inside[windows] = False
    ends = offsets[1:-1]
    crossing = np.zeros(n + 2, np.int64)
    np.add.at(crossing, np.maximum(ends - length + 1, 0), 1)
    np.add.at(crossing, ends, -1)
    inside[:windows] = np.cumsum(crossing)[:windows] == 0
    change = np.concatenate(([True], (place[1:] != place[:-1]) | (inside[1:windows] != inside[:windows - 1])))
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, windows))
    whole = inside[first]
    first, count = first[whole], count[whole]
    content = mix((sums[first + count - 1 + length] - sums[first]) * down[first])
    return first, count, place[first], hashes[place[first]], content


def common_prefix(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it in the order."""
    out = np.zeros(len(order), np.int32)
    for low in range(1, len(order), 65536):
        part = order[low - 1:low + 65536]
        differs = rows[part[1:]] != rows[part[:-1]]
        out[low:low + len(part) - 1] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return out


def repeated_windows(left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray, rank: np.ndarray,
                     length: int, flags: np.ndarray) -> None:
    """Flag each window whose bytes also start at a row of smaller rank, or further left in the same text.

    Row r holds the text up to its anchor reversed (`left`) and from it on
    (`right`), zero where it ends. Its windows start `low` to `high` bytes before
    the anchor; `rank` orders the anchors' places over all texts.
    """
    order = np.argsort(np.ascontiguousarray(right).view(f"S{right.shape[1]}").reshape(-1), kind="stable")
    common = common_prefix(right, order)
    for back in range(int(high.max(initial=-1)) + 1):
        if back:
            byte = left[order, back - 1]
            queue = np.argsort(byte, kind="stable")
            same = np.flatnonzero(byte[queue[1:]] == byte[queue[:-1]]) + 1
            between = np.stack([queue[same - 1] + 1, queue[same] + 1], axis=1).reshape(-1)
            least = np.minimum.reduceat(np.append(common, 0), between)[::2] if len(same) else 0
            common = np.zeros(len(order), np.int32)
            common[same] = np.minimum(least + 1, length)
            order = order[queue]
        member = (low[order] <= back) & (back <= high[order])
        passage = np.cumsum(common < length)[member]
        rows = order[member]
        if len(rows):
            first = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
            earliest = np.minimum.reduceat(rank[rows], first)
            flags[rows, back] = rank[rows] > np.repeat(earliest, np.diff(np.append(first, len(rows))))


def text_keys(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of each row's id and text."""
    doc, version = (batch.column(c).to_numpy().view(np.uint64) for c in ("doc", "version"))
    return mix(mix(doc) ^ version)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 100,
                   result: str = "repeats") -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one. Strings are judged on the texts as given; matches don't cross documents.
    Returns the rows of `docs` with a struct named by `result`: n_bytes, n_removed,
    n_spans, and `kept`, the remaining bytes. NULL texts read as empty. Rows that
    agree in id and text are one document: none of them is earlier than another,
    so all keep the same. Different texts under one id are documents of their own,
    in a fixed order. A NULL id comes before all others.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    rows = docs.select(doc.alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    long = rows.where(F.octet_length("text") >= length)
    shards = int((long.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES) + 1

    def ids(batches):
        for batch in batches:
            keys = np.unique(text_keys(batch))
            yield by_shard(keys, np.ones(len(keys), np.uint32), shards)

    digest = long.select("doc", "version", F.sha2("text", 256).alias("digest"))
    firsts = digest.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = digest.join(firsts, "digest").where("doc > first").select("doc", "version")
    store(copies.mapInArrow(ids, RUNS), folder, "copies", np.uint32)

    def originals(batches):
        """Chunks of the texts that aren't whole copies of an earlier one."""
        known = SortedArrays(folder, "copies", shards, np.uint32)
        for batch in chunks(batches):
            own = known.find(text_keys(batch)) == 0
            if own.any():
                yield batch.filter(pa.array(own)) if not own.all() else batch

    def count_anchors(batches):
        held, n = [], 0
        for batch in originals(batches):
            held.append(anchors(*text_column(batch), length)[3])
            n += len(held[-1])
            if n >= BUFFERED:
                keys, counts = np.unique(np.concatenate(held), return_counts=True)
                yield by_shard(keys, counts.astype(np.uint32), shards)
                held, n = [], 0
        if held:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            yield by_shard(keys, counts.astype(np.uint32), shards)

    store(long.mapInArrow(count_anchors, RUNS), folder, "anchors", np.uint32, least=2)

    def suffixes(batches):
        known = SortedArrays(folder, "anchors", shards, np.uint32)
        for batch in originals(batches):
            data, offsets = text_column(batch)
            first, count, place, key, content = anchors(data, offsets, length)
            again = known.find(key) > 1
            first, count, place, key, content = (x[again] for x in (first, count, place, key, content))
            row = np.searchsorted(offsets, first, "right") - 1
            doc, version, start = batch.column("doc").to_numpy()[row], batch.column("version").to_numpy()[row], first - offsets[row]
            # Of equal runs only the earliest is sorted; the others are known repeats and travel without their bytes.
            # The same run of a repeated row is no repeat and doesn't travel again.
            order = np.lexsort((start, version, doc, content))
            new = np.ones(len(first), bool)
            new[1:] = content[order[1:]] != content[order[:-1]]
            earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(first)), 0))]
            same = (doc[order] == doc[earliest]) & (version[order] == version[earliest]) & (start[order] == start[earliest])
            known_repeat = np.zeros(len(first), bool)
            known_repeat[order] = ~same
            sent = np.ones(len(first), bool)
            sent[order] = new | ~same
            first, count, place, key, content, doc, version, start, known_repeat = (
                x[sent] for x in (first, count, place, key, content, doc, version, start, known_repeat))
            key = np.where(known_repeat, mix(content + first.astype(np.uint64)), key)
            sizes = np.where(known_repeat, 0, count - 1 + length)
            starts = np.zeros(len(first) + 1, np.int32)
            np.cumsum(sizes, out=starts[1:])
            picked = data[np.repeat(first - starts[:-1], sizes) + np.arange(starts[-1])] if len(first) else data[:0]
            bytes_ = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(starts), pa.py_buffer(picked)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(doc), pa.array(version), pa.array(start),
                 pa.array((place - first).astype(np.int32)), pa.array(count.astype(np.int32)), bytes_],
                ["anchor", "doc", "version", "start", "before", "windows", "bytes"])

    def sort_shard(batches):
        with tempfile.TemporaryDirectory() as scratch:
            span, n = length - ANCHOR + 1, 0
            found = []
            with open(f"{scratch}/left", "wb") as lefts, open(f"{scratch}/right", "wb") as rights:
                for batch in batches:
                    sent = pc.binary_length(batch.column("bytes")).to_numpy() > 0
                    done = batch.filter(pa.array(~sent))
                    if done.num_rows:
                        at = done.column("start").to_numpy()
                        yield pa.RecordBatch.from_arrays(
                            [done.column("doc"), done.column("version"), done.column("start"),
                             pa.array(at + done.column("windows").to_numpy() - 1 + length)], ["doc", "version", "start", "end"])
                    batch = batch.filter(pa.array(sent))
                    if not batch.num_rows:
                        continue
                    starts = np.frombuffer(batch.column("bytes").buffers()[1], np.int32)[batch.column("bytes").offset:][:batch.num_rows + 1]
                    data = np.frombuffer(batch.column("bytes").buffers()[2], np.uint8)
                    before = batch.column("before").to_numpy()
                    anchor = (starts[:-1] + before)[:, None]
                    for side, places, inside in (
                            (lefts, anchor - 1 - np.arange(span - 1), lambda at: at >= starts[:-1, None]),
                            (rights, anchor + np.arange(length), lambda at: at < starts[1:, None])):
                        side.write(np.where(inside(places), data[np.clip(places, 0, len(data) - 1)] + np.uint8(1), np.uint8(0)).tobytes())
                    found.append([batch.column(c).to_numpy() for c in ("doc", "version", "start", "before", "windows")])
                    n += batch.num_rows
            if not n:
                return
            doc, version, start, before, windows = map(np.concatenate, zip(*found))
            left = np.memmap(f"{scratch}/left", np.uint8, "r", shape=(n, span - 1))
            right = np.memmap(f"{scratch}/right", np.uint8, "r", shape=(n, length))
            flags = np.memmap(f"{scratch}/flags", bool, "w+", shape=(n, span + 1))
            # Repeated rows have the same places, which share a rank.
            order = np.lexsort((start + before, version, doc))
            later = np.zeros(n, bool)
            for part in (doc, version, start + before):
                later[1:] |= part[order[1:]] != part[order[:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(later)
            repeated_windows(left, right, before - windows + 1, before, rank, length, flags)
            edge = np.diff(flags, axis=1, prepend=False)
            row, back = np.nonzero(edge)
            row, near, far = row[::2], back[::2], back[1::2] - 1
            anchor = start[row] + before[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(version[row]), pa.array(anchor - far), pa.array(anchor - near + length)],
                ["doc", "version", "start", "end"])

    tasks = 8 * shards
    spans = (long.mapInArrow(suffixes, SUFFIXES)
             .repartition(tasks, "anchor").mapInArrow(sort_shard, "doc long, version long, start long, end long"))
    spans = spans.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    names = docs.columns

    def cut(batches):
        known = SortedArrays(folder, "copies", shards, np.uint32)
        for batch in batches:
            keys = pa.RecordBatch.from_arrays([batch.column("_doc"), batch.column("_version")], ["doc", "version"])
            copy = known.find(text_keys(keys)) > 0
            out = []
            for value, marked, whole in zip(batch.column("_text"), batch.column("_spans"), copy):
                data = (value.as_py() or "").encode()
                if whole and len(data) >= length:
                    out.append({"n_bytes": len(data), "n_removed": len(data), "n_spans": 1, "kept": b""})
                    continue
                kept, at, n_spans = [], 0, 0
                last = -1
                for start, end in sorted((s["start"], s["end"]) for s in marked.as_py() or ()):
                    if start > last:
                        kept.append(data[at:start])
                        n_spans += 1
                    last = max(last, end)
                    at = last
                kept = b"".join([*kept, data[at:]])
                out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
            kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(names))], pa.array(out, kind)],
                                             [*names, result])

    found = spans.select(F.col("doc").alias("_of"), F.col("version").alias("_text_of"), "_spans")
    joined = (docs.withColumn("_doc", doc).withColumn("_version", F.xxhash64(text)).withColumn("_text", F.col(text))
              .join(found, (F.col("_doc") == F.col("_of")) & (F.col("_version") == F.col("_text_of")), "left").drop("_of", "_text_of"))
    added = StructType.fromDDL(f"`{result}` struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    return joined.mapInArrow(cut, StructType([*docs.schema.fields, *added.fields]))
