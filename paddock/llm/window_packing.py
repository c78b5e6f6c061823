"""Documents packed into training sequences of fixed length, with a bounded number of open windows.

Every partition keeps a few sequences open. What remains of a document after its
full sequences goes to the open window it fits best. If none has room and no more
may be opened, the fullest is topped up with the document's next tokens and sent
out. The windows left at the end are merged, first within each partition, then
among partitions, and the last remainders are cut at powers of two, so that no
token of padding is needed.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.shared import NO_ID, chunks, stage

WINDOWS = 16
MERGED = 256
# How byte-level vocabularies of this kind cut a text before merging bytes: endings, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def encoder(vocabulary: str):
    """A function from a text to its token ids, from the JSON of a `tokenizers` vocabulary.

    Plain byte-level vocabularies whose ids follow the order of merging run in a
    faster library with the same result; others run in `tokenizers`.
    """
    model = json.loads(vocabulary)
    ids, plain = model["model"].get("vocab", {}), model.get("pre_tokenizer") or {}
    special = {t["content"] for t in model.get("added_tokens", ())}
    if (model["model"].get("type") == "BPE" and plain.get("type") == "ByteLevel" and not plain.get("add_prefix_space")
            and not model.get("normalizer") and plain.get("use_regex", True)):
        # These vocabularies write each byte as a character: printable ones as themselves, others from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
        if all(ids.get(m.replace(" ", "", 1)) == 256 + i for i, m in enumerate(merges)):
            fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            marks = re.compile("|".join(map(re.escape, special))) if special else None
            general = Tokenizer.from_str(vocabulary)
            return lambda text: (general.encode(text, add_special_tokens=False).ids if marks and marks.search(text)
                                 else fast.encode_to_numpy(text, disallowed_special=()))
    general = Tokenizer.from_str(vocabulary)
    return lambda text: general.encode(text, add_special_tokens=False).ids


class Packer:
    """Open windows of one partition. Sent pieces gather in `out`; a piece is (document, start, ids, document's tokens)."""

    def __init__(self, size: int, windows: int, first_id: int):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: list[tuple[int, list]] = []
        self.out: list[tuple] = []

    def send(self, pieces: list, keep_ids: bool = False) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, at,
                             ids.tobytes() if keep_ids else None))
            at += len(ids)
        self.next_id += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.size:
            self.send([(doc, start, ids[:self.size], total)])
            start, ids = start + self.size, ids[self.size:]
        if not len(ids):
            return
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if fits:
            used, i = max(fits)
            self.open[i] = used + len(ids), [*self.open[i][1], (doc, start, ids, total)]
            if used + len(ids) == self.size:
                self.send(self.open.pop(i)[1])
            return
        if len(self.open) == self.windows:
            used, i = max((used, i) for i, (used, _) in enumerate(self.open))
            room = self.size - used
            self.send([*self.open.pop(i)[1], (doc, start, ids[:room], total)])
            start, ids = start + room, ids[room:]
        self.open.append((len(ids), [(doc, start, ids, total)]))

    def merge(self) -> list:
        """Fill the open windows from each other; returns the pieces of the one that stays short."""
        pieces = [p for _, window in sorted(self.open, key=lambda w: -w[0]) for p in window]
        self.open, held, used = [], [], 0
        for doc, start, ids, total in pieces:
            if used + len(ids) >= self.size:
                room = self.size - used
                self.send([*held, (doc, start, ids[:room], total)])
                held, used, start, ids = [], 0, start + room, ids[room:]
            if len(ids):
                held.append((doc, start, ids, total))
                used += len(ids)
        return held

    def finish(self, pieces: list) -> None:
        """Cut the last remainder into sequences whose lengths are powers of two."""
        left = sum(len(p[2]) for p in pieces)
        while left:
            size = 1 << (left.bit_length() - 1)
            held, used = [], 0
            while used < size:
                doc, start, ids, total = pieces.pop(0)
                take = min(size - used, len(ids))
                held.append((doc, start, ids[:take], total))
                if take < len(ids):
                    pieces.insert(0, (doc, start + take, ids[take:], total))
                used += take
            self.send(held)
            left -= size

    def rows(self) -> pa.RecordBatch:
        out, self.out = self.out, []
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 8, kinds)],
                                          [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text", size: int = 2048,
                   end: int = 1, windows: int = WINDOWS) -> DataFrame:
    """Pack every document's tokens, and an `end` id after each, into sequences of at most `size`.

    `vocabulary` is the path of a `tokenizers` JSON file. Returns one row per piece:
    doc_id, start (its document's tokens before it), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset in that sequence. NULL and
    empty texts are a single end token. Repeated rows are packed as often as they occur.
    Pieces of a row without an id have none either.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = file.read()

    def pack(batches):
        encode, packer = encoder(source), Packer(size, windows, TaskContext.get().partitionId() << 32)
        for batch in chunks(batches):
            for doc, value in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(np.asarray(encode(value or ""), np.uint32), np.uint32(end))
                packer.add(doc, 0, ids, len(ids))
            yield packer.rows()
        packer.send(packer.merge(), keep_ids=True)
        yield packer.rows()

    packed = stage(docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text).alias("text")).mapInArrow(pack, PIECES), "packed")

    def merge(key: tuple, rows):
        packer = Packer(size, windows, (1 << 62) | (int(key[0]) << 32))
        rows = rows.sort_values(["sequence_id", "offset"])
        packer.open = [(len(ids) // 4, [(doc, start, np.frombuffer(ids, np.uint32), total)])
                       for doc, start, ids, total in zip(rows["doc_id"], rows["start"], rows["ids"], rows["doc_tokens"])]
        packer.finish(packer.merge())
        return packer.rows().to_pandas()

    group = F.floor(F.shiftright("sequence_id", 32) / MERGED)
    merged = packed.where("ids is not null").groupBy(group.alias("g")).applyInPandas(merge, PIECES)
    pieces = packed.where("ids is null").unionByName(merged).drop("ids")
    return pieces.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))).withColumnRenamed("doc_id", id_column)
