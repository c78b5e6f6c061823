"""Tables of hashes kept as sorted arrays in a shared folder and mapped into memory by workers.

Tasks send sorted runs of (hash, statistics), one row per shard of the hash range.
Each shard is merged by one task and stored as two files, the sorted hashes and
their statistics. Workers map the files they need and search them, so a table may
be larger than any worker's memory and never passes through the driver.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "shard int, keys binary, stats binary"
TOTALS = ["entries", "total", "n1", "n2", "n3", "n4"]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of the hash, so sorted keys meet them in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def summed(keys: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and add up the statistics of equal keys."""
    order = np.argsort(keys, kind="stable")  # fast where sorted runs follow each other
    keys, stats = keys[order], np.take(stats, order)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    if stats.dtype.names:
        out = np.zeros(len(first), stats.dtype)
        for name in stats.dtype.names if len(first) else ():
            out[name] = np.add.reduceat(stats[name], first, dtype=np.float64)
        return keys[first], out
    return keys[first], np.add.reduceat(stats, first, dtype=stats.dtype) if len(first) else stats


def by_shard(keys: np.ndarray, stats: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard that the sorted keys touch."""
    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    full = [i for i in range(shards) if cuts[i] < cuts[i + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
         pa.array([stats[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())], ["shard", "keys", "stats"])


class SortedArrays:
    """Sorted hash arrays in a shared folder, mapped into memory on first use.

    A folder that is not mounted on the worker is copied to its temporary folder, shard by shard.
    """

    def __init__(self, folder: str, kind: str, shards: int, dtype):
        self.folder, self.kind, self.shards, self.dtype, self.open = folder, kind, shards, np.dtype(dtype), {}

    def local(self, name: str) -> str | None:
        url = f"{self.folder}/{name}"
        if urlsplit(url).scheme in ("", "file"):
            path = urlsplit(url).path
            return path if os.path.exists(path) else None
        store, path = fs.FileSystem.from_uri(url)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        self.copies = getattr(self, "copies", None) or tempfile.TemporaryDirectory()
        fs.copy_files(path, f"{self.copies.name}/{name}", source_filesystem=store)
        return f"{self.copies.name}/{name}"

    def shard(self, i: int):
        if i not in self.open:
            keys, stats = (self.local(f"{self.kind}-{i:06d}.{part}") for part in ("keys", "stats"))
            self.open[i] = (np.memmap(keys, np.uint64, "r"), np.memmap(stats, self.dtype, "r")) if keys and os.path.getsize(keys) else None
        return self.open[i]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The statistics stored for each key, zeros where it is unknown."""
        asked, back = np.unique(keys, return_inverse=True)
        found = np.zeros(len(asked), self.dtype)
        cuts = np.searchsorted(shard_of(asked, self.shards), np.arange(self.shards + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            if arrays := self.shard(int(i)):
                part = asked[cuts[i]:cuts[i + 1]]
                at = np.minimum(np.searchsorted(arrays[0], part), len(arrays[0]) - 1)
                found[cuts[i]:cuts[i + 1]] = np.where(arrays[0][at] == part, arrays[1][at], np.zeros(1, self.dtype))
        return found[back]


def _write(folder: str, name: str, data: bytes) -> None:
    """Put a file in place whole, whichever attempt of a task comes first or last."""
    if urlsplit(folder).scheme in ("", "file"):
        store, path = fs.LocalFileSystem(), urlsplit(folder).path
    else:
        store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(data)
    store.move(draft, f"{path}/{name}")


def store(runs: DataFrame, folder: str, kind: str, dtype, measure: str = "", least: int = 1) -> list[int]:
    """Merge the runs of every shard and store them as sorted arrays; return the table's totals.

    Entries that occur fewer than `least` times are left out. The totals are
    entries that occur, occurrences, and how many entries have a measure of 1, 2, 3 and 4.
    """
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, stats = summed(np.frombuffer(b"".join(rows["keys"]), np.uint64),
                             np.frombuffer(b"".join(rows["stats"]), dtype))
        if least > 1:
            keys, stats = keys[stats >= least], stats[stats >= least]
        name = f"{kind}-{int(key[0]):06d}"
        _write(folder, f"{name}.keys", keys.tobytes())
        _write(folder, f"{name}.stats", stats.tobytes())
        counts, sizes = (stats["count"], stats[measure]) if stats.dtype.names else (stats, stats)
        near = np.rint(sizes)
        return pd.DataFrame([[int((counts > 0).sum()), int(round(float(counts.sum()))), *[int((near == j).sum()) for j in (1, 2, 3, 4)]]],
                            columns=TOTALS)

    merged = runs.groupBy("shard").applyInPandas(merge, ", ".join(f"{c} long" for c in TOTALS))
    return [int(x or 0) for x in merged.agg(*[F.sum(c) for c in TOTALS]).first()]
