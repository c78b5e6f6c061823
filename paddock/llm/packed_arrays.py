"""Sorted hash arrays that take little disk, for tables with far more entries than different statistics.

Runs travel compressed: sorted hashes as gaps, and all numbers byte by byte, so that
like bytes stand together. Stored tables keep each different set of statistics once
and a code of one to four bytes per hash, which workers can still map and search.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import mix
from paddock.llm.sorted_arrays import TOTALS, SortedArrays, _write, shard_of, summed

PACKED_RUNS = "shard int, n long, keys binary, stats binary"
CODES = [np.dtype(np.uint8), np.dtype(np.uint16), np.dtype(np.uint32)]


def squeezed(values: np.ndarray) -> bytes:
    """Compress numbers with all first bytes in front, then all second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def restored(data: bytes, n: int, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=n * dtype.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, n).T).view(dtype).reshape(n)


def packed_by_shard(keys: np.ndarray, stats: np.ndarray, shards: int) -> pa.RecordBatch:
    """One compressed row per shard that the sorted keys touch."""
    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    parts = [(i, slice(cuts[i], cuts[i + 1])) for i in range(shards) if cuts[i] < cuts[i + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in parts], pa.int32()), pa.array([p.stop - p.start for _, p in parts], pa.int64()),
         pa.array([squeezed(np.diff(keys[p], prepend=np.uint64(0))) for _, p in parts], pa.binary()),
         pa.array([squeezed(stats[p]) for _, p in parts], pa.binary())], ["shard", "n", "keys", "stats"])


def coded(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different statistics, and for each entry which of them it has."""
    digest = np.zeros(len(stats), np.uint64)
    for part in np.ascontiguousarray(stats).view(np.uint32).reshape(len(stats), stats.itemsize // 4).T:
        digest = mix(digest * np.uint64(0xD6E8FEB86659FD93) + part + np.uint64(1))
    _, first, codes = np.unique(digest, return_index=True, return_inverse=True)
    return np.take(stats, first), codes.astype(next(c for c in CODES if len(first) <= np.iinfo(c).max))


# The last folder's tables that this worker has mapped; its next task finds them ready.
_mapped: dict[str, dict[str, dict]] = {}


class PackedArrays(SortedArrays):
    """Tables written by `store_packed`, mapped into memory on first use."""

    def __init__(self, folder: str, kind: str, shards: int, dtype):
        super().__init__(folder, kind, shards, dtype)
        if urlsplit(folder).scheme in ("", "file"):  # copies of other folders go with their task
            if folder not in _mapped:
                _mapped.clear()
            self.open = _mapped.setdefault(folder, {}).setdefault(kind, {})

    def shard(self, i: int):
        if i not in self.open:
            keys, codes, values = (self.local(f"{self.kind}-{i:06d}.{part}") for part in ("keys", "codes", "values"))
            self.open[i] = None
            if keys and os.path.getsize(keys):
                hashes = np.memmap(keys, np.uint64, "r")
                width = next(c for c in CODES if c.itemsize * len(hashes) == os.path.getsize(codes))
                self.open[i] = hashes, np.memmap(codes, width, "r"), np.memmap(values, self.dtype, "r")
        return self.open[i]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The statistics stored for each key, zeros where it is unknown."""
        asked, back = np.unique(keys, return_inverse=True)
        found = np.zeros(len(asked), self.dtype)
        cuts = np.searchsorted(shard_of(asked, self.shards), np.arange(self.shards + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            if arrays := self.shard(int(i)):
                hashes, codes, values = arrays
                part = asked[cuts[i]:cuts[i + 1]]
                at = np.minimum(np.searchsorted(hashes, part), len(hashes) - 1)
                stats = np.take(values, codes[at])
                stats[hashes[at] != part] = np.zeros(1, self.dtype)
                found[cuts[i]:cuts[i + 1]] = stats
        return np.take(found, back)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Delete the shuffle files of every query run inside as soon as it has ended, not when memory runs short."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def store_packed(runs: DataFrame, folder: str, kind: str, dtype, measure: str = "") -> list[int]:
    """Merge the runs of every shard and store them; return the table's totals.

    The totals are entries that occur, occurrences, and how many entries have a measure of 1, 2, 3 and 4.
    """
    dtype = np.dtype(dtype)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, stats = summed(np.concatenate([np.cumsum(restored(k, n, np.dtype(np.uint64)), dtype=np.uint64) for k, n in zip(rows["keys"], rows["n"])]),
                             np.concatenate([restored(s, n, dtype) for s, n in zip(rows["stats"], rows["n"])]))
        values, codes = coded(stats)
        for part, data in (("keys", keys), ("codes", codes), ("values", values)):
            _write(folder, f"{kind}-{int(key[0]):06d}.{part}", data.tobytes())
        counts, sizes = (stats["count"], stats[measure]) if dtype.names else (stats, stats)
        near = np.rint(sizes)
        return pd.DataFrame([[int((counts > 0).sum()), int(counts.sum()), *[int((near == j).sum()) for j in (1, 2, 3, 4)]]], columns=TOTALS)

    with shuffles_freed(runs.sparkSession):
        merged = runs.groupBy("shard").applyInPandas(merge, ", ".join(f"{c} long" for c in TOTALS))
        return [int(x or 0) for x in merged.agg(*[F.sum(c) for c in TOTALS]).first()]
