"""Two-pass Bloom filtering: which keys of a column may occur more than once.

The first pass counts, at two positions per key, whether one or several keys fell there. The second pass
asks for both positions of a key; where either saw a single key, that key is certainly unique. The
counts are kept as one bit per position ("several") in a filter of at most ``MAX_BITS`` bits. More keys
than the filter was made for raise the share of unique keys that are called possibly repeated; they never
hide a repeated one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BITS = 1 << 29  # 64 MB, the bound on what is broadcast
SEGMENT = 1 << 16
KEYS_AT_ONCE = 1 << 20


def _positions(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent positions from the low and the high half of a 64-bit hash."""
    mask = np.uint64(bits - 1)
    return keys & mask, (keys >> np.uint64(32)) & mask


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The keys of a task, many at a time."""
    some: list[np.ndarray] = []
    for batch in batches:
        some.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        if sum(map(len, some)) >= KEYS_AT_ONCE:
            yield np.concatenate(some)
            some = []
    if sum(map(len, some)):
        yield np.concatenate(some)


def possibly_repeated(keys: DataFrame, n_keys: int) -> KeyFilter:
    """Read the one long column of ``keys`` (64-bit hashes) and build the filter of repeated ones."""
    return _key_filter(keys, n_keys, 2)


def possibly_among(keys: DataFrame, n_keys: int) -> KeyFilter:
    """The plain Bloom filter: all keys of the one long column of ``keys``."""
    return _key_filter(keys, n_keys, 1)


def _key_filter(keys: DataFrame, n_keys: int, least: int) -> KeyFilter:
    """Positions where ``least`` keys or more fell."""
    bits = SEGMENT
    while bits < min(n_keys * BITS_PER_KEY, MAX_BITS):
        bits *= 2

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _gathered(batches):
            # A key that repeats here counts twice, never more: a hot key stays two entries.
            once, count = np.unique(hashes, return_counts=True)
            hashes = np.concatenate([once, once[count > 1]])
            low, high = _positions(hashes, bits)
            at = np.sort(np.concatenate([low, high[high != low]]))
            segment = (at // SEGMENT).astype(np.int32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            parts = np.split((at % SEGMENT).astype(np.uint16), starts[1:])
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array(segment[starts]), "offsets": pa.array([p.tobytes() for p in parts], pa.binary())}
            )

    def merge(table: pa.Table) -> pa.Table:
        joined = b"".join(table.column("offsets").to_pylist())
        counts = np.bincount(np.frombuffer(joined, np.uint16), minlength=SEGMENT)
        bitmap = np.packbits(counts >= least, bitorder="little").tobytes()
        return pa.table({"segment": table.column("segment")[:1], "bitmap": pa.array([bitmap], pa.binary())})

    parts = keys.mapInArrow(offsets, "segment int, offsets binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment int, bitmap binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    for segment, part in zip(*(c.to_pylist() for c in merged.toArrow().columns)):
        start = segment * (SEGMENT // 8)
        bitmap[start : start + SEGMENT // 8] = np.frombuffer(part, np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(bitmap), bits)


class KeyFilter:
    """The broadcast filter; ``maybe(key)`` is a boolean column that is true for every key that the filter was made to find."""

    def __init__(self, bitmap, bits: int) -> None:
        self.bitmap, self.bits = bitmap, bits

    def maybe(self, key: Column) -> Column:
        bitmap, bits = self.bitmap, self.bits

        @F.pandas_udf("boolean")
        def seen_again(keys: pd.Series) -> pd.Series:
            hit = np.ones(len(keys), bool)
            for at in _positions(keys.to_numpy().view(np.uint64), bits):
                at = at.astype(np.int64)
                hit &= (bitmap.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            return pd.Series(hit)

        return seen_again(key)
