"""Helpers for functions that see their rows as Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, one row at least.

    Work arrays are then bounded by the slice, or by the longest single text,
    however many long texts Spark puts in one batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one more than rows)."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    return whole[first:last], offsets - first


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))
    return up, down


def word_hashes(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and the number of words of each text.

    ``letters`` gives for each byte value the byte that it counts as, or 0 where it stands
    between words. A word is a longest run of other bytes; null texts have none.
    """
    data, offsets = joined_bytes(column)
    own = letters[data]
    first, last = own > 0, own > 0
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(own))]
    first[1:] &= own[:-1] == 0
    last[:-1] &= own[1:] == 0
    first[edges], last[edges - 1] = own[edges] > 0, own[edges - 1] > 0
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << max(10, len(own).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[: len(own)])])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.diff(np.searchsorted(starts, offsets))
