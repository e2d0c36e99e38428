"""Hashed byte n-grams of text columns, computed on whole Arrow buffers.

A text's feature for a slot is the share of its n-grams that hash to that slot, times
``SCALE``. A linear score is therefore a mean over positions, so it needs no feature vectors:
weights are looked up per byte position and summed between a text's offsets. Work goes in
windows of ``WINDOW`` bytes, so one very long text takes no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SIZES = (1, 2, 3, 4)
BITS = 18
SCALE = 100.0
WINDOW = 1 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start, plus the end; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slots(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, the slot of the n-gram that starts at each byte."""
    rolling = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        rolling = rolling[:len(data) - size + 1] * np.uint32(257) + data[size - 1:] + np.uint32(1)
        if size in SIZES:
            yield size, (rolling * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _gram_counts(lengths: np.ndarray) -> np.ndarray:
    return sum(np.maximum(lengths - size + 1, 0) for size in SIZES)


def linear_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The weighted feature sum of every text; 0 for an empty one."""
    data, offsets = text_buffer(column)
    total = np.zeros(len(offsets) - 1)
    for a in range(0, len(data), WINDOW):
        b = min(a + WINDOW, len(data))
        first, last = np.searchsorted(offsets, a, "right") - 1, np.searchsorted(offsets, b, "left")
        for size, slots in _slots(data[a:b + max(SIZES) - 1]):
            sums = np.concatenate(([0.0], np.cumsum(weights[slots[:b - a]], dtype=np.float64)))
            starts = np.clip(offsets[first:last] - a, 0, len(sums) - 1)
            ends = np.clip(offsets[first + 1:last + 1] - size + 1 - a, starts, len(sums) - 1)
            total[first:last] += sums[ends] - sums[starts]
    return SCALE * total / np.maximum(_gram_counts(np.diff(offsets)), 1)


def feature_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots and feature values of every text, for fitting."""
    data, offsets = text_buffer(column)
    for start, end in zip(offsets[:-1], offsets[1:]):
        counts = np.zeros(1 << BITS, np.int64)
        for a in range(start, end, WINDOW):
            block = _slots(data[a:min(a + WINDOW + max(SIZES) - 1, end)])
            counts += np.bincount(np.concatenate([slots[:WINDOW] for _, slots in block]), minlength=1 << BITS)
        used = np.flatnonzero(counts)
        yield used.astype(np.int32), (SCALE * counts[used] / max(int(counts.sum()), 1)).astype(np.float32)
