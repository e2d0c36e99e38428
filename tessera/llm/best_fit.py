"""Packing documents into as few sequences as possible, without cutting those that fit.

Which mix of lengths fills a sequence is a configuration. How often to use each one is a linear
program over the histogram of lengths: cover every length, with few sequences. It is solved by
multiplicative weights. Every length has a price, which a knapsack over the window turns into
the most valuable configurations; lengths that these cover too rarely become dearer. The
averaged solution is rounded, and what it leaves over is packed best-fit, longest first. All
this works on the histogram; the pieces stay in the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.packing import fill_greedily, pack_pieces
from tessera.llm.word_tokens import word_tokens

WINDOW = 4096
# The id that ends every document.
END = 1
ROUNDS = 10
# How strongly prices follow the coverage of a round.
PACE = 0.5
# Configurations worth at least this share of the best one are used in a round.
NEARLY_BEST = 0.995
# Rounding ends when it leaves more than this share of the pieces.
LEFT_OVER = 0.7
# Bytes of text tokenised at once; a longer text is tokenised alone.
BATCH_BYTES = 1 << 24


def cut_long_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Tokenises documents: the key, ``piece``, ``start``, ``length`` and ``ids`` per piece.

    ``vocabulary`` is the text of a ``tokenizers`` file of words. Only documents longer than
    ``window`` have several pieces; all but the last are full. ``ids`` holds little-endian unsigned
    32-bit numbers. Every document ends with ``END``, so an empty or null text is one piece of one id."""
    def pieces(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield _cut(batch.slice(a, b - a))

    def _cut(batch):
        ids, bounds = word_tokens(vocabulary).encode(batch.column(1), END)
        count = -(-np.diff(bounds) // window)
        doc = np.repeat(np.arange(len(count)), count)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        start = piece * window
        first = bounds[doc] + start
        length = np.minimum(bounds[doc + 1] - first, window)
        held = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(np.append(first, len(ids)) * 4), pa.py_buffer(ids)])
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                                           pa.array(length), held.cast(pa.binary())], [key, "piece", "start", "length", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def _knapsack(prices: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest value that fits each room, and the length to take first for it (0: leave one place free)."""
    value, choice = np.zeros(window + 1), np.zeros(window + 1, np.int64)
    for room in range(1, window + 1):
        worth = value[room - 1::-1] + prices[1:room + 1]
        best = int(worth.argmax())
        if worth[best] > value[room - 1]:
            value[room], choice[room] = worth[best], best + 1
        else:
            value[room] = value[room - 1]
    return value, choice


def _configurations(lengths: np.ndarray, choice: np.ndarray, window: int) -> np.ndarray:
    """For each length, one column: that length and what the knapsack adds to it, padded with 0."""
    rows, room = [lengths], window - lengths
    while room.any():
        taken = choice[room]
        rows.append(taken)
        room = np.maximum(room - np.maximum(taken, 1), 0)
    return np.array(rows)


def solve_configurations(histogram: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[list[np.ndarray], np.ndarray]:
    """Configurations of every round (columns of lengths) and how often the averaged solution uses each."""
    lengths = np.flatnonzero(histogram)
    wanted = histogram[lengths].astype(float)
    prices = np.zeros(window + 1)
    prices[lengths] = lengths / window
    least = (lengths * wanted).sum() / window
    found, times = [], []
    for _ in range(rounds):
        value, choice = _knapsack(np.where(prices > 0, prices, -1.0), window)
        columns = _configurations(lengths, choice, window)
        worth = prices[lengths] + value[window - lengths]
        use = np.where(worth >= NEARLY_BEST * worth.max(), prices[lengths] * wanted, 0)
        use *= least / use.sum()
        covered = np.bincount(columns.ravel(), np.broadcast_to(use, columns.shape).ravel(), window + 1)[lengths]
        prices[lengths] *= np.exp(PACE * np.clip(1 - covered / wanted, -1, 1))
        found.append(columns)
        times.append(use / rounds)
    return found, np.concatenate(times) if times else np.zeros(0)


def plan_best_fit(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their repeat counts, which together use ``histogram[length]`` pieces exactly."""
    left = histogram.astype(np.int64).copy()
    full = int(left[window])
    left[window] = 0
    patterns: list[tuple[list[int], int]] = [([window], full)] if full else []
    # What one rounded solution leaves over is solved again, as long as that places a good part of it.
    open_pieces = left.sum()
    while open_pieces:
        found, times = solve_configurations(left, window)
        # Rounding running totals keeps the number of sequences, however small the single shares are.
        repeats = np.diff(np.floor(np.cumsum(times) + 0.5).astype(np.int64), prepend=0)
        width = found[0].shape[1]
        for i in np.flatnonzero(repeats):
            column = found[i // width][:, i % width]
            pattern = column[column > 0].tolist()
            fitting = min(int(repeats[i]), *(int(left[x]) // pattern.count(x) for x in set(pattern)))
            if fitting > 0:
                patterns.append((pattern, fitting))
                for x in pattern:
                    left[x] -= fitting
        if left.sum() > LEFT_OVER * open_pieces:
            break
        open_pieces = left.sum()
    return patterns + fill_greedily(left, window)


def pack_best_fit(pieces: DataFrame, order: list[str], window: int = WINDOW) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``, in as few sequences as it can.

    ``order`` names columns that tell pieces apart; equal ones are interchangeable."""
    return pack_pieces(pieces, order, window, plan=plan_best_fit)
