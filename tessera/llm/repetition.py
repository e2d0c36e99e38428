"""Periodic runs of words: passages that repeat a phrase several times over.

A run is a stretch of words in which words one period apart are equal, for the smallest such
period, with at least ``REPEATS`` repetitions and ``LEAST_WORDS`` words, and which no neighbour
extends. A run with period q covers several points of the grid 0, q, 2q and so on, so only
equal words on that grid are candidates. How far a candidate extends both ways is exact, and
answered by a run-length grammar of the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.grammar import Grammar

REPEATS = 4
LEAST_WORDS = 6
# Bytes of text searched at once; a longer text is searched alone.
BATCH_BYTES = 1 << 22
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _grid_streaks(words: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every period: stretches (first, last) of grid points from which the word is the same ``REPEATS`` times.

    ``words`` holds texts one after another, longest first; ``ends`` says where each ends."""
    lengths = np.diff(ends, prepend=0)
    found = []
    for period in range(1, longest // REPEATS + 1):
        reach = ends[np.searchsorted(-lengths, -REPEATS * period, "right") - 1]
        grid = words[:reach:period]
        same = grid[1:] == grid[:-1]
        if np.count_nonzero(same) < REPEATS - 1:
            continue
        fits = np.logical_and.reduce([same[k:len(same) - REPEATS + 2 + k] for k in range(REPEATS - 1)])
        if fits.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([False], fits, [False]))))
            found.append((edges[::2], edges[1::2] - 1, np.full(len(edges) // 2, period)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs of texts of words (numbers) one after another: rows of start, end and period, by start and period.

    A text must not share its last word, a mark of its own, with any other. Texts stand longest first."""
    first, last, period = _grid_streaks(words, ends, int(np.diff(ends, prepend=0).max(initial=0)))
    if not len(first):
        return np.zeros((0, 3), np.int64)
    # Only texts with candidates are rewritten.
    touched = np.zeros(len(ends) + 1, np.int64)
    np.add.at(touched, np.searchsorted(ends, first * period, "right"), 1)
    np.subtract.at(touched, np.searchsorted(ends, (last + 1) * period, "right") + 1, 1)
    held = np.flatnonzero(np.repeat(np.cumsum(touched[:-1]) > 0, np.diff(ends, prepend=0)))
    forward, backward = Grammar(words[held]), Grammar(words[held][::-1])
    runs, width = [], 1
    while len(first):
        # One grid point mostly settles a streak. Those that stay open are tried at ever more points at once.
        count = np.minimum(last - first + 1, width)
        final = np.cumsum(count) - 1
        streak = np.repeat(np.arange(len(first)), count)
        step = period[streak]
        at = (first[streak] + np.arange(len(streak)) - (final - count + 1)[streak]) * step
        i = np.searchsorted(held, at)
        start = at - backward.agreement(len(held) - i, len(held) - i - step)
        end = at + step + forward.agreement(i, i + step)
        long = end - start >= np.maximum(REPEATS * step, LEAST_WORDS)
        runs.append(np.stack((start, end, step), axis=1)[long])
        # The next grid point of the streak that the last stretch doesn't cover.
        first = -(-end[final] // period) - 1
        more = first <= last
        first, last, period = first[more], last[more], period[more]
        width *= 4
    runs = np.concatenate(runs)
    # A stretch with a period also has its multiples as periods; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in a row, and how many each text has. A null text has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return words.filter(real), np.diff(before[bounds])


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repetitions, its words parted by single blanks."""
    words, counts = _split(texts)
    coded = words.dictionary_encode()
    codes, starts = coded.indices.to_numpy().astype(np.int64), np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    ends = np.cumsum(counts[order] + 1)
    # Each text is closed by a number of its own.
    begins = ends - counts[order] - 1
    sequence = np.empty(int(ends[-1]), np.int64)
    sequence[ends - 1] = len(coded.dictionary) + np.arange(len(ends))
    inner = np.ones(len(sequence), bool)
    inner[ends - 1] = False
    source = np.repeat(starts[order] - begins, counts[order] + 1) + np.arange(len(sequence))
    sequence[inner] = codes[source[inner]]
    runs = find_runs(sequence, ends)
    place = np.searchsorted(ends, runs[:, 0], "right")
    text, shift = order[place], begins[place]
    dropped = np.zeros(len(words) + 1, np.int64)
    offset = starts[text] - shift
    np.add.at(dropped, runs[:, 0] + runs[:, 2] + offset, 1)
    np.subtract.at(dropped, runs[:, 1] + offset, 1)
    kept = np.cumsum(dropped[:-1]) == 0
    left = np.concatenate(([0], np.cumsum(kept)))[np.append(starts, len(words))]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text, shift = runs[by_text], text[by_text], shift[by_text]
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - shift), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                      ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)), rows), rest


def find_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the ``runs`` and the ``collapsed`` text of every document.

    ``runs`` holds the number of a run's first word (from 0), its length in words and its period, in
    that order. ``collapsed`` keeps each run's first period only, and parts words by single blanks. A
    text that is null or has no words has no runs and an empty ``collapsed`` text."""
    def search(batches):
        for batch in batches:
            texts = batch.column(1)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    runs, rest = _runs_and_rest(texts.slice(a, b - a))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), runs.cast(RUNS_TYPE), rest.cast(pa.string())],
                                                     [key, "runs", "collapsed"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(search, f"`{key}` {kind}, runs {RUNS}, collapsed string")
