"""Packing tokenised documents into sequences of one length.

Documents are cut into full windows and one shorter rest. Few different combinations of lengths
fill a window exactly: some copies of one length and a filler. How often to use each is a
non-negative least-squares problem against the histogram of lengths. Its solution is rounded
down, and what is left over is packed greedily, longest first. All this works on the histogram,
whose size is the window; the pieces themselves stay in the cluster, where each one finds its
place from its number among the pieces of its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.numbering import number_within
from tessera.llm.word_tokens import byte_letters
from tessera.session import checkpoint_root

WINDOW = 1024
# Copies of one length that a combination holds at most, beside its filler.
COPIES = 8
# The id that ends every document.
END = 0
# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space overflow that pattern's memory. Texts with one take the slower library.
LONG_BLANK = re.compile(r"\s{100000}")
# Pieces handed back to Spark at once.
BATCH_PIECES = 4096
PIECES = "start long, length long, doc_tokens long, ids binary"


class _ByteTokens:
    """Tokenises texts with the byte-level vocabulary of a ``tokenizers`` file, given as text."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        letters, special = byte_letters(), {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in self.library.get_vocab(with_added_tokens=False).items() if token not in special}
        self.quick = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_BLANK.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.quick.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def _byte_tokens(vocabulary: str) -> _ByteTokens:
    return _ByteTokens(vocabulary)


def cut_documents(documents: DataFrame, vocabulary_path: str, window: int = WINDOW, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Tokenises documents and cuts them: the key, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece.

    ``vocabulary_path`` is a ``tokenizers`` file of a byte-level vocabulary, read once and sent along. ``ids`` holds
    little-endian unsigned 32-bit numbers. Every document ends with one ``END``, so an empty or null
    text is one piece of one id."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()

    def pieces(batches):
        encode = _byte_tokens(vocabulary).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc, body in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(body.as_py() or ""), END).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc.as_py(), start, len(piece), len(ids), piece.tobytes()))
                    if len(rows) == BATCH_PIECES:
                        yield _batch(rows, batch.schema.field(0).type)
                        rows = []
            yield _batch(rows, batch.schema.field(0).type)

    def _batch(rows, key_type):
        columns = list(zip(*rows)) or [()] * 5
        types = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [key, "start", "length", "doc_tokens", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(pieces, f"`{key}` {kind}, {PIECES}")


def _solve(histogram: np.ndarray, window: int, steps: int = 3000) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Combinations (length, copies, filler) that fill the window, and how often least squares uses each."""
    pairs = [(a, c) for a in range(1, window + 1) for c in range(1, min(COPIES, window // a) + 1)]
    length, copies = np.array(pairs).T
    filler = window - length * copies

    def used(times):
        total = np.bincount(length, copies * times, window + 1) + np.bincount(filler, times, window + 1)
        total[0] = 0
        return total

    def back(rest):
        return copies * rest[length] + np.where(filler > 0, rest[filler], 0)

    probe = np.ones(len(length))
    for _ in range(50):
        probe = back(used(probe))
        bound = np.linalg.norm(probe)
        probe /= bound
    times, ahead, pace = np.zeros(len(length)), np.zeros(len(length)), 1.0
    for _ in range(steps):
        nearer = np.maximum(ahead - back(used(ahead) - histogram) / (1.1 * bound), 0)
        quicker = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = nearer + (pace - 1) / quicker * (nearer - times)
        times, pace = nearer, quicker
    return length, copies, filler, times


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their repeat counts, which together use ``histogram[length]`` pieces exactly."""
    left = histogram.astype(np.int64).copy()
    patterns: list[tuple[list[int], int]] = []
    length, copies, filler, times = _solve(left.astype(float), window)
    for i in np.argsort(-times, kind="stable"):
        pattern = [int(length[i])] * int(copies[i]) + [int(filler[i])] * int(filler[i] > 0)
        repeats = min(int(times[i]), *(int(left[x]) // pattern.count(x) for x in set(pattern)))
        if repeats > 0:
            patterns.append((pattern, repeats))
            np.subtract.at(left, pattern, repeats)
    return patterns + fill_greedily(left, window)


def fill_greedily(histogram: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Patterns for all pieces of a histogram: always the longest piece that still fits."""
    left, patterns = histogram.astype(np.int64).copy(), []
    while left.any():
        pattern, free, room = [], left.copy(), window
        while len(fitting := np.flatnonzero(free[:room + 1])):
            pattern.append(int(fitting[-1]))
            free[pattern[-1]] -= 1
            room -= pattern[-1]
        repeats = min(int(left[x]) // pattern.count(x) for x in set(pattern))
        patterns.append((pattern, repeats))
        np.subtract.at(left, pattern, repeats)
    return patterns


def _places(patterns: list[tuple[list[int], int]], histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces numbered by length: where each run of them begins, and its first place in the packed stream."""
    following = np.concatenate(([0], np.cumsum(histogram)[:-1]))
    runs, sequence = [], 0
    for pattern, repeats in patterns:
        offset = 0
        for length in pattern:
            runs.append((following[length], sequence * window + offset))
            following[length] += repeats
            offset += length
        sequence += repeats
    first, place = np.array(sorted(runs), dtype=np.int64).reshape(-1, 2).T
    return first, place


def pack_pieces(pieces: DataFrame, order: list[str], window: int = WINDOW,
                plan: Callable[[np.ndarray, int], list[tuple[list[int], int]]] = plan_sequences) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    ``order`` names columns that tell pieces apart; equal ones are interchangeable. ``plan`` turns
    the histogram of lengths into patterns. Pieces are stored once and pass a shuffle with all their
    columns."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    first, place = _places(plan(histogram, window), histogram, window)
    lower = np.concatenate(([0], np.cumsum(histogram)[:-1]))

    @F.arrow_udf("long")
    def stream_place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        at = lower[lengths.to_numpy()] + numbers.to_numpy()
        run = np.searchsorted(first, at, "right") - 1
        return pa.array(place[run] + (at - first[run]) * window)

    numbered = number_within(pieces, "length", order, "_number")
    return (numbered.withColumn("_place", stream_place("length", "_number"))
            .withColumns({"sequence_id": F.floor(F.col("_place") / window).cast("long"), "offset": F.col("_place") % window})
            .drop("_number", "_place"))


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per sequence: ``tokens``, the pieces' ``doc_ids`` and ``lengths`` in order, and all ``ids`` joined."""
    piece = F.struct("offset", F.col(key).alias("doc_id"), "start", "length", "ids")
    held = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
    return held.select("sequence_id", F.aggregate("_pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("tokens"),
                       F.col("_pieces.doc_id").alias("doc_ids"), F.col("_pieces.length").alias("lengths"),
                       F.aggregate("_pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
