"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes the majority of each bit over the hashes of a text's word shingles.
Fingerprints within ``max_bits`` differing bits share at least ``8 - max_bits`` of their eight
bytes in place. An inverted index finds such pairs: the byte positions are dealt into
``max_bits + 2`` blocks, at least two of which stay intact, so each entry is keyed by the bytes
of two blocks. (Entries of one byte each would hold 1/256 of all fingerprints.) For each pair
that meets, the shared bytes are tallied, pairs below the guaranteed count are dropped, and the
rest are verified by their differing bits. Equal fingerprints are indexed once.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles hashed at once, so that a very long text needs no more memory.
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without any word.

    A-Z are lower-cased and words split at ASCII white space. A text shorter than a shingle is
    one shingle."""
    found = text.lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(size))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        ones += np.unpackbits(block.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _byte_mask(positions) -> int:
    mask = sum(0xFF << (8 * int(p)) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (``a``, ``b``) of ``node`` whose distinct ``fp`` differ in at most ``max_bits`` bits (0 to 6)."""
    blocks = np.array_split(np.arange(8), max_bits + 2)
    masks = [_byte_mask(np.concatenate(pair)) for pair in combinations(blocks, 2)]
    entries = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                        for i, m in enumerate(masks)])
    index = fingerprints.select("fp", "node", F.explode(entries).alias("entry")).select("fp", "node", "entry.*")
    differing = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    shared = sum((differing.bitwiseAND(F.lit(_byte_mask([p]))) == 0).cast("int") for p in range(8))
    met = index.alias("x").join(index.alias("y"), ["part", "bytes"]).filter(F.col("x.fp") < F.col("y.fp"))
    return (met.filter(shared >= 8 - max_bits).filter(F.bit_count(differing) <= max_bits)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its key, ``fp`` and ``component_id``, the smallest key it reaches over links.

    Keys are whole numbers. Rows that repeat a key are rows of their own. A row without a key
    takes part, but never names a component."""
    checkpoint_root(documents.sparkSession)
    marked = documents.select(F.col(key).cast("long").alias(key), fingerprint_column(F.col(text), words).alias("fp")).checkpoint()
    classes = marked.groupBy("fp").agg(F.min(key).alias("node")).checkpoint()
    groups = connected_components(near_pairs(classes.filter("node is not null"), max_bits))
    named = classes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(key, "fp", "component_id")


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest key stays.

    Of rows that repeat a key and text, one stays. Rows without a key stay."""
    found = near_duplicates(documents, key, text, words, max_bits)
    dropped = found.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return documents.join(dropped, key, "left_anti")
