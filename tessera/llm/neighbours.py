"""Nearest vectors by cosine, with randomly rotated one-bit codes.

Each vector is scaled to length 1, rotated at random and reduced to the signs of its
coordinates, with one correction scalar: how well the signs match the rotated vector. From the
packed signs and that scalar a query's cosine is estimated, with an error bound that holds with
high probability. Only vectors whose upper bound reaches the k-th best lower bound are compared
exactly. Queries and vectors meet in tiles of bounded size, so neither set is gathered anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# Signs kept per dimension of a vector; more of them narrow the error bound.
SIGNS_PER_DIMENSION = 4
# The bound's width in standard deviations of the estimate.
DEVIATIONS = 3.0
TILE_VECTORS = 8192
TILE_QUERIES = 2048
QUERY_BLOCK = 128
# Numbers compared exactly at once.
EXACT_BLOCK = 1 << 22
SEED = 5


def _rotation(dimension: int) -> np.ndarray:
    """Orthonormal rows that take a vector to ``SIGNS_PER_DIMENSION`` times as many coordinates (a multiple of 8)."""
    width = -(-dimension * SIGNS_PER_DIMENSION // 8) * 8
    normal = np.random.default_rng(SEED).standard_normal((width, dimension))
    return np.linalg.qr(normal)[0].T.astype(np.float32)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def index_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``vector``, ``dimension``, packed ``signs`` and ``match`` of every usable vector.

    Vectors that are null, empty or zero, or hold a null or non-finite number, and those without an id are left out."""
    usable = vectors.filter(F.col(key).isNotNull() & _usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    def encode(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for dimension in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dimension))
                rows = _matrix(part.column("vector"))
                unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                turned = unit.astype(np.float32) @ _rotation(dimension)
                signs = np.packbits(turned > 0, axis=1)
                match = np.abs(turned).sum(axis=1, dtype=np.float64) / np.sqrt(turned.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"), pa.array(np.full(len(rows), dimension, np.int32)),
                     pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(match)],
                    ["id", "vector", "dimension", "signs", "match"])

    return usable.mapInArrow(encode, "id long, vector array<double>, dimension int, signs binary, match double")


def _nearest_in_tile(found: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The k nearest of ``found`` for each of ``asked``; all within one dimension."""
    out: list[np.ndarray] = []
    if found.num_rows and asked.num_rows:
        ids, vectors, match = found["id"].to_numpy(), _matrix(found["vector"]), found["match"].to_numpy()
        query_ids, queries = asked["id"].to_numpy(), _matrix(asked["vector"])
        lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        turn = _rotation(vectors.shape[1])
        packed = np.frombuffer(b"".join(found["signs"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        width = signs.shape[1]
        error = DEVIATIONS * np.sqrt(np.maximum(1 / match ** 2 - 1, 0) / (width - 1)) + 1e-6
        turned = (queries / query_lengths[:, None]).astype(np.float32) @ turn
        for a in range(0, len(queries), QUERY_BLOCK):
            estimate = turned[a:a + QUERY_BLOCK] @ signs.T / np.sqrt(width) / match
            estimate[query_ids[a:a + QUERY_BLOCK, None] == ids] = -np.inf
            enough = np.full(len(estimate), -np.inf)
            if len(ids) > k:
                enough = -np.partition(error - estimate, k - 1, axis=1)[:, k - 1]
            q, v = np.nonzero((estimate + error >= enough[:, None]) & np.isfinite(estimate))
            score = np.empty(len(q))
            step = max(1, EXACT_BLOCK // vectors.shape[1])
            for b in range(0, len(q), step):
                i, j = q[b:b + step], v[b:b + step]
                score[b:b + step] = np.einsum("ij,ij->i", queries[a + i], vectors[j]) / (query_lengths[a + i] * lengths[j])
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(np.rec.fromarrays([query_ids[a + q[best]], ids[v[best]], score[best]], names="query_id,vec_id,score"))
    rows = np.concatenate(out) if out else np.rec.fromarrays([np.zeros(0, np.int64)] * 2 + [np.zeros(0)], names="query_id,vec_id,score")
    return pa.table({name: np.ascontiguousarray(rows[name]) for name in ("query_id", "vec_id", "score")})


def nearest_vectors(index: DataFrame, queries: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and exact ``score`` of the k nearest found for each query.

    ``queries`` is a condition on ``id`` that picks the queries from the index. Vectors are compared
    with those of their own dimension, and never with rows of their own id. Equal scores go to the
    smaller id."""
    checkpoint_root(index.sparkSession)
    index = index.checkpoint()
    asked = index.filter(queries).select("id", "vector", "dimension")
    tiles = index.count() // TILE_VECTORS + 1
    blocks = asked.count() // TILE_QUERIES + 1
    found = (index.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))))
    near = found.groupBy("dimension", "tile", "block").cogroup(asked.groupBy("dimension", "tile", "block")).applyInArrow(
        lambda left, right: _nearest_in_tile(left, right, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
