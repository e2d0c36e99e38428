"""Digests of lists that may be too long for one row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers are joined in ranges of this many, each in one row.
RANGE = 1 << 16


def list_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``group`` and the SHA-256 of its distinct numbers as text, ascending and joined by commas.

    A list is put together range by range and digested as a stream, so it never stands in one row."""
    parts = (rows.groupBy(group, F.floor(F.col(number) / RANGE).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_set(number)), ",").alias("part")))

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state is not None and name == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if state is not None else []
                    current, state = name, hashlib.sha256()
                state.update(part.encode())
            yield _batch(done, batch.schema.field(0).type)
        if state is not None:
            yield _batch([(current, state.hexdigest())], batch.schema.field(0).type)

    def _batch(done, kind):
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in done], kind), pa.array([d for _, d in done], pa.string())], [group, "digest"])

    kind = rows.schema[group].dataType.simpleString()
    return parts.repartition(group).sortWithinPartitions(group, "range").mapInArrow(digest, f"`{group}` {kind}, digest string")
