"""Surrogate keys and unknown members.

New members are numbered after the highest existing key, in natural-key order, so keys
never move. They are range-partitioned and sorted by the natural key, checkpointed so the
partition bounds stay fixed, counted per partition (one number per partition reaches the
driver), and each row adds its partition's offset to its position inside the partition.
"""

from __future__ import annotations

import datetime as _dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schema import LOW_DATE, MANUAL_SOURCE, OPEN_END, UNKNOWN_KEY, UNKNOWN_TEXT
from tessera.session import checkpoint_root

# Members per range partition when numbering.
ROWS_PER_PARTITION = 200_000


def number_in_order(df: DataFrame, order: list[Column], start: int, name: str,
                    rows: int | None = None) -> DataFrame:
    """Adds ``name`` = start + 1, start + 2, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    n = df.count() if rows is None else rows
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    checkpoint_root(spark)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets = [0] + list(itertools.accumulate(counts.get(p, 0) for p in range(max(counts, default=-1) + 1)))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, F.lit(start).cast("long") + offset + local + 1).drop("_pid", "_mid")


def max_key(df: DataFrame | None, key: str) -> int:
    """Highest existing key, at least 0."""
    if df is None:
        return 0
    v = df.agg(F.max(key)).first()[0]
    return max(int(v or 0), 0)


def assign_surrogate_keys(new: DataFrame, existing: DataFrame | None, key: str,
                          order: list[Column]) -> DataFrame:
    """Numbers new members after the highest key of ``existing`` in the given natural-key order."""
    return number_in_order(new, order, max_key(existing, key), key)


def unknown_values(schema: T.StructType) -> list:
    """The unknown member's values for a dimension schema: key -1, text 'n. a.', low dates."""
    row = []
    for f in schema.fields:
        t = f.dataType
        if f.name in ("source_system", "source_entity"):
            row.append(MANUAL_SOURCE)
        elif isinstance(t, (T.LongType, T.IntegerType)):
            row.append(UNKNOWN_KEY)
        elif isinstance(t, T.StringType):
            row.append(UNKNOWN_TEXT)
        elif isinstance(t, T.DateType):
            row.append(OPEN_END if f.name == "end_dt" else LOW_DATE)
        elif isinstance(t, T.BooleanType):
            row.append(True)
        elif isinstance(t, T.StructType):
            row.append(tuple(unknown_values(t)))
        else:
            row.append(None)
    return row


def unknown_member(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The single unknown row of a dimension, typed like the dimension."""
    return spark.createDataFrame([unknown_values(schema)], schema)


def seed_unknown_member(dim: DataFrame, key: str) -> DataFrame:
    """The dimension with exactly one unknown member (key -1), however often it is applied."""
    known = dim.filter(F.col(key).isNull() | (F.col(key) != UNKNOWN_KEY))
    return known.unionByName(unknown_member(dim.sparkSession, dim.schema))


def as_date(d: _dt.date) -> Column:
    """A date literal."""
    return F.lit(d).cast("date")
