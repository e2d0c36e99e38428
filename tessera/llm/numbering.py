"""Gapless numbers within groups of any size.

A window over a whole group would hold it in one task. Here rows are numbered within slices of
a group, and each slice starts where the slices before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import number_in_order

SLICE_ROWS = 1_000_000
LEAST_SLICES = 256


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, 0 to n - 1 within each value of ``group``, which holds no nulls.

    ``rows`` is read twice, so it should be stored. Rows that agree in ``order`` are numbered in any order."""
    slices = LEAST_SLICES + rows.count() // SLICE_ROWS
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    counts = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_slice")) - F.col("_rows")
    starts = counts.select(group, "_slice", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return (sliced.withColumn("_place", place).join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_slice", "_place", "_start"))


def place_in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, 0 to n - 1 within each value of ``group``, which holds no nulls, following ``order`` (nulls first).

    Rows are sorted as a whole and in parts, so a group of any size is spread over tasks. Rows that
    agree in ``order`` take any of their places."""
    numbered = number_in_order(rows, [F.col(group), *map(F.col, order)], -1, "_number")
    first = numbered.groupBy(group).agg(F.min("_number").alias("_first"))
    return numbered.join(first, group).withColumn(name, F.col("_number") - F.col("_first")).drop("_number", "_first")
