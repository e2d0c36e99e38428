"""Dimension members extracted from sale lines, and the insert-only and type 1 merges.

A member's value in a load is taken from its line latest by (event_dt, id as text). That
is an aggregate (``max_by``), so a member with very many lines is combined map-side and
never collected into one group.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import numeric_order
from tessera.operators.keys import max_key, number_in_order


def latest_per_key(lines: DataFrame, keys: list[str], values: dict[str, Column],
                   order: tuple[str, ...] = ("event_dt", "id")) -> DataFrame:
    """One row per key with ``values`` from the key's line latest by ``order``; null keys are skipped."""
    present = lines
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    picked = F.max_by(F.struct(*[v.alias(n) for n, v in values.items()]),
                      F.struct(*[F.col(c) for c in order]))
    return present.groupBy(*keys).agg(picked.alias("_v")).select(*keys, *[F.col(f"_v.{n}").alias(n) for n in values])


def natural_order(system: str, src_id: str) -> list[Column]:
    """Natural-key order: source system, then the source id as a number (2 before 10)."""
    return [F.col(system), *numeric_order(src_id)]


@contextmanager
def kept(df: DataFrame):
    """Keeps a DataFrame (memory, spilling to disk) while several actions read it, then releases it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def number_new_members(new: DataFrame, current: DataFrame | None, id_col: str, order: list[Column],
                       before: DataFrame | None = None, keys: list[str] | None = None) -> tuple[DataFrame, int]:
    """New members numbered after the highest id of ``current``; returns them and their count.

    ``before`` is an earlier numbering: members that it holds, by ``keys``, get the same ids again,
    and no other member gets one of its ids."""
    n = new.count()
    if n == 0:
        return new.withColumn(id_col, F.lit(None).cast("long")).limit(0), 0
    if before is None:
        return number_in_order(new, order, max_key(current, id_col), id_col, rows=n), n
    same = new.join(before.select(*keys, id_col).distinct(), keys, "left")
    others = number_in_order(same.filter(F.col(id_col).isNull()).drop(id_col), order,
                             max(max_key(current, id_col), max_key(before, id_col)), id_col)
    return same.filter(F.col(id_col).isNotNull()).unionByName(others), n


def insert_new_members(current: DataFrame | None, incoming: DataFrame, keys: list[str], id_col: str,
                       order: list[Column]) -> tuple[DataFrame, int]:
    """Members of ``incoming`` whose key is not in ``current``, numbered after its highest id.

    Returns the numbered new members and their count; existing members are never touched.
    """
    new = incoming if current is None else incoming.join(current.select(*keys), keys, "left_anti")
    return number_new_members(new, current, id_col, order)


def scd1_changes(current: DataFrame, incoming: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Existing keys whose tracked values differ (null-safely) from the incoming ones."""
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = incoming.join(cur, keys, "inner")
    differs = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        differs = d if differs is None else (differs | d)
    return joined.filter(differs).select(*keys, *tracked)


def merge_scd1(current: DataFrame, incoming: DataFrame, keys: list[str], tracked: list[str],
               load_date, update_col: str = "ta_update_dt") -> tuple[DataFrame, int]:
    """Overwrites changed tracked values in place (type 1), stamping ``update_col`` with the load date.

    The surrogate and insert date of a changed row stay; unchanged rows are neither touched nor
    counted. Returns (next state, number of changed rows); new keys are inserted by the caller.
    """
    changes = scd1_changes(current, incoming, keys, tracked).select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in tracked], F.lit(True).alias("_changed"))
    n = changes.count()
    if n == 0:
        return current, 0
    joined = current.join(changes, keys, "left")
    out = []
    for c in current.columns:
        if c in tracked:
            out.append(F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == update_col:
            out.append(F.when(F.col("_changed"), F.lit(load_date).cast("date")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out), n
