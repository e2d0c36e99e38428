"""Type 2 history: half-open validity intervals under a durable id.

A changed member closes its open version at a boundary B and opens a new one starting
at B under the same durable id, so versions of a key never overlap and leave no gaps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schema import OPEN_END, UNKNOWN_KEY


def open_versions(history: DataFrame, id_col: str) -> DataFrame:
    """The currently valid version of every real member."""
    return history.filter(F.col("is_active") & (F.col(id_col) != UNKNOWN_KEY))


def differing_columns(tracked: list[str], left: str = "_in_", right: str = "_cur_") -> Column:
    """Alphabetical list of tracked columns whose two sides differ, comparing nulls safely."""
    return F.filter(
        F.array(*[F.when(~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")), F.lit(c)) for c in sorted(tracked)]),
        lambda x: x.isNotNull(),
    )


def detect_changes(current: DataFrame, incoming: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Keys present on both sides whose tracked values differ, with the sorted changed columns."""
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    inc = incoming.select(*keys, *[F.col(c).alias(f"_in_{c}") for c in tracked])
    return (
        inc.join(cur, keys, "inner")
        .select(*keys, differing_columns(tracked).alias("changed_columns"))
        .filter(F.size("changed_columns") > 0)
    )


def merge_scd2(history: DataFrame, incoming: DataFrame, last_activity: DataFrame | None,
               keys: list[str], tracked: list[str], id_col: str, load_date: _dt.date,
               carried: dict[str, Column]) -> tuple[DataFrame, DataFrame, int]:
    """Applies one load of incoming member values to a type 2 history.

    ``incoming`` holds one row per key with the tracked values (defaults already filled).
    ``last_activity`` holds (keys, last_dt): each key's latest processed date before this
    load. For a changed key B = max(last_dt + 1, open start_dt + 1); the open version ends at
    B and a new version with the same id starts at B. ``carried`` are extra columns of a new
    version computed from the incoming row (for example a resolved parent key).

    Returns (kept and closed history, new versions of changed keys, number of changed keys).
    New keys are not handled here; the caller numbers and appends them.
    """
    opened = open_versions(history, id_col)
    cur = opened.select(*keys, F.col(id_col).alias("_id"), F.col("start_dt").alias("_start"),
                        *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    differs = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        differs = d if differs is None else (differs | d)
    changed = incoming.join(cur, keys, "inner").filter(differs)
    if last_activity is not None:
        changed = changed.join(last_activity.select(*keys, "last_dt"), keys, "left")
    else:
        changed = changed.withColumn("last_dt", F.lit(None).cast("date"))
    boundary = F.greatest(F.date_add(F.col("_start"), 1),
                          F.coalesce(F.date_add(F.col("last_dt"), 1), F.date_add(F.col("_start"), 1)))
    changed = changed.withColumn("_boundary", boundary)
    n_changed = changed.count()
    if n_changed == 0:
        return history, None, 0

    closing = changed.select(*keys, F.col("_start").alias("start_dt"), F.col("_boundary"))
    h = history.join(closing, keys + ["start_dt"], "left")
    closed = h.select(
        *[
            (F.when(F.col("_boundary").isNotNull(), F.col("_boundary")).otherwise(F.col("end_dt")).alias("end_dt")
             if c == "end_dt" else
             F.when(F.col("_boundary").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias("is_active")
             if c == "is_active" else F.col(c))
            for c in history.columns
        ]
    )
    new_versions = changed.select(
        *[
            F.col("_id").alias(c) if c == id_col else
            F.col("_boundary").alias(c) if c == "start_dt" else
            F.lit(OPEN_END).cast("date").alias(c) if c == "end_dt" else
            F.lit(True).alias(c) if c == "is_active" else
            F.lit(load_date).cast("date").alias(c) if c == "ta_insert_dt" else
            carried[c].alias(c) if c in carried else
            F.col(c)
            for c in history.columns
        ]
    )
    return closed, new_versions, n_changed


def version_as_of(lines: DataFrame, history: DataFrame, keys: list[str], date_col: str,
                  id_col: str) -> DataFrame:
    """Binds each line to the version of its member valid on ``date_col`` (start <= d < end).

    Adds ``<id_col>`` (-1 when no version contains the date) and ``version_start_dt``. The
    equi-join on the member key keeps the row count: versions of a key never overlap.
    """
    versions = history.filter(F.col(id_col) != UNKNOWN_KEY).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys], F.col(id_col).alias("_h_id"),
        F.col("start_dt").alias("_h_start"), F.col("end_dt").alias("_h_end"))
    cond = [F.col(k) == F.col(f"_h_{k}") for k in keys] + [
        F.col("_h_start") <= F.col(date_col), F.col(date_col) < F.col("_h_end")]
    joined = lines.join(versions, cond, "left")
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("_h_id"), F.lit(UNKNOWN_KEY).cast("long")).alias(f"bound_{id_col}"),
        F.col("_h_start").alias("version_start_dt"),
    )
