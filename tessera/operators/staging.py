"""Staging: accept each line id once per feed, first delivery winning.

A delivered line is identified by its trimmed id within its feed. Re-deliveries and
edits of a known id are ignored, and lines without an id are refused. Deduplication is
an aggregate (``min`` of a struct), so map-side combining collapses repeats before the
shuffle and a repeated id never funnels into one sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.conform import conform_feed
from tessera.schema import CONFORMED_TEXT, FEEDS

STAGED_COLUMNS = ["source_system", "id", "batch_id"] + CONFORMED_TEXT


def line_id(c: str = "id"):
    """The line id: the id text trimmed of blanks."""
    return F.trim(F.col(c))


def refused(df: DataFrame) -> DataFrame:
    """Delivered rows that cannot be staged: null or blank id."""
    return df.filter(F.col("id").isNull() | (line_id() == ""))


def first_deliveries(df: DataFrame, feed: str) -> DataFrame:
    """One row per trimmed id of a raw feed: lowest batch_id, then the least row by all columns.

    The comparison runs left to right over the feed's own columns as text, nulls first.
    Returns the staged shape (aligned names, source_system, trimmed id, batch_id).
    """
    _, _, columns = FEEDS[feed]
    accepted = df.filter(F.col("id").isNotNull() & (line_id() != ""))
    order = F.struct(F.col("batch_id").alias("_b"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)])
    best = (
        accepted.groupBy(line_id().alias("_line"))
        .agg(F.min(order).alias("_row"))
        .select(F.col("_line").alias("id"),
                *[F.col(f"_row._{i}").alias(c) for i, c in enumerate(columns) if c != "id"],
                F.col("_row._b").alias("batch_id"))
    )
    return conform_feed(best, feed).select(*STAGED_COLUMNS)


def stage_new_rows(feed_rows: DataFrame, feed: str, staged_ids: DataFrame | None) -> DataFrame:
    """Lines of a delivery whose id is not staged yet, one per id (first delivery wins).

    ``staged_ids`` holds (source_system, id) of everything staged before; it grows with the
    data, so the anti join is left to the planner (broadcast only when its size allows).
    """
    fresh = first_deliveries(feed_rows, feed)
    if staged_ids is not None:
        fresh = fresh.join(staged_ids.select("source_system", "id"), ["source_system", "id"], "left_anti")
    return fresh.select(*STAGED_COLUMNS)


def pending_rows(staged: DataFrame, processed_batches: list[int]) -> DataFrame:
    """Staged lines of loads not yet marked processed; a load is processed for both feeds at once."""
    if not processed_batches:
        return staged
    return staged.filter(~F.col("batch_id").isin(list(processed_batches)))


def with_processed_flag(staged: DataFrame, processed_batches: list[int]) -> DataFrame:
    """Staged line identity with is_processed derived from the list of completed loads."""
    flag = F.col("batch_id").isin(list(processed_batches)) if processed_batches else F.lit(False)
    return staged.select("source_system", "id", "batch_id", F.coalesce(flag, F.lit(False)).alias("is_processed"))


def duplicate_deliveries(conformed: DataFrame) -> DataFrame:
    """Line ids delivered more than once per feed; versions > 1 means the line was edited.

    versions counts distinct rows over all columns except batch_id, nulls equal.
    """
    rows = conformed.filter(F.col("id").isNotNull() & (line_id() != "")).withColumn("id", line_id())
    content = [c for c in conformed.columns if c not in ("batch_id", "source_system", "source_entity")]
    per_version = rows.groupBy("source_system", "id", *[c for c in content if c != "id"]).agg(
        F.count("*").alias("n"), F.min("batch_id").alias("b0"), F.max("batch_id").alias("b1"))
    return (
        per_version.groupBy("source_system", "id")
        .agg(F.sum("n").cast("long").alias("deliveries"), F.count("*").cast("long").alias("versions"),
             F.min("b0").cast("int").alias("first_batch"), F.max("b1").cast("int").alias("last_batch"))
        .filter(F.col("deliveries") > 1)
    )
