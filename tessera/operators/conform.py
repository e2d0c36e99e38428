"""Aligning the two differently shaped feeds to one set of column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schema import CASH_TO_CARD, CONFORMED_TEXT, FEEDS


def conform_feed(df: DataFrame, feed: str) -> DataFrame:
    """Renames a feed's columns to the shared names, pads absent ones with null and tags the source.

    The result has source_system, source_entity, id, the shared text columns and batch_id;
    values are unchanged text.
    """
    system, entity, columns = FEEDS[feed]
    renames = CASH_TO_CARD if feed == "cash" else {}
    present = {renames.get(c, c): c for c in columns}
    text = [
        (F.col(present[c]) if c in present else F.lit(None).cast("string")).alias(c)
        for c in CONFORMED_TEXT
    ]
    return df.select(
        F.lit(system).alias("source_system"),
        F.lit(entity).alias("source_entity"),
        F.col("id"),
        *text,
        F.col("batch_id").cast("int").alias("batch_id"),
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """UNION ALL of aligned feeds by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def feed_shape(conformed: DataFrame, feed: str) -> DataFrame:
    """Turns aligned lines back into a feed's own columns and names (the inverse of conform_feed)."""
    _, _, columns = FEEDS[feed]
    renames = CASH_TO_CARD if feed == "cash" else {}
    return conformed.select(*[F.col(renames.get(c, c)).alias(c) for c in columns], "batch_id")
