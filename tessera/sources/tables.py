"""Readers of the delivered Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schema import FEEDS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A sale feed ('card' or 'cash') with its fixed text columns and the load id."""
    _, _, columns = FEEDS[feed]
    df = read_table(spark, data_dir, f"{feed}_feed")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col("batch_id").cast("int"))
