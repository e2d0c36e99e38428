"""Month-partitioned fact storage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.dates import month_start


def monthly_partitioned_write(df: DataFrame, path: str, date_col: str = "event_dt",
                              load_col: str = "batch_id") -> None:
    """Writes each load's lines to its own folder, with a folder per sale month in it.

    Rewriting a load replaces all its folders, also those of months that it no longer has, and
    no other load's. ``rebalance`` lets adaptive execution split a hot month into several files
    instead of one huge task.
    """
    if "event_month" not in df.columns:
        df = df.withColumn("event_month", month_start(date_col))
    for load in sorted(r[0] for r in df.select(load_col).distinct().collect()):
        (df.filter(F.col(load_col) == load).drop(load_col).hint("rebalance", "event_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("event_month").parquet(f"{path}/{load_col}={load}"))


def partition_scan(spark: SparkSession, path: str, month: _dt.date, schema: StructType | None = None) -> DataFrame:
    """The lines of one month; the predicate on the partition column prunes every other folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).filter(F.col("event_month") == F.lit(month).cast("date"))


def partitions_written(df: DataFrame) -> DataFrame:
    """One row per (event_month, batch_id) folder: its lines and revenue."""
    return df.groupBy("event_month", "batch_id").agg(
        F.count("*").cast("long").alias("lines"), F.sum("sale_revenue").cast("decimal(38,2)").alias("revenue"))
