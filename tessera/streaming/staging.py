"""Structured Streaming: stage feed files as they arrive and keep outputs current.

Feed files land in one folder per feed. File-source streams pick up only new files; the
two feeds are aligned and unioned into one stream, and ``foreachBatch`` applies each
micro-batch once, by its epoch id:

* staging keeps one row per feed and trimmed id for ever: each epoch stores its own first
  deliveries, and of all epochs' rows the first by load and content wins, so the result does
  not depend on how arrivals are grouped into micro-batches;
* each epoch writes its own folder (``epoch=<id>``) with overwrite and reads only folders of
  earlier epochs, so re-running an epoch after a restart gives the same rows;
* the checkpoint remembers which files were consumed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.casting import cast_staged_columns
from tessera.operators.conform import conform_feed, feed_shape, union_feeds
from tessera.operators.members import kept
from tessera.operators.staging import STAGED_COLUMNS, first_deliveries
from tessera.schema import FEEDS
from tessera.session import read_parquet_or_none
from tessera.sources.csv import READ_OPTIONS, text_schema

STAGED_DDL = ", ".join(f"{c} {'int' if c == 'batch_id' else 'string'}" for c in STAGED_COLUMNS)
EPOCH_DDL = STAGED_DDL + ", epoch bigint"
KEYS = ["source_system", "id"]
MONTHLY_DDL = "event_month date, lines bigint, revenue decimal(38,2), epoch bigint"

# Called with (epoch, rows staged by the epoch) after each micro-batch.
EpochLog = Callable[[int, int], None]


def feed_stream(spark: SparkSession, landing: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One stream of both feeds' raw rows, aligned to shared names, from new files in each landing folder."""
    parts = []
    for feed, folder in landing.items():
        _, _, columns = FEEDS[feed]
        reader = spark.readStream.schema(text_schema(columns).add("batch_id", T.IntegerType()))
        raw = reader.options(**READ_OPTIONS).csv(folder) if fmt == "csv" else reader.parquet(folder)
        parts.append(conform_feed(raw, feed))
    return union_feeds(*parts)


def read_staged(spark: SparkSession, staged_root: str) -> DataFrame | None:
    """Everything staged so far, across epochs."""
    return read_parquet_or_none(spark, staged_root, spark.createDataFrame([], EPOCH_DDL).schema)


def first_of_all(rows: DataFrame) -> DataFrame:
    """One staged line per feed and id of aligned rows: the first delivery by load, then by content."""
    parts = [first_deliveries(feed_shape(rows.filter(F.col("source_system") == system), feed), feed)
             for feed, (system, _, _) in FEEDS.items()]
    return parts[0].unionByName(parts[1])


def stage_micro_batch(spark: SparkSession, rows: DataFrame, staged_root: str, epoch: int) -> tuple[DataFrame, DataFrame]:
    """Stores one micro-batch of aligned rows idempotently; returns its lines, and earlier ones with the same ids.

    The history is long and few lines come again, so they are found by their ids alone, and their
    earlier lines are stored under ``<staged_root>_again``."""
    path, again_path = f"{staged_root}/epoch={epoch}", f"{staged_root}_again/epoch={epoch}"
    first_of_all(rows).write.mode("overwrite").parquet(path)
    staged = spark.read.schema(spark.createDataFrame([], STAGED_DDL).schema)
    own = staged.parquet(path)
    earlier = read_staged(spark, staged_root).filter(F.col("epoch") < epoch).select(*STAGED_COLUMNS)
    with kept(own.select(*KEYS).join(earlier.select(*KEYS), KEYS, "left_semi")) as again:
        again.count()  # Once its size is known, a small table is sent to the history, which isn't shuffled then.
        earlier.join(again, KEYS, "left_semi").select(*STAGED_COLUMNS).write.mode("overwrite").parquet(again_path)
    return own, staged.parquet(again_path)


def new_lines(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """The lines of a micro-batch whose ids no earlier one had."""
    return own.join(earlier.select(*KEYS), KEYS, "left_anti")


def log_epoch(spark: SparkSession, log_root: str, epoch: int, staged: DataFrame) -> int:
    """Records the lines an epoch staged per feed (one folder per epoch, rewritten on replay)."""
    counts = staged.groupBy("source_system").agg(F.count("*").cast("long").alias("staged_rows"))
    (counts.withColumn("logged_at", F.current_timestamp()).coalesce(1)
     .write.mode("overwrite").parquet(f"{log_root}/epoch={epoch}"))
    return int(spark.read.parquet(f"{log_root}/epoch={epoch}").agg(F.sum("staged_rows")).first()[0] or 0)


def start_stage_stream(spark: SparkSession, landing: dict[str, str], staged_root: str, checkpoint: str,
                       fmt: str = "parquet", log: EpochLog | None = None) -> StreamingQuery:
    """Stages arriving feed files; processes what is available, then stops.

    Each epoch's staged rows per feed are logged under ``<staged_root>_log``.
    """
    def apply(batch_df: DataFrame, epoch: int) -> None:
        n = log_epoch(spark, f"{staged_root}_log", epoch, new_lines(*stage_micro_batch(spark, batch_df, staged_root, epoch)))
        if log is not None:
            log(epoch, n)

    return (feed_stream(spark, landing, fmt).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def staged_result(spark: SparkSession, staged_root: str) -> DataFrame:
    """The staged lines of the stream, in the staged column shape."""
    return first_of_all(read_staged(spark, staged_root).select(*STAGED_COLUMNS)).select(*STAGED_COLUMNS)


def monthly_revenue(typed: DataFrame) -> DataFrame:
    """Lines and revenue per sale month of typed lines; late lines count in their sale month."""
    return typed.groupBy(F.trunc("event_dt", "month").alias("event_month")).agg(
        F.count("*").cast("long").alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def update_monthly_state(spark: SparkSession, own: DataFrame, earlier: DataFrame, state_root: str, epoch: int) -> None:
    """Brings the per-month totals up to date with an epoch's lines, written as a new state version.

    New lines are added. For ids that came again, what they counted before is taken off and what
    they count now is added. Each epoch builds on the latest earlier version, so a replayed epoch rewrites the
    same version and never counts twice.
    """
    versions = read_parquet_or_none(spark, state_root, spark.createDataFrame([], MONTHLY_DDL).schema)
    before = monthly_revenue(cast_staged_columns(first_of_all(earlier)))
    again = earlier.unionByName(own.join(earlier.select(*KEYS), KEYS, "left_semi"))
    now = monthly_revenue(cast_staged_columns(first_of_all(again)))
    delta = monthly_revenue(cast_staged_columns(new_lines(own, earlier))).unionByName(now).unionByName(
        before.select("event_month", (-F.col("lines")).alias("lines"), (-F.col("revenue")).cast("decimal(38,2)").alias("revenue")))
    if versions is not None:
        prior = versions.filter(F.col("epoch") < epoch)
        last = prior.agg(F.max("epoch")).first()[0]
        if last is not None:
            delta = delta.unionByName(prior.filter(F.col("epoch") == last).drop("epoch"))
    merged = delta.groupBy("event_month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")).filter("lines > 0")
    merged.write.mode("overwrite").parquet(f"{state_root}/epoch={epoch}")


def start_monthly_revenue_stream(spark: SparkSession, landing: dict[str, str], staged_root: str, state_root: str,
                                 checkpoint: str, fmt: str = "parquet", log: EpochLog | None = None) -> StreamingQuery:
    """Stages arriving lines (ids remembered for ever) and keeps monthly totals current."""
    def apply(batch_df: DataFrame, epoch: int) -> None:
        own, earlier = stage_micro_batch(spark, batch_df, staged_root, epoch)
        update_monthly_state(spark, own, earlier, state_root, epoch)
        n = log_epoch(spark, f"{staged_root}_log", epoch, new_lines(own, earlier))
        if log is not None:
            log(epoch, n)

    return (feed_stream(spark, landing, fmt).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_monthly_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The per-month totals after the last applied epoch."""
    versions = spark.read.schema(spark.createDataFrame([], MONTHLY_DDL).schema).parquet(state_root)
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.filter(F.col("epoch") == last).drop("epoch")


def start_refresh_stream(spark: SparkSession, landing: dict[str, str], warehouse_root: str,
                         load_dates: dict[int, _dt.date], checkpoint: str, fmt: str = "parquet",
                         on_step: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Runs the warehouse refresh for each load arriving in a micro-batch.

    Arrived rows are kept under ``<warehouse_root>/arrivals``. When more files of a load come in a
    later micro-batch, that load and those after it are applied again with all their rows, so
    the warehouse equals one refreshed from complete loads. A replayed micro-batch does the same.
    """
    from tessera.plans.refresh import warehouse_refresh

    def apply(batch_df: DataFrame, epoch: int) -> None:
        kept = f"{warehouse_root}/arrivals"
        batch_df.write.mode("overwrite").parquet(f"{kept}/epoch={epoch}")
        arrived = spark.read.schema(batch_df.schema.add("epoch", T.LongType())).parquet(kept).filter(F.col("epoch") <= epoch)
        first = arrived.filter(F.col("epoch") == epoch).agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        loads = sorted(r[0] for r in arrived.filter(F.col("batch_id") >= first).select("batch_id").distinct().collect())

        def deliveries(batch: int) -> dict[str, DataFrame]:
            rows = arrived.filter(F.col("batch_id") == batch)
            return {feed: feed_shape(rows.filter(F.col("source_system") == system), feed)
                    for feed, (system, _, _) in FEEDS.items()}

        warehouse_refresh(spark, warehouse_root, deliveries, [(b, load_dates[b]) for b in loads], on_step,
                          again_from=first, keep_keys=False)

    return (feed_stream(spark, landing, fmt).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
