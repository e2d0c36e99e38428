"""Access to a refreshed retail warehouse built from a folder of delivered tables.

``open_warehouse`` refreshes the warehouse for the delivered feeds (a no-op when every
load is already processed) under the session's checkpoint folder and returns it, so the
reports and checks of one session share one build.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.calendar import build_calendar
from tessera.plans.layout import Warehouse
from tessera.plans.tables import CALENDAR, schema_of
from tessera.plans.refresh import STAGED_DDL, TYPED_DDL, final_load, parquet_deliveries, warehouse_refresh
from tessera.schema import FEEDS, RETAIL_LOADS
from tessera.session import input_fingerprint, prepare, publish_once, stable_folder
from tessera.sources.tables import read_feed, read_table

CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2020, 12, 31)


class RetailWarehouse:
    """A refreshed warehouse and its current tables."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        prepare(spark)
        self.spark = spark
        self.data_dir = data_dir
        if root is None:
            root = publish_once(spark, warehouse_folder(spark, data_dir), lambda own: self._build(own))
        self.root = root
        self.wh = Warehouse(spark, self.root)
        if not {b for b, _ in RETAIL_LOADS} <= set(self.wh.processed_loads()):
            self.wh = warehouse_refresh(spark, self.root, parquet_deliveries(spark, data_dir), RETAIL_LOADS)
        self.load = final_load(self.wh)

    def _build(self, own: str) -> None:
        scheduled = [b for b, _ in RETAIL_LOADS]
        for feed in FEEDS:
            rows = read_feed(self.spark, self.data_dir, feed)
            if (unknown := rows.filter(~F.col("batch_id").isin(scheduled)).select("batch_id").first()) is not None:
                raise ValueError(f"the {feed} feed delivers load {unknown[0]}, which is not in the load schedule")
        warehouse_refresh(self.spark, own, parquet_deliveries(self.spark, self.data_dir), RETAIL_LOADS)

    def table(self, name: str, load: int | None = None) -> DataFrame:
        """A dimension after the given load (the last one by default), or a fact table."""
        if name in ("core_sales", "mart_sales"):
            return self.wh.read_facts(name)
        if name == "calendar":
            return self.calendar()
        return self.wh.read_snapshot(name, load or self.load)

    def staged(self) -> DataFrame:
        return self.wh.read_lines("staging", STAGED_DDL)

    def typed(self, batches: list[int] | None = None) -> DataFrame:
        return self.wh.read_lines("typed", TYPED_DDL, batches)

    def log(self) -> DataFrame:
        return self.wh.read_log()

    def calendar(self) -> DataFrame:
        """The mart date dimension, written once and reused."""
        holidays = read_table(self.spark, self.data_dir, "holidays")
        path = publish_once(self.spark, self.wh.path("mart_dates"), lambda own: build_calendar(
            self.spark, CALENDAR_START, CALENDAR_END, holidays).write.parquet(own))
        return self.spark.read.schema(schema_of(CALENDAR)).parquet(path)


FEED_TABLES = ("card_feed", "cash_feed", "holidays")


@functools.cache
def code_fingerprint() -> str:
    """A hash of this library's source, so a warehouse built by other code is never reused."""
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


def warehouse_folder(spark: SparkSession, data_dir: str, name: str = "warehouse") -> str:
    """Where the warehouse built from ``data_dir`` lives: named by the feed files' and the code's
    fingerprints."""
    base = data_dir.rstrip("/")
    return stable_folder(spark, name, base, code_fingerprint(),
                         input_fingerprint(spark, [f"{base}/{t}.parquet" for t in FEED_TABLES]))


def open_warehouse(spark: SparkSession, data_dir: str) -> RetailWarehouse:
    """The retail warehouse refreshed over every load of ``data_dir``."""
    return RetailWarehouse(spark, data_dir)
