"""Feeds prepared from the raw extract load through the warehouse refresh."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from tessera.operators import prepare
from tessera.plans.prepare_jobs import derive_cost_profit, prepared_lines, write_sales_feeds
from tessera.plans.refresh import csv_deliveries, warehouse_refresh
from tessera.schema import RETAIL_LOADS


def test_cost_stays_within_the_drawn_share_of_the_price(spark, data_root):
    rows = derive_cost_profit(spark, f"{data_root}/sf0.001")
    bad = rows.filter((F.col("cost") < F.round(F.col("regular_price") * 0.55, 2) - 0.01)
                      | (F.col("cost") > F.round(F.col("regular_price") * 0.64, 2) + 0.01))
    assert bad.count() == 0
    again = derive_cost_profit(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, again.collect()))


def test_equal_rows_get_ids_of_their_own_that_never_change(spark, monkeypatch):
    monkeypatch.setattr(prepare, "ROWS_AT_ONCE", 3)
    rows = spark.createDataFrame([("a", 1.5)] * 7 + [("b", 2.0), ("b", None)], "code string, amount double")
    ids = sorted(map(tuple, prepare.identify_rows(rows).collect()), key=str)
    assert len({i for i, *_ in ids}) == 9 and sum(code == "a" for _, code, _ in ids) == 7
    more = {tuple(r) for r in prepare.identify_rows(rows.unionByName(rows.limit(1)).repartition(3)).collect()}
    assert set(ids) < more and len(more) == 10


def test_feed_files_load_once(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = prepared_lines(spark, f"{data_root}/sf0.001")
    folders = write_sales_feeds(lines, root, RETAIL_LOADS[:1])
    header = next(open(f) for f in glob.glob(f"{folders['cash'][1]}/*.csv")).readline()
    assert header.startswith("id,product_id,store_id,day,")
    wh = warehouse_refresh(spark, f"{root}/wh", csv_deliveries(spark, folders), RETAIL_LOADS[:1])
    loaded = wh.read_facts("mart_sales").groupBy("source_system").count().collect()
    assert sorted(loaded) == sorted(lines.groupBy("source_system").count().collect())
    # The same files come again as the next load.
    again = {feed: {2: found[1]} for feed, found in folders.items()}
    wh = warehouse_refresh(spark, f"{root}/wh", csv_deliveries(spark, again), RETAIL_LOADS[1:2])
    assert wh.processed_loads() == [1, 2]
    assert sorted(wh.read_facts("mart_sales").groupBy("source_system").count().collect()) == sorted(loaded)
