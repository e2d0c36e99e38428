"""Streaming staging survives a failure inside a micro-batch and equals batch staging."""

from __future__ import annotations

import tempfile

import pytest

from feed_rows import card, cash, frame
from tessera.operators.conform import conform_feed, union_feeds
from tessera.operators.staging import first_deliveries
from tessera.streaming.staging import monthly_revenue, stage_micro_batch, start_monthly_revenue_stream, latest_monthly_state
from tessera.operators.casting import cast_staged_columns


def _rows():
    return ([card("1", 1), card("2", 1, date="2017-04-01"), card("1", 2, revenue="99.00"),
             card("3", 2, date="2017-04-02"), card("4", 3, date="2017-03-30"), card(None, 3)],
            [cash("10", 1), cash("11", 2, day="2017-04-05"), cash("10", 3)])


def _land(spark, root, card_rows, cash_rows, batch):
    frame(spark, [r for r in card_rows if r["batch_id"] == batch], "card").write.mode("append").parquet(f"{root}/card")
    frame(spark, [r for r in cash_rows if r["batch_id"] == batch], "cash").write.mode("append").parquet(f"{root}/cash")


def test_monthly_stream_survives_a_failed_micro_batch(spark):
    card_rows, cash_rows = _rows()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = {"card": f"{root}/card", "cash": f"{root}/cash"}
    failed = []

    def fail_once(epoch, n):
        if epoch == 1 and not failed:
            failed.append(epoch)
            raise RuntimeError("made-up crash after the epoch's writes")

    for batch in (1, 2, 3):
        _land(spark, root, card_rows, cash_rows, batch)
        q = start_monthly_revenue_stream(spark, landing, f"{root}/staged", f"{root}/state", f"{root}/ckpt",
                                         log=fail_once)
        if batch == 2:
            with pytest.raises(Exception):
                q.awaitTermination()
            q = start_monthly_revenue_stream(spark, landing, f"{root}/staged", f"{root}/state", f"{root}/ckpt",
                                             log=fail_once)
        q.awaitTermination()
    assert failed == [1]
    staged = union_feeds(first_deliveries(frame(spark, card_rows, "card"), "card"),
                         first_deliveries(frame(spark, cash_rows, "cash"), "cash"))
    want = sorted(tuple(r) for r in monthly_revenue(cast_staged_columns(staged)).collect())
    got = sorted(tuple(r) for r in latest_monthly_state(spark, f"{root}/state").collect())
    assert got == want
    assert [r for r in got if r[0].month == 3][0][1] == 3


def test_only_repeated_lines_are_kept_of_the_history(spark):
    """Steps after staging read the few earlier lines that came again, not a join with the whole history."""
    card_rows, cash_rows = _rows()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staged"
    for epoch in (0, 1):
        rows = union_feeds(*[conform_feed(frame(spark, [r for r in of if r["batch_id"] == epoch + 1], feed), feed)
                             for of, feed in ((card_rows, "card"), (cash_rows, "cash"))])
        own, earlier = stage_micro_batch(spark, rows, root, epoch)
    assert sorted(r["id"] for r in own.collect()) == ["1", "11", "3"]
    assert [(r["id"], r["batch_id"]) for r in earlier.collect()] == [("1", 1)]
    assert "Join" not in earlier._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_stream_resumes_a_load_that_failed_midway(spark):
    from tessera.plans.layout import Warehouse
    from tessera.plans.refresh import warehouse_refresh
    from tessera.schema import RETAIL_LOADS
    from tessera.streaming.staging import start_refresh_stream
    from feed_rows import deliveries

    card_rows = [card("1", 1), card("2", 2, date="2017-08-01", customer_email="b@example.com"),
                 card("3", 2, date="2017-06-30"), card("4", 3, date="2018-02-01", product_id="8")]
    cash_rows = [cash("9", 2), cash("10", 3, day="2018-03-01")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = {"card": f"{root}/card", "cash": f"{root}/cash"}
    dates = dict(RETAIL_LOADS)
    crashed = []

    def crash(batch, step):
        if batch == 2 and step == "core_sales" and not crashed:
            crashed.append(step)
            raise RuntimeError("made-up crash in the middle of a load")

    for batch in (1, 2, 3):
        _land(spark, root, card_rows, cash_rows, batch)
        q = start_refresh_stream(spark, landing, f"{root}/wh", dates, f"{root}/ckpt", on_step=crash)
        if batch == 2:
            with pytest.raises(Exception):
                q.awaitTermination()
            q = start_refresh_stream(spark, landing, f"{root}/wh", dates, f"{root}/ckpt", on_step=crash)
        q.awaitTermination()
    assert crashed == ["core_sales"]
    batch_wh = warehouse_refresh(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh",
                                 deliveries(spark, card_rows, cash_rows), RETAIL_LOADS[:3])
    stream_wh = Warehouse(spark, f"{root}/wh")
    for table in ("core_customers", "core_products", "mart_customers"):
        assert sorted(map(tuple, stream_wh.read_snapshot(table, 3).collect())) == \
            sorted(map(tuple, batch_wh.read_snapshot(table, 3).collect()))
    assert sorted(map(tuple, stream_wh.read_facts("mart_sales").collect())) == \
        sorted(map(tuple, batch_wh.read_facts("mart_sales").collect()))


def test_stage_stream_logs_each_micro_batch(spark):
    from tessera.streaming.staging import start_stage_stream, staged_result

    card_rows, cash_rows = _rows()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = {"card": f"{root}/card", "cash": f"{root}/cash"}
    for batch in (1, 2, 3):
        _land(spark, root, card_rows, cash_rows, batch)
        start_stage_stream(spark, landing, f"{root}/staged", f"{root}/ckpt").awaitTermination()
    logged = spark.read.parquet(f"{root}/staged_log")
    assert logged.select("epoch").distinct().count() == 3
    assert logged.agg({"staged_rows": "sum"}).first()[0] == staged_result(spark, f"{root}/staged").count()


def test_results_do_not_depend_on_how_arrivals_are_grouped(spark):
    from tessera.plans.layout import Warehouse
    from tessera.schema import RETAIL_LOADS
    from tessera.streaming.staging import start_refresh_stream, staged_result

    # One id comes twice in load 1 with different revenue, and load 1 arrives in two micro-batches.
    files = [[card("1", 1, revenue="9.00"), card("2", 1)], [card("1", 1, revenue="2.00"), card("3", 1)], [card("4", 2, date="2017-08-01")],
             [card("5", 1, date="2017-05-01")]]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = {"card": f"{root}/card", "cash": f"{root}/cash"}
    for rows in files:
        frame(spark, rows, "card").write.mode("append").parquet(landing["card"])
        frame(spark, [], "cash").write.mode("append").parquet(landing["cash"])
        start_monthly_revenue_stream(spark, landing, f"{root}/staged", f"{root}/state", f"{root}/ckpt").awaitTermination()
        start_refresh_stream(spark, landing, f"{root}/wh", dict(RETAIL_LOADS), f"{root}/ckpt-wh").awaitTermination()
    want = first_deliveries(frame(spark, [r for rows in files for r in rows], "card"), "card")
    assert sorted(map(str, staged_result(spark, f"{root}/staged").collect())) == sorted(map(str, want.collect()))
    assert sorted(latest_monthly_state(spark, f"{root}/state").collect()) == sorted(monthly_revenue(cast_staged_columns(want)).collect())
    mart = Warehouse(spark, f"{root}/wh").read_facts("mart_sales").collect()
    assert {(r.source_row_id, r.batch_id, str(r.sale_revenue)) for r in mart} == {
        ("1", 1, "2.00"), ("2", 1, "20.00"), ("3", 1, "20.00"), ("4", 2, "20.00"), ("5", 1, "20.00")}
