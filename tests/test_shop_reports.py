"""Customer, basket and flat-table reports and registered checks, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import reports, user_checks, warehouse_jobs
from tessera.plans.layout import Warehouse
from tessera.plans.warehouse import open_warehouse

LINES = ("source_system string, id string, batch_id int, event_dt date, customer_id string, customer_firstname string, "
         "customer_surname string, customer_gender string, customer_email string, customer_birth string, revenue decimal(18,2)")


def _typed(spark):
    """Made-up lines of two customers, one of them in both feeds, and one line without a customer."""
    card, cash = "sa_card", "sa_cash"
    rows = [
        (card, "1", 1, dt.date(2017, 1, 5), "7", "Ann", "Old", "F", "a@example.com", " 1980-02-29 ", Decimal("10.00")),
        (card, "2", 2, dt.date(2017, 8, 1), "7", None, "New", None, None, "1980-02-30", None),
        (cash, "2", 2, dt.date(2017, 8, 1), "7", "Anna", "Other", None, None, None, Decimal("5.50")),
        (cash, "3", 3, dt.date(2018, 2, 1), "7", None, None, None, "", None, Decimal("1.00")),
        (card, "4", 2, dt.date(2017, 8, 2), "8", None, None, None, None, None, None),
        (card, "5", 2, dt.date(2017, 8, 2), None, "Nobody", None, None, None, None, Decimal("99.00")),
    ]
    frame = spark.createDataFrame(rows, LINES)
    from tessera.schema import CASH_SYSTEM, FEEDS
    return frame.withColumn("source_system", F.when(F.col("source_system") == cash, CASH_SYSTEM).otherwise(FEEDS["card"][0]))


def test_unified_customers_take_the_newest_known_value(spark):
    got = {r.customer_src_id: tuple(r)[1:] for r in reports.unified_customers(_typed(spark)).collect()}
    assert got == {
        # On 2017-08-01 both feeds have line 2: the card surname wins, the card has no first name.
        "7": ("Anna", "New", dt.date(1980, 2, 29), "F", "", 2, 2, dt.date(2017, 1, 5), dt.date(2018, 2, 1), Decimal("16.50")),
        "8": ("n. a.", "n. a.", dt.date(1900, 1, 1), "n. a.", "n. a.", 1, 0, dt.date(2017, 8, 2), dt.date(2017, 8, 2), Decimal("0.00")),
    }


def test_returning_customers_are_known_from_the_same_feed_only(spark):
    from tessera.schema import CASH_SYSTEM
    got = {(r.batch_id, r.source_system == CASH_SYSTEM): tuple(r)[2:]
           for r in reports.returning_customers_by_load(_typed(spark)).collect()}
    zero = Decimal("0.00")
    assert got == {
        (1, False): (1, 0, 1, 0, Decimal("10.00"), zero),
        (2, False): (2, 1, 2, 1, zero, zero),
        (2, True): (1, 0, 1, 0, Decimal("5.50"), zero),
        (3, True): (1, 1, 1, 1, Decimal("1.00"), Decimal("1.00")),
    }


def test_products_bought_together_count_baskets_once(spark):
    products = spark.createDataFrame([(-1, "n. a."), (1, "10"), (2, "9"), (3, "77"), (4, "10")], "product_id long, product_src_id string")
    sales = spark.createDataFrame(
        [("card", "x", 1), ("card", "x", 1), ("card", "x", 2), ("card", "y", 1), ("card", "y", 2), ("card", "y", 3),
         ("card", "z", 3), ("cash", "x", 4), ("card", None, 1), ("card", None, 3), ("card", "z", -1)],
        "source_system string, sale_transaction_id string, product_id long")
    got = {(r.product_a, r.product_b): (r.baskets, r.lift) for r in reports.products_bought_together(sales, products).collect()}
    # Four baskets: 10 is in three of them, 9 in two and 77 in two.
    assert got == {("10", "9"): (2, pytest.approx(8 / 6)), ("10", "77"): (1, pytest.approx(4 / 6)), ("77", "9"): (1, pytest.approx(1.0))}


def test_flat_table_keeps_every_line_and_its_names(spark, data_root):
    folder = f"{data_root}/sf0.001"
    w = open_warehouse(spark, folder)
    flat = warehouse_jobs.flat_sales_table(spark, folder)
    key = ["source_system", "source_row_id"]
    assert sorted(map(tuple, flat.select(*key).collect())) == sorted(map(tuple, w.table("mart_sales").select(*key).collect()))
    typed = {(r.source_system, r.id): r for r in w.typed().collect()}
    for r in flat.collect():
        line = typed[r.source_system, r.source_row_id]
        assert r.customer_src_id == (line.customer_id or "n. a.")
        assert r.sale_date == line.event_dt and r.sale_revenue == line.revenue
        assert (r.payment_method == "n. a.") == (line.payment_method_id is None)


def test_registered_checks_all_run_and_record_why_one_could_not(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    tables = {"sales": spark.createDataFrame([(1, -2.0), (2, 3.0), (3, None)], "id int, revenue double")}
    assert user_checks.run_checks(wh, tables.__getitem__).count() == 0
    user_checks.register_checks(wh, [("negative", "first version", "SELECT * FROM {sales}"),
                                     ("absent", "no such table", "SELECT * FROM {stock}"),
                                     ("broken", "no such column", "SELECT * FROM {sales} WHERE price < 0")])
    user_checks.register_checks(wh, [("negative", "no negative revenue", "SELECT * FROM {sales} WHERE revenue < 0"),
                                     ("big", "no large revenue", "SELECT * FROM {sales} WHERE revenue > 100")])
    got = {r.test_name: r for r in user_checks.run_checks(wh, tables.__getitem__).collect()}
    assert {n: (r.test_passed, r.failures) for n, r in got.items()} == {
        "negative": (False, 1), "big": (True, 0), "absent": (False, None), "broken": (False, None)}
    assert got["negative"].test_description == "no negative revenue" and got["negative"].error is None
    assert "stock" in got["absent"].error and "price" in got["broken"].error
    assert spark.read.parquet(wh.path("control", "user_check_results")).count() == 4
