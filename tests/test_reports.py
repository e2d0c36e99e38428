"""Reports over the refreshed warehouse against brute-force computations on the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import warehouse_jobs as jobs
from tessera.plans.warehouse import RetailWarehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def core_rows(spark, folder):
    w = RetailWarehouse(spark, folder)
    return [r.asDict() for r in w.table("core_sales").collect()]


def test_approx_distinct_customers_within_five_percent(spark, folder, core_rows):
    exact = defaultdict(set)
    lines = defaultdict(int)
    for r in core_rows:
        exact[r["event_month"]].add((r["source_system"], r["customer_id"]))
        lines[r["event_month"]] += 1
    got = {r.event_month: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, members in exact.items():
        assert abs(got[month].approx_customers - len(members)) <= 0.05 * len(members)
        assert got[month].lines == lines[month]


def test_basket_quantiles_within_one_percent_of_rank(spark, folder, core_rows):
    baskets = defaultdict(lambda: None)
    for r in core_rows:
        if r["sale_revenue"] is None:
            continue
        k = (r["event_month"], r["source_system"], r["sale_transaction_id"], r["event_dt"])
        baskets[k] = (baskets[k] or 0) + r["sale_revenue"]
    per_month = defaultdict(list)
    for (month, *_), v in baskets.items():
        per_month[month].append(float(v))
    got = {r.event_month: r for r in jobs.approx_basket_value_quantiles(spark, folder).collect()}
    for month, values in per_month.items():
        values.sort()
        n = len(values)
        assert got[month].baskets == n
        for q, est in ((0.5, got[month].p50), (0.9, got[month].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_monthly_totals_and_payment_shares(spark, folder, core_rows):
    by_cat = jobs.monthly_sales_by_category(spark, folder)
    totals = by_cat.agg(F.sum("lines"), F.sum("revenue")).first()
    assert totals[0] == len(core_rows)
    assert totals[1] == sum(r["sale_revenue"] for r in core_rows if r["sale_revenue"] is not None)
    shares = jobs.payment_mix_by_month(spark, folder).groupBy("event_month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_late_arrivals_match_a_scan_of_lines(spark, folder, core_rows):
    earliest = {}
    for r in core_rows:
        earliest[r["event_month"]] = min(earliest.get(r["event_month"], 99), r["batch_id"])
    want = defaultdict(int)
    for r in core_rows:
        if r["batch_id"] > earliest[r["event_month"]]:
            want[(r["event_month"], r["batch_id"])] += 1
    got = {(r.event_month, r.batch_id): r.late_lines for r in jobs.late_arrivals(spark, folder).collect()}
    assert got == dict(want)


def test_top_products_match_a_full_sort(spark, folder):
    w = RetailWarehouse(spark, folder)
    mart = w.table("mart_sales").groupBy("product_surr_id").agg(F.sum("sale_revenue").alias("rev")).collect()
    prods = {r.product_surr_id: r for r in w.table("mart_products").collect()}
    core = {str(r.product_id): r for r in w.table("core_products").collect()}
    members = defaultdict(list)
    for r in mart:
        if r.product_surr_id == -1:
            continue
        p = core[prods[r.product_surr_id].product_src_id]
        members[prods[r.product_surr_id].category_name].append((r.rev, p.source_system, p.product_src_id))
    want = set()
    for cat, items in members.items():
        items.sort(key=lambda x: (x[0] is None, -(x[0] or 0), x[1], int(x[2])))
        want |= {(cat, i + 1, s, src) for i, (_, s, src) in enumerate(items[:3])}
    got = {(r.category_name, r.rank, r.source_system, r.product_src_id)
           for r in jobs.top_products_per_category(spark, folder).collect()}
    assert got == want


def test_day_types_cover_every_day_once(spark, folder):
    rows = jobs.sales_by_day_type(spark, folder).collect()
    assert sum(r.days for r in rows) == (dt.date(2018, 12, 31) - dt.date(2017, 1, 1)).days + 1
    assert {r.day_type for r in rows} == {"holiday", "weekend", "ordinary"}


def test_customer_summary_has_one_row_per_customer(spark, folder, core_rows):
    got = jobs.customer_sales_summary(spark, folder)
    assert got.count() == got.select("source_system", "customer_src_id").distinct().count()
    known = [r for r in core_rows if r["customer_id"] != -1]
    assert got.agg(F.sum("lines")).first()[0] == len(known)


def test_revenue_reconciles_across_layers(spark, folder):
    rows = jobs.reconcile_revenue_layers(spark, folder).collect()
    assert rows and all(r.equal for r in rows)


def test_quality_report_passes_on_a_clean_refresh(spark, folder):
    rows = {r.test_name: r for r in jobs.quality_report(spark, folder).collect()}
    assert set(rows) == set(jobs.CHECK_DESCRIPTIONS)
    assert all(r.test_time is not None and r.test_description for r in rows.values())
    assert rows["reconcile_layers"].test_passed and rows["check_foreign_keys"].test_passed
    # Separate lines of one basket may share the mart's eight-column key; every other key is clean.
    keys = jobs.check_unique_key(spark, folder).collect()
    assert rows["check_unique_key"].failures == sum(k.duplicate_keys + k.null_keys for k in keys)
    assert all(k.duplicate_keys == 0 and k.null_keys == 0 for k in keys if "sale_transaction_id" not in k.key_columns)
