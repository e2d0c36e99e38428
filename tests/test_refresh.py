"""Behaviour of the load-by-load refresh on small hand-made feeds.

The golden cases share one warehouse: every case uses its own line ids, customers,
products or promotions, so the cases do not touch each other.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feed_rows import card, cash, deliveries
from tessera.operators import casting
from tessera.operators.casting import row_contract_violations
from tessera.plans.layout import Warehouse
from tessera.plans.refresh import STAGED_DDL, StepFailed, warehouse_refresh
from tessera.schema import RETAIL_LOADS

D = dt.date


def _refresh(spark, card_rows, cash_rows, loads=RETAIL_LOADS, root=None, on_step=None):
    root = root or tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    return warehouse_refresh(spark, root, deliveries(spark, card_rows, cash_rows), loads, on_step)


def _golden_rows():
    rows = [
        # Type 2 boundary: a sale on 2017-03-10, then a new e-mail on a sale of 2017-08-01.
        card("100", 1, date="2017-03-10", customer_id="10"),
        card("101", 2, date="2017-08-01", customer_id="10", customer_email="b@example.com"),
        # Reversal A, B, C (two values in one load, the later wins), then A again.
        card("200", 1, date="2017-03-10", customer_id="30"),
        card("201", 2, date="2017-08-01", customer_id="30", customer_email="b@example.com"),
        card("202", 2, date="2017-09-01", customer_id="30", customer_email="c@example.com"),
        card("203", 3, date="2018-02-01", customer_id="30"),
        # A null e-mail in two loads stays one version holding the sentinel.
        card("300", 1, customer_id="40", customer_email=None),
        card("301", 2, date="2017-08-01", customer_id="40", customer_email=None),
        # Padded and plain product ids are one member; a null product id keeps the line with -1.
        card("400", 1, product_id="0077", customer_id="50"),
        card("401", 1, product_id="77", customer_id="50"),
        card("402", 1, product_id=None, customer_id="50"),
        # A promotion renamed in load 2.
        card("500", 1, promotion_id="15", promotion_name="spring deal", customer_id="60"),
        card("501", 2, date="2017-08-01", promotion_id="15", promotion_name="spring deal v2", customer_id="60"),
        # Repeats, an edit in a later load, and lines without an id.
        card("600", 1, customer_id="70"), card("600", 1, customer_id="70"),
        card(" 600", 2, revenue="21.00", customer_id="70"), card(None, 1, customer_id="70"),
        card("  ", 1, customer_id="70"),
        # A basket split across loads; the later line is late for its month.
        card("700", 1, date="2017-06-30", customer_id="80"),
        card("701", 2, date="2017-06-29", customer_id="80"),
        # Ratios with zero divisors and a decimal quantity.
        card("800", 1, quantity="2.5", cost="0", revenue="0.00", customer_id="90"),
        # Bad rows: text that cannot be cast and an overlong first name.
        card("900", 1, revenue="abc", customer_id="91"),
        card("901", 1, customer_firstname="X" * 26, customer_id="92"),
        card("902", 1, date="2017-02-30", customer_id="93"),
    ]
    return rows, [cash("950", 1, customer_id="20")]


@pytest.fixture(scope="module")
def golden(spark):
    card_rows, cash_rows = _golden_rows()
    return _refresh(spark, card_rows, cash_rows, RETAIL_LOADS[:3])


def _versions(wh, src, load=3):
    rows = (wh.read_snapshot("core_customers", load).filter(F.col("customer_src_id") == src)
            .orderBy("start_dt").collect())
    return [(r.start_dt, r.end_dt, r.is_active, r.email) for r in rows]


def test_type2_boundary_is_last_processed_sale_plus_one(golden):
    assert _versions(golden, "10") == [(D(2017, 1, 1), D(2017, 3, 11), False, "a@example.com"),
                                       (D(2017, 3, 11), D(9999, 12, 31), True, "b@example.com")]
    ids = {r.customer_id for r in golden.read_snapshot("core_customers", 3).filter("customer_src_id = '10'").collect()}
    assert len(ids) == 1
    mart = golden.read_snapshot("mart_customers", 3).filter(F.col("customer_src_id") == str(ids.pop()))
    assert mart.select("customer_surr_id").distinct().count() == 2


def test_reversal_gives_three_versions_and_two_values_in_a_load_keep_the_latest(golden):
    v = _versions(golden, "30")
    assert [x[3] for x in v] == ["a@example.com", "c@example.com", "a@example.com"]
    assert [x[2] for x in v] == [False, False, True]
    assert v[1][0] == D(2017, 3, 11) and v[2][0] == D(2017, 9, 2)


def test_null_attribute_is_filled_and_stays_one_version(golden):
    assert _versions(golden, "40") == [(D(2017, 1, 1), D(9999, 12, 31), True, "n. a.")]


def test_padded_ids_are_one_member_and_unknown_references_get_minus_one(golden):
    assert golden.read_snapshot("core_products", 3).filter("product_src_id = '77'").count() == 1
    assert golden.read_snapshot("core_products", 3).filter("product_src_id = '0077'").count() == 0
    facts = golden.read_facts("core_sales").filter(F.col("source_row_id").isin("400", "401", "402"))
    assert facts.count() == 3
    assert facts.filter("product_id = -1").count() == 1


def test_cities_merge_by_name_across_feeds(golden):
    xw = golden.read_snapshot("city_crosswalk", 3)
    assert {(r.source_system, r.city_src_id) for r in xw.collect()} == {("sa_card_sales", "105"),
                                                                        ("sa_cash_sales", "5")}
    cities = golden.read_snapshot("core_cities", 3).filter("city_id != -1").collect()
    assert [c.city_name for c in cities] == ["Leeds"]
    addr = golden.read_snapshot("core_addresses", 3).filter("address_id != -1")
    assert {r.city_id for r in addr.filter("city_name = 'Leeds'").collect()} == {cities[0].city_id}


def test_promotion_rename_is_type1(golden):
    p = golden.read_snapshot("core_promotions", 3).filter("promotion_src_id = '15'").collect()
    assert len(p) == 1 and p[0].promotion_name == "spring deal v2"
    assert (p[0].ta_insert_dt, p[0].ta_update_dt) == (D(2017, 7, 1), D(2018, 1, 1))
    m = golden.read_snapshot("mart_promotions", 3).filter(F.col("promotion_src_id") == str(p[0].promotion_id))
    m = m.collect()
    assert m[0].promotion_name == "spring deal v2" and m[0].ta_update_dt == D(2018, 1, 1)


def test_edits_and_redeliveries_are_ignored_and_null_ids_refused(golden):
    staged = golden.read_lines("staging", STAGED_DDL).filter(F.col("customer_id") == "70").collect()
    assert [(r.id, r.batch_id, r.revenue) for r in staged] == [("600", 1, "20.00")]
    log = golden.read_log().filter("procedure_name = 'stage_feeds' and batch_id = 1").first()
    assert "refused=2" in log.detail


def test_late_line_and_split_basket_reach_the_mart_whole(golden):
    mart = golden.read_facts("mart_sales").filter(F.col("source_row_id").isin("700", "701"))
    assert {(r.source_row_id, r.batch_id, r.event_month) for r in mart.collect()} == {
        ("700", 1, D(2017, 6, 1)), ("701", 2, D(2017, 6, 1))}


def test_ratios_rounding_and_zero_divisors(golden):
    got = {r.source_row_id: r for r in golden.read_facts("mart_sales").collect()}
    assert (got["100"].sale_profit_margin, got["100"].sale_return_of_investment, got["100"].sale_gross_margin) == \
        (0.25, 300.0, 0.6)
    assert got["800"].sale_quantity == 3
    assert (got["800"].sale_profit_margin, got["800"].sale_return_of_investment, got["800"].sale_gross_margin) == \
        (None, None, None)


def test_bad_rows_are_quarantined_with_reasons(golden):
    ids = {r.source_row_id for r in golden.read_facts("core_sales").collect()}
    assert "900" not in ids and "902" not in ids and "901" in ids
    bad = {r.id: r.reasons for r in row_contract_violations(golden.read_lines("staging", STAGED_DDL)).collect()}
    assert bad == {"900": ["revenue:cast"], "901": ["customer_firstname:length"], "902": ["date:cast"]}


def _state(wh, load):
    tables = {}
    for t in ("core_customers", "core_products", "core_promotions", "core_addresses", "mart_customers"):
        tables[t] = sorted(tuple(r) for r in wh.read_snapshot(t, load).collect())
    for t in ("core_sales", "mart_sales"):
        tables[t] = sorted(tuple(r) for r in wh.read_facts(t).collect())
    return tables


def _history_rows():
    return [card("1", 1), card("2", 2, date="2017-08-01", customer_email="b@example.com"),
            card("3", 2, date="2017-08-02", customer_id="11"), card("4", 3, date="2018-02-01", product_id="8")]


@pytest.fixture(scope="module")
def clean_history(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    return root, _state(_refresh(spark, _history_rows(), [cash("9", 2)], RETAIL_LOADS[:3], root=root), 3)


def test_replay_changes_nothing(spark, clean_history):
    root, before = clean_history
    wh = _refresh(spark, _history_rows(), [cash("9", 2)], RETAIL_LOADS[:3], root=root)
    assert _state(wh, 3) == before
    replayed = wh.read_log().groupBy("run_id").agg(F.sum("affected_rows").alias("n")).orderBy("n").first()
    assert replayed.n == 0


def test_loads_one_at_a_time_equal_loads_together(spark, clean_history):
    _, together = clean_history
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    for load in RETAIL_LOADS[:3]:
        wh = _refresh(spark, _history_rows(), [cash("9", 2)], [load], root=root)
    assert _state(wh, 3) == together


@pytest.mark.parametrize("failing_step", ["core_customers", "mart_sales", "mark_processed"])
def test_rerun_after_a_failed_step_equals_a_clean_run(spark, clean_history, failing_step):
    _, clean = clean_history
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"

    def fail(batch, step):
        if batch == 2 and step == failing_step:
            raise RuntimeError("injected failure")

    with pytest.raises(StepFailed):
        _refresh(spark, _history_rows(), [cash("9", 2)], RETAIL_LOADS[:3], root=root, on_step=fail)
    wh = Warehouse(spark, root)
    assert 2 not in wh.processed_loads()
    failed = wh.read_log().filter(F.col("message").startswith("failed")).collect()
    assert [(r.batch_id, r.procedure_name) for r in failed] == [(2, failing_step)]
    wh = _refresh(spark, _history_rows(), [cash("9", 2)], RETAIL_LOADS[:3], root=root)
    assert _state(wh, 3) == clean


def test_a_retried_load_leaves_nothing_of_its_first_attempt(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    rows = [card("1", 1), card("2", 2, date="2017-08-01"), card("3", 2, date="2017-09-01")]

    def fail(batch, step):
        if batch == 2 and step == "mart_sales":
            raise RuntimeError("injected failure")

    with pytest.raises(StepFailed):
        _refresh(spark, rows, [cash("9", 2, day="2017-08-01")], RETAIL_LOADS[:2], root=root, on_step=fail)
    # Readers see only the finished load until the retry, which comes without one line and without the cash feed's.
    assert [r.source_row_id for r in Warehouse(spark, root).read_facts("core_sales").collect()] == ["1"]
    wh = _refresh(spark, rows[:2], [], RETAIL_LOADS[:2], root=root)
    for table in ("core_sales", "mart_sales"):
        assert sorted(r.source_row_id for r in wh.read_facts(table).collect()) == ["1", "2"]
    # The withdrawn cash line is unknown again, so a later load may deliver it.
    wh = _refresh(spark, rows[:2], [cash("9", 3, day="2018-02-01")], RETAIL_LOADS[:3], root=root)
    assert sorted(r.source_row_id for r in wh.read_facts("mart_sales").collect()) == ["1", "2", "9"]


def test_a_load_older_than_a_processed_one_is_refused(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    rows = [card("1", 1), card("2", 2, product_id="50"), card("3", 3, product_id="60")]
    _refresh(spark, rows, [], [RETAIL_LOADS[0], RETAIL_LOADS[2]], root=root)
    with pytest.raises(ValueError, match="older"):
        _refresh(spark, rows, [], [RETAIL_LOADS[1]], root=root)


def test_quantities_round_once_and_half_away_from_zero(spark):
    values = {"2.4999999": 2, "2.5": 3, "-2.5": -3, "-0.4": 0, " 7 ": 7, "0.49999999999999999999999": 0, "99999999999": None, "1e3": None}
    frame = spark.createDataFrame([(v,) for v in values], "quantity string")
    assert {r[0]: r[1] for r in frame.select("quantity", casting._quantity("quantity")).collect()} == values


def test_a_replacement_shows_as_a_whole_and_is_finished_by_a_plain_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    rows = [card("1", 1), card("2", 2, date="2017-08-01", product_id="50"), card("3", 2, date="2017-08-02", product_id="60", customer_id="11"),
            card("4", 3, date="2018-02-01", product_id="60")]
    old = _refresh(spark, rows, [], RETAIL_LOADS[:3], root=root)
    before = _state(old, 3)
    keys = {r.product_src_id: r.product_id for r in old.read_snapshot("core_products", 3).collect()}
    surrogates = {r.product_src_id: r.product_surr_id for r in old.read_snapshot("mart_products", 3).collect()}
    corrected = [rows[0], rows[2], rows[3], card("5", 2, date="2017-08-03", product_id="70")]

    def fail(batch, step):
        if (batch, step) == (3, "mart_sales"):
            raise RuntimeError("injected failure")

    with pytest.raises(StepFailed):
        warehouse_refresh(spark, root, deliveries(spark, corrected, []), RETAIL_LOADS[:3], fail, again_from=2)
    assert _state(Warehouse(spark, root), 3) == before
    _refresh(spark, corrected, [], RETAIL_LOADS[:3], root=root)
    wh = Warehouse(spark, root)
    for table in ("core_sales", "mart_sales"):
        assert sorted(r.source_row_id for r in wh.read_facts(table).collect()) == ["1", "3", "4", "5"]
    assert {r.id for r in wh.read_lines("staging", STAGED_DDL).collect()} == {"1", "3", "4", "5"}
    # Members seen before keep their keys; the withdrawn product's key isn't given away.
    now = {r.product_src_id: r.product_id for r in wh.read_snapshot("core_products", 3).collect()}
    assert now == {k: v for k, v in keys.items() if k != "50"} | {"70": max(keys.values()) + 1}
    marts = {r.product_src_id: r.product_surr_id for r in wh.read_snapshot("mart_products", 3).collect()}
    assert all(surrogates.get(k, v) == v for k, v in marts.items())
    named = wh.read_log().filter(F.col("detail").startswith("replaces")).select("batch_id").distinct().collect()
    assert sorted(r.batch_id for r in named) == [2, 3]
