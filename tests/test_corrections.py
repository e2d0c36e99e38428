"""Edited deliveries of known lines: they replace the earlier values in the core and the mart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feed_rows import card, cash, deliveries
from tessera.plans.layout import Warehouse
from tessera.plans.refresh import QUARANTINE_DDL, StepFailed, warehouse_refresh
from tessera.plans.warehouse_jobs import corrected_sales
from tessera.schema import RETAIL_LOADS


def test_edited_lines_replace_earlier_ones(spark):
    rows = [
        # A, B, A: two corrections. The third load also repeats the line with a padded id.
        card("1", 1, revenue="20.00"), card("1", 2, revenue="21.00"), card(" 1", 3, revenue="20.00"),
        # The same values again change nothing, though written differently.
        card("2", 1, quantity="2"), card("2", 2, quantity="2.0"),
        # A corrected date moves the line to another month, with a product that no other line has.
        card("3", 1, date="2017-03-10"), card("3", 2, date="2017-05-01", product_id="99"),
        # Values that can't be cast change nothing; a first usable delivery adds the line.
        card("4", 1), card("4", 2, revenue="abc"), card("5", 1, revenue="n/a"), card("5", 3, revenue="9.00"),
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    delivered = deliveries(spark, rows, [cash("1", 2)])

    def fail(batch, step):
        if (batch, step) == (3, "core_sales"):
            raise RuntimeError("injected failure")

    with pytest.raises(StepFailed):
        warehouse_refresh(spark, root, delivered, RETAIL_LOADS[:3], fail, corrections=True)
    # What the broken-off load corrects isn't seen before it is finished.
    seen = Warehouse(spark, root).read_facts("mart_sales").filter("source_system = 'sa_card_sales' and source_row_id = '1'").collect()
    assert [(r.batch_id, r.sale_revenue) for r in seen] == [(2, Decimal("21.00"))]
    wh = warehouse_refresh(spark, root, delivered, RETAIL_LOADS[:3], corrections=True)
    found = {(r.source_system, r.source_row_id): (r.first_batch_id, r.batch_id, r.corrections, r.sale_revenue, r.event_dt.month)
             for r in corrected_sales(wh).collect()}
    assert found == {
        ("sa_card_sales", "1"): (1, 3, 2, Decimal("20.00"), 3), ("sa_card_sales", "2"): (1, 1, 0, Decimal("20.00"), 3),
        ("sa_card_sales", "3"): (1, 2, 1, Decimal("20.00"), 5), ("sa_card_sales", "4"): (1, 1, 0, Decimal("20.00"), 3),
        ("sa_card_sales", "5"): (3, 3, 0, Decimal("9.00"), 3), ("sa_cash_sales", "1"): (2, 2, 0, Decimal("10.00"), 3)}
    mart = {(r.source_system, r.source_row_id): r for r in wh.read_facts("mart_sales").collect()}
    assert {k: (r.batch_id, r.sale_revenue) for k, r in mart.items()} == {k: (v[1], v[3]) for k, v in found.items()}
    moved = mart["sa_card_sales", "3"]
    assert moved.event_month == dt.date(2017, 5, 1) and moved.product_surr_id > 0
    assert sorted((r.id, r.batch_id) for r in wh.read_lines("quarantine", QUARANTINE_DDL).collect()) == [("4", 2), ("5", 1)]
    details = [r.detail for r in wh.read_log().filter("procedure_name = 'stage_feeds' and detail is not null").orderBy("batch_id").collect()]
    assert "corrected" not in details[0] and "corrected=2,completed=0" in details[1] and "corrected=1,completed=1" in details[-1]
