"""Column expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import (canonical_id, date_key, equal_width_bin, is_plain_number, safe_divide,
                               sale_ratio_columns, strict_date)


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_ids(spark):
    got = _one(spark, ["007", "7", " 12 ", "0", "000", "-007", "-0", "", "  ", None, "A7", "7.0"], canonical_id)
    assert got == ["7", "7", "12", "0", "0", "-7", "0", None, None, None, "A7", "7.0"]


def test_ids_that_start_with_a_zero_but_are_no_numbers_stay(spark):
    got = _one(spark, ["0A7", "00.5", "-0A", "-00", "--07", "0-7", "+07"], canonical_id)
    assert got == ["0A7", "00.5", "-0A", "0", "--07", "0-7", "+07"]


def test_plain_numbers(spark):
    got = _one(spark, ["12.50", " 3", "-4", "abc", "n/a", "12,50", "", ".5", "5.", "1e3", None], is_plain_number)
    assert got == [True, True, True, False, False, False, False, False, False, False, False]


def test_strict_dates(spark):
    got = _one(spark, ["2018-03-05", " 2018-03-05 ", "2018-02-30", "2018-3-5", "20180305", None], strict_date)
    assert got == [dt.date(2018, 3, 5), dt.date(2018, 3, 5), None, None, None, None]


def test_date_key(spark):
    assert _one(spark, [dt.date(2018, 3, 5)], date_key, "v date") == [20180305]


def test_equal_width_bins_are_closed_on_the_right(spark):
    values = [0, 1, 5, 6, 10, 11, 15, 20]
    got = _one(spark, values, lambda c: equal_width_bin(c, F.lit(0), F.lit(20), 4), "v long")
    assert got == [1, 1, 1, 2, 2, 3, 3, 4]
    assert _one(spark, [5, 5], lambda c: equal_width_bin(c, F.lit(5), F.lit(5), 4), "v long") == [1, 1]


def test_ratios_and_zero_divisors(spark):
    df = spark.createDataFrame([(Decimal("20"), Decimal("4"), Decimal("12")), (Decimal("0"), Decimal("4"), Decimal("1")),
                                (Decimal("5"), Decimal("0"), Decimal("1")), (None, Decimal("4"), Decimal("1"))],
                               "revenue decimal(18,2), cost decimal(18,2), profit decimal(18,2)")
    r = sale_ratio_columns("revenue", "cost", "profit")
    got = [tuple(x) for x in df.select(r["margin"], r["roi"], r["gross_margin"]).collect()]
    assert got == [(0.25, 300.0, 0.6), (None, 25.0, None), (None, None, 0.2), (None, 25.0, None)]
    assert _one(spark, [0.0], lambda c: safe_divide(F.lit(1.0), c), "v double") == [None]
