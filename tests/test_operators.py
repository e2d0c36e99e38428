"""Distributed numbering, top-k per group and staging against brute-force versions."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import numeric_order
from tessera.operators import keys as key_ops
from tessera.operators import lookups as lookups_of
from tessera.operators.lookups import resolve_parent_key
from tessera.operators.staging import first_deliveries
from tessera.session import BROADCAST_LIMIT, SPARK_BROADCAST_LIMIT, prepare, without_broadcasts


@pytest.mark.parametrize("rows_per_partition", [3, 1000])
def test_numbering_follows_natural_order_across_partitions(spark, monkeypatch, rows_per_partition):
    monkeypatch.setattr(key_ops, "ROWS_PER_PARTITION", rows_per_partition)
    ids = ["10", "2", "1", "007", "33", "x", "4", "100", "9", "21", "3"]
    members = [("b" if i % 2 else "a", v) for i, v in enumerate(ids)]
    df = spark.createDataFrame(members, "system string, src string").repartition(4)
    numbered = key_ops.number_in_order(df, [F.col("system"), *numeric_order("src")], 41, "key")
    got = sorted((r.key, r.system, r.src) for r in numbered.collect())

    def natural(m):
        return (m[0], 0 if m[1].lstrip("-").isdigit() else 1, int(m[1]) if m[1].isdigit() else 0, m[1])
    want = [(42 + i, s, v) for i, (s, v) in enumerate(sorted(members, key=natural))]
    assert got == want


def test_first_delivery_wins_by_load_then_row_order(spark):
    from feed_rows import card, frame

    rows = [card("5", 2, revenue="1.00"), card("5", 1, revenue="3.00"), card("5", 1, revenue="2.00"),
            card(" 5", 1, revenue="0.50"), card("6", 3, customer_email=None), card("6", 3, customer_email="z")]
    staged = first_deliveries(frame(spark, rows, "card"), "card").collect()
    got = {r.id: (r.batch_id, r.revenue, r.customer_email) for r in staged}
    assert got == {"5": (1, "0.50", "a@example.com"), "6": (3, "20.00", None)}


def test_type1_merge_overwrites_in_place_and_counts_changes(spark):
    import datetime as dt

    from tessera.operators.members import merge_scd1

    current = spark.createDataFrame([(1, "s", "14", "deal", dt.date(2017, 7, 1), dt.date(2017, 7, 1)),
                                     (2, "s", "15", None, dt.date(2017, 7, 1), dt.date(2017, 7, 1))],
                                    "promotion_id long, source_system string, promotion_src_id string, "
                                    "promotion_name string, ta_insert_dt date, ta_update_dt date")
    incoming = spark.createDataFrame([("s", "14", "deal v2"), ("s", "15", None), ("s", "16", "new")],
                                     "source_system string, promotion_src_id string, promotion_name string")
    merged, n = merge_scd1(current, incoming, ["source_system", "promotion_src_id"], ["promotion_name"],
                           dt.date(2018, 1, 1))
    assert n == 1
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, "s", "14", "deal v2", dt.date(2017, 7, 1), dt.date(2018, 1, 1)),
                   (2, "s", "15", None, dt.date(2017, 7, 1), dt.date(2017, 7, 1))]


def test_lookups_resolve_flatten_and_match_keys(spark):
    from tessera.operators.lookups import flatten_hierarchy, resolve_parent_key, semi_join_known_keys

    parent = spark.createDataFrame([(-1, "n. a.", "n. a."), (5, "s", "7")],
                                   "category_id long, source_system string, category_src_id string")
    rows = spark.createDataFrame([("s", "7"), ("s", "8"), ("s", None)], "source_system string, category_src_id string")
    got = {r.category_src_id: r.category_id for r in resolve_parent_key(
        rows, parent, {"source_system": "source_system", "category_src_id": "category_src_id"}, "category_id",
        "category_id").collect()}
    assert got == {None: -1, "7": 5, "8": -1}
    names = spark.createDataFrame([(-1, "n. a."), (5, "kitchen")], "category_id long, category_name string")
    kids = spark.createDataFrame([(1, 5), (2, 9), (3, -1)], "product_id long, category_id long")
    flat = {r.product_id: r.category_name for r in flatten_hierarchy(
        kids, names, "category_id", "category_id", {"category_name": ("category_name", "n. a.")}).collect()}
    assert flat == {1: "kitchen", 2: "n. a.", 3: "n. a."}
    known = spark.createDataFrame([("SA_CARD_SALES", "1")], "source_system string, id string")
    incoming = spark.createDataFrame([("sa_card_sales", "1"), ("sa_card_sales", "2")], "source_system string, id string")
    kept = semi_join_known_keys(incoming, known, ["source_system", "id"], case_insensitive=("source_system",))
    assert [tuple(r) for r in kept.collect()] == [("sa_card_sales", "1")]


def test_tables_with_many_keys_are_not_broadcast(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/members"
    ids = F.col("id").cast("string")
    spark.range(600_000).select(F.lit("a").alias("system"), ids.alias("src"), F.col("id").alias("key")).write.parquet(path)
    limit = spark.conf.get(BROADCAST_LIMIT)
    try:
        for given, join in ((str(SPARK_BROADCAST_LIMIT), "SortMergeJoin"), ("20000000", "BroadcastHashJoin")):
            spark.conf.set(BROADCAST_LIMIT, given)
            prepare(spark)
            lines = spark.range(10).select(F.lit("a").alias("system"), ids.alias("src"))
            found = resolve_parent_key(lines.repartition(2), spark.read.parquet(path), {"system": "system", "src": "src"}, "key", "key")
            assert join in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(BROADCAST_LIMIT, limit)


def test_small_parents_are_broadcast_once(spark, monkeypatch):
    lines = spark.createDataFrame([("a", "1", "1"), ("a", "2", None), ("b", "1", "9")], "sys string, x string, y string")
    xs = spark.createDataFrame([("a", "1", 10), ("b", "1", 11), ("a", "2", -1)], "sys string, src string, id bigint")
    ys = spark.createDataFrame([("a", "1", 20), ("b", "1", 21)], "sys string, src string, id bigint")
    lookups = {"x_id": (xs, {"sys": "sys", "x": "src"}, "id"), "y_id": (ys, {"sys": "sys", "y": "src"}, "id")}
    expected = [("a", "1", "1", 10, 20), ("a", "2", None, -1, -1), ("b", "1", "9", 11, -1)]
    with without_broadcasts(spark):
        found = lookups_of.resolve_parent_keys(lines, lookups)
        assert sorted(map(tuple, found.collect())) == expected
        plan = found._jdf.queryExecution().executedPlan()
        plan = plan.toString().split("== Initial Plan ==")[0]
        assert "ReusedExchange" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(lookups_of, "SENT_MEMBERS", 0)
        found = lookups_of.resolve_parent_keys(lines, lookups)
        assert sorted(map(tuple, found.collect())) == expected
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def test_reasons_are_listed_in_order_by_generated_code(spark):
    from feed_rows import card, frame
    from tessera.operators.casting import row_contract_violations, with_cast_reasons

    rows = [card("1", 1), card("2", 1, revenue="x", date="2018-02-30", cost="1,5"), card("3", 1, revenue=None),
            card("4", 1, quantity="many", payment_method="longer than ten")]
    staged = first_deliveries(frame(spark, rows, "card"), "card")
    checked, refused = with_cast_reasons(staged), row_contract_violations(staged)
    assert {r.id: r.reasons for r in checked.collect()} == {
        "1": [], "2": ["cost:cast", "date:cast", "revenue:cast"], "3": [], "4": ["quantity:cast"]}
    assert {r.id: r.reasons for r in refused.collect()} == {
        "2": ["cost:cast", "date:cast", "revenue:cast"], "4": ["payment_method:length", "quantity:cast"]}
    for df in (checked, refused):
        # Functions over an array's elements are interpreted for every line.
        assert "lambdafunction" not in df._jdf.queryExecution().optimizedPlan().toString()
