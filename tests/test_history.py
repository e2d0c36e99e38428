"""Change detection and as-of binding on hand-made customer versions."""

from __future__ import annotations

import datetime as dt

from tessera.operators.history import detect_changes, version_as_of

D = dt.date


def test_detect_changes_compares_nulls_safely_and_lists_columns_alphabetically(spark):
    current = spark.createDataFrame([("s", "1", "a@x", "F", "10"), ("s", "2", None, "M", "20"),
                                     ("s", "3", "c@x", "F", "30")],
                                    "source_system string, customer_src_id string, email string, gender string, "
                                    "address_src_id string")
    incoming = spark.createDataFrame([("s", "1", "b@x", "F", "11"), ("s", "2", None, "M", "20"),
                                      ("s", "3", "c@x ", "F", "30"), ("s", "4", "new@x", "F", "40")],
                                     current.schema)
    got = {r.customer_src_id: r.changed_columns for r in
           detect_changes(current, incoming, ["source_system", "customer_src_id"],
                          ["gender", "email", "address_src_id"]).collect()}
    assert got == {"1": ["address_src_id", "email"], "3": ["email"]}


def test_version_as_of_binds_by_half_open_interval(spark):
    versions = spark.createDataFrame(
        [(7, "k", D(2017, 1, 1), D(2017, 3, 11)), (7, "k", D(2017, 3, 11), D(9999, 12, 31)),
         (-1, "n. a.", D(1900, 1, 1), D(9999, 12, 31))],
        "customer_id long, customer_src_id string, start_dt date, end_dt date")
    lines = spark.createDataFrame([("1", "k", D(2017, 3, 10)), ("2", "k", D(2017, 3, 11)),
                                   ("3", "k", D(2016, 12, 31)), ("4", None, D(2017, 5, 1))],
                                  "id string, customer_src_id string, event_dt date")
    got = {r.id: (r.bound_customer_id, r.version_start_dt) for r in
           version_as_of(lines, versions, ["customer_src_id"], "event_dt", "customer_id").collect()}
    assert got == {"1": (7, D(2017, 1, 1)), "2": (7, D(2017, 3, 11)), "3": (-1, None), "4": (-1, None)}
