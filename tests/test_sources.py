"""Sources and sinks: partitioned fact rewrites, typed and text CSV failures, exact CSV round trips."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from tessera.sources.partitioned import monthly_partitioned_write, partition_scan


def test_rewriting_a_load_replaces_only_its_partitions(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    ddl = "source_row_id string, event_dt date, sale_revenue decimal(18,2), batch_id int"
    first = spark.createDataFrame([("1", dt.date(2017, 3, 1), Decimal("1.00"), 1),
                                   ("2", dt.date(2017, 3, 2), Decimal("2.00"), 2),
                                   ("3", dt.date(2017, 4, 2), Decimal("3.00"), 2)], ddl)
    monthly_partitioned_write(first, path)
    redo = spark.createDataFrame([("2", dt.date(2017, 3, 2), Decimal("5.00"), 2)], ddl)
    monthly_partitioned_write(redo, path)
    got = sorted((r.source_row_id, r.batch_id, r.sale_revenue) for r in spark.read.parquet(path).collect())
    # Load 1 keeps its March row; load 2 is replaced as a whole, with the April row it no longer has.
    assert got == [("1", 1, Decimal("1.00")), ("2", 2, Decimal("5.00"))]
    march = partition_scan(spark, path, dt.date(2017, 3, 1))
    assert "PartitionFilters" in march._jdf.queryExecution().executedPlan().toString()
    assert march.count() == 2
