"""Physical plans: pushed-down load filters, no Python in the hot path, no reshuffle of staged history."""

from __future__ import annotations

import tempfile

from tessera.plans import feed_jobs, warehouse_jobs
from tessera.plans.refresh import parquet_deliveries, warehouse_refresh
from tessera.operators.staging import stage_new_rows
from tessera.schema import RETAIL_LOADS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_reaches_the_feed_scan(spark, data_root):
    rows = parquet_deliveries(spark, f"{data_root}/sf0.001")(2)["card"]
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,2)]" in _plan(rows)


def test_jobs_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (feed_jobs.cast_staged_columns, warehouse_jobs.check_row_contract, warehouse_jobs.monthly_sales_by_category,
                warehouse_jobs.top_products_per_category, warehouse_jobs.sales_as_of_customer_version):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_staging_reads_history_bucketed(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = f"{data_root}/sf0.001"
        wh = warehouse_refresh(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh",
                               parquet_deliveries(spark, folder), RETAIL_LOADS[:1])
        new = stage_new_rows(parquet_deliveries(spark, folder)(2)["card"], "card", wh.staged_ids(2))
        plan = _plan(new)
        assert "Bucketed: true" in plan
        # One shuffle: the new load's deduplication, whose partitioning the anti join reuses.
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
