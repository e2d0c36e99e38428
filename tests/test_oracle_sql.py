"""Feed and preparation jobs against their expected-result SQL on DuckDB."""

from __future__ import annotations

import decimal
import math

import pytest

from tessera.plans import feed_jobs, feed_sql, prepare_jobs, prepare_sql, warehouse_jobs

JOBS = {
    "conform_feed": (feed_jobs.conform_feed, feed_sql.ALIGNED_ROWS_SQL),
    "stage_feeds": (feed_jobs.stage_feeds, feed_sql.STAGED_LINES_SQL),
    "cast_staged_columns": (feed_jobs.cast_staged_columns, feed_sql.TYPED_LINES_SQL),
    "duplicate_deliveries": (feed_jobs.duplicate_deliveries, feed_sql.DUPLICATE_DELIVERIES_SQL),
    "pending_rows": (feed_jobs.pending_rows, feed_sql.PENDING_ROWS_SQL),
    "split_feeds": (feed_jobs.split_feeds, feed_sql.SPLIT_FEEDS_SQL),
    "count_distinct_grain": (feed_jobs.count_distinct_grain, feed_sql.COUNT_DISTINCT_GRAIN_SQL),
    "sale_ratios": (feed_jobs.sale_ratios, feed_sql.SALE_RATIOS_SQL),
    "fill_defaults": (feed_jobs.fill_defaults, feed_sql.FILL_DEFAULTS_SQL),
    "compose_transaction_id": (feed_jobs.compose_transaction_id, feed_sql.COMPOSE_TRANSACTION_ID_SQL),
    "first_row_per_key": (feed_jobs.first_row_per_key, feed_sql.FIRST_ROW_PER_KEY_SQL),
    "stack_role_columns": (feed_jobs.stack_role_columns, feed_sql.STACK_ROLE_COLUMNS_SQL),
    "split_baskets": (feed_jobs.split_baskets, feed_sql.SPLIT_BASKETS_SQL),
    "check_row_contract": (warehouse_jobs.check_row_contract, feed_sql.CHECK_ROW_CONTRACT_SQL),
    "assign_surrogate_keys": (feed_jobs.assign_surrogate_keys, feed_sql.ASSIGN_SURROGATE_KEYS_SQL),
    "last_activity_date": (warehouse_jobs.last_activity_date, feed_sql.LAST_ACTIVITY_DATE_SQL),
    "csv_feed_export": (feed_jobs.csv_feed_export, feed_sql.CSV_FEED_EXPORT_SQL),
    "clean_raw_sales": (prepare_jobs.clean_raw_sales, prepare_sql.CLEANED_RAW_SALES_SQL),
    "strip_id_prefix": (prepare_jobs.strip_id_prefix, prepare_sql.STRIPPED_IDS_SQL),
    "equal_width_bins": (prepare_jobs.equal_width_bins, prepare_sql.EQUAL_WIDTH_BINS_SQL),
    "build_vocabulary": (prepare_jobs.build_vocabulary, prepare_sql.VOCABULARY_SQL),
    "assign_labels": (prepare_jobs.assign_labels, prepare_sql.ASSIGN_LABELS_SQL),
    "split_profile_fields": (prepare_jobs.split_profile_fields, prepare_sql.SPLIT_PROFILE_FIELDS_SQL),
    "dense_rank_encode": (prepare_jobs.dense_rank_encode, prepare_sql.DENSE_RANK_ENCODE_SQL),
    "warehouse_from_raw_sales": (prepare_jobs.warehouse_from_raw_sales, prepare_sql.MONTHLY_RAW_SALES_SQL),
    "build_calendar": (warehouse_jobs.build_calendar, prepare_sql.CALENDAR_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_root, duck_views, folder, name):
    job, sql = JOBS[name]
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    con = duck_views(path)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert _sorted(df.collect()) == _sorted(cur.fetchall())
