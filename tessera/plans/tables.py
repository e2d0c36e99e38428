"""Schemas of the warehouse tables, as DDL column lists."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

CORE_TABLES = {
    "core_payment_methods": "payment_method_id bigint, payment_method_src_id string, payment_method string, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_promotions": "promotion_id bigint, promotion_src_id string, promotion_name string, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_categories": "category_id bigint, category_src_id string, category_name string, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_products": "product_id bigint, product_src_id string, product_name string, category_src_id string, "
    "category_id bigint, source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_cities": "city_id bigint, city_src_id string, city_name string, source_system string, "
    "source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_addresses": "address_id bigint, address_src_id string, address_role string, street_address string, "
    "city_name string, city_id bigint, source_system string, source_entity string, ta_insert_dt date, "
    "ta_update_dt date",
    "core_employees": "employee_id bigint, employee_src_id string, first_name string, last_name string, "
    "birth_date date, gender string, email string, address_src_id string, address_id bigint, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_stores": "store_id bigint, store_src_id string, store_name string, address_src_id string, "
    "address_id bigint, source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "core_customers": "customer_id bigint, customer_src_id string, start_dt date, end_dt date, "
    "is_active boolean, first_name string, last_name string, birth_date date, gender string, email string, "
    "address_src_id string, address_id bigint, source_system string, source_entity string, ta_insert_dt date",
}

CITY_CROSSWALK = ("map_id bigint, city_src_id string, city_name string, source_system string, "
                  "source_entity string, ta_insert_dt date")

CORE_SALES = (
    "source_system string, source_row_id string, batch_id int, event_dt date, event_month date, "
    "sale_transaction_id string, sale_quantity int, sale_revenue decimal(18,2), sale_regular_price decimal(18,2), "
    "sale_cost decimal(18,2), sale_amount decimal(18,2), product_id bigint, customer_id bigint, store_id bigint, "
    "employee_id bigint, promotion_id bigint, payment_method_id bigint, ta_insert_dt date"
)

MART_TABLES = {
    "mart_payment_methods": "payment_method_surr_id bigint, payment_method_src_id string, payment_method string, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "mart_promotions": "promotion_surr_id bigint, promotion_src_id string, promotion_name string, "
    "source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "mart_products": "product_surr_id bigint, product_src_id string, product_name string, category_id bigint, "
    "category_name string, source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "mart_stores": "store_surr_id bigint, store_src_id string, store_name string, address_id bigint, "
    "city_id bigint, address struct<street_address:string,city_name:string>, source_system string, "
    "source_entity string, ta_insert_dt date, ta_update_dt date",
    "mart_employees": "employee_surr_id bigint, employee_src_id string, first_name string, last_name string, "
    "birth_date date, gender string, email string, address_id bigint, street_address string, city_id bigint, "
    "city_name string, source_system string, source_entity string, ta_insert_dt date, ta_update_dt date",
    "mart_customers": "customer_surr_id bigint, customer_src_id string, start_dt date, end_dt date, "
    "is_active boolean, first_name string, last_name string, birth_date date, gender string, email string, "
    "address_id bigint, street_address string, city_id bigint, city_name string, source_system string, "
    "source_entity string",
}

MART_SALES = (
    "source_system string, source_row_id string, batch_id int, event_month date, product_surr_id bigint, "
    "customer_surr_id bigint, store_surr_id bigint, employee_surr_id bigint, promotion_surr_id bigint, "
    "payment_method_surr_id bigint, sale_transaction_id string, event_dt int, sale_quantity int, "
    "sale_revenue decimal(18,2), sale_regular_price decimal(18,2), sale_cost decimal(18,2), "
    "sale_amount decimal(18,2), sale_profit_margin double, sale_return_of_investment double, "
    "sale_gross_margin double, ta_insert_dt date, ta_update_dt date"
)

CALENDAR = (
    "date_id int, date_date date, date_full_date_description string, date_day_of_week string, "
    "date_day_number_in_calendar_month int, date_day_number_in_calendar_year int, "
    "date_day_number_in_fiscal_month int, date_day_number_in_fiscal_year int, date_last_day_in_month date, "
    "date_week_ending_date date, date_week_number int, date_month_name string, date_month_number int, "
    "date_year_month string, date_quarter string, date_year_quarter string, date_year int, "
    "date_half_year string, date_is_holiday boolean, date_is_weekend boolean"
)

# Each customer's last processed sale date, the state behind type 2 boundaries.
CUSTOMER_ACTIVITY = "source_system string, customer_src_id string, last_dt date"

LOAD_LOG = ("batch_id int, procedure_name string, affected_rows bigint, message string, "
            "event_date timestamp, elapsed_ms bigint, rejected_rows bigint, detail string, run_id string")

TEST_RESULTS = ("test_name string, test_description string, test_passed boolean, failures bigint, "
                "test_time timestamp")

# Surrogate key column of each dimension.
DIMENSION_KEYS = {
    "core_payment_methods": "payment_method_id", "core_promotions": "promotion_id",
    "core_categories": "category_id", "core_products": "product_id", "core_cities": "city_id",
    "core_addresses": "address_id", "core_employees": "employee_id", "core_stores": "store_id",
    "core_customers": "customer_id",
    "mart_payment_methods": "payment_method_surr_id", "mart_promotions": "promotion_surr_id",
    "mart_products": "product_surr_id", "mart_stores": "store_surr_id", "mart_employees": "employee_surr_id",
    "mart_customers": "customer_surr_id",
}

def _staged_ddl() -> str:
    from tessera.operators.staging import STAGED_COLUMNS
    return ", ".join(f"{c} {'int' if c == 'batch_id' else 'string'}" for c in STAGED_COLUMNS)


# Staged lines: the aligned text columns, one row per feed and accepted id.
STAGED_DDL = _staged_ddl()

_cache: dict[str, T.StructType] = {}


def schema_of(ddl: str) -> T.StructType:
    """StructType of a DDL column list."""
    if ddl not in _cache:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        _cache[ddl] = spark.createDataFrame([], ddl).schema
    return _cache[ddl]


def table_ddl(name: str) -> str:
    """DDL of a named warehouse table."""
    if name in CORE_TABLES:
        return CORE_TABLES[name]
    if name in MART_TABLES:
        return MART_TABLES[name]
    return {"city_crosswalk": CITY_CROSSWALK, "core_sales": CORE_SALES, "mart_sales": MART_SALES,
            "calendar": CALENDAR, "customer_activity": CUSTOMER_ACTIVITY}[name]
