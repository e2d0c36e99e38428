"""Jobs over the refreshed retail warehouse.

Every job takes (spark, data_dir): it opens the warehouse refreshed over every load of the
delivered feeds in ``data_dir`` (built once per session under the checkpoint folder) and
returns a table, a history query, a report or a check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import numeric_order
from tessera.operators.casting import row_contract_violations
from tessera.operators.history import detect_changes as changed_members
from tessera.operators.history import open_versions, version_as_of
from tessera.operators.keys import number_in_order
from tessera.operators import quality
from tessera.operators.staging import with_processed_flag
from tessera.plans import reports, user_checks
from tessera.plans.core import CUSTOMER_TRACKED, customer_values, resolve_city
from tessera.plans.layout import CORRECTIONS, Warehouse
from tessera.plans.refresh import QUARANTINE_DDL, STAGED_DDL, parquet_deliveries, stage_feeds, warehouse_refresh
from tessera.plans.tables import CORE_SALES, DIMENSION_KEYS, TEST_RESULTS, schema_of, table_ddl
from tessera.plans.warehouse import open_warehouse
from tessera.schema import OPEN_END, RETAIL_LOADS, UNKNOWN_KEY, UNKNOWN_TEXT
from tessera.session import prepare, publish_once, scratch_folder
from tessera.sources.partitioned import monthly_partitioned_write as write_by_month
from tessera.sources.partitioned import partitions_written


def _table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return open_warehouse(spark, data_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} table after every load."
    return job


core_payment_methods = _table("core_payment_methods")
core_promotions = _table("core_promotions")
core_categories = _table("core_categories")
core_products = _table("core_products")
core_cities = _table("core_cities")
core_addresses = _table("core_addresses")
core_employees = _table("core_employees")
core_stores = _table("core_stores")
core_customers = _table("core_customers")
core_sales = _table("core_sales")
build_city_crosswalk = _table("city_crosswalk")
mart_payment_methods = _table("mart_payment_methods")
mart_promotions = _table("mart_promotions")
mart_products = _table("mart_products")
mart_stores = _table("mart_stores")
mart_employees = _table("mart_employees")
mart_customers = _table("mart_customers")
mart_sales = _table("mart_sales")


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the warehouse over every load and returns the mart fact."""
    return open_warehouse(spark, data_dir).table("mart_sales")


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per load and step: the first successful application of that step."""
    log = open_warehouse(spark, data_dir).log().filter(F.col("message") == "success")
    first = F.min_by(F.struct("affected_rows", "message", "event_date", "elapsed_ms"), F.col("event_date"))
    return (log.groupBy("batch_id", "procedure_name").agg(first.alias("_r"))
            .select("batch_id", "procedure_name", "_r.affected_rows", "_r.message", "_r.event_date", "_r.elapsed_ms"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's open version."""
    cust = open_warehouse(spark, data_dir).table("core_customers")
    return open_versions(cust, "customer_id").select(
        "source_system", "customer_src_id", "customer_id", "start_dt", *CUSTOMER_TRACKED)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose load-4 values differ from their open version after load 3."""
    w = open_warehouse(spark, data_dir)
    current = open_versions(w.table("core_customers", 3), "customer_id")
    incoming = customer_values(w.typed([4]))
    return changed_members(current, incoming, ["source_system", "customer_src_id"], CUSTOMER_TRACKED)


def last_activity_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale date per customer and feed over the typed lines of loads 1 to 3."""
    lines = open_warehouse(spark, data_dir).typed([1, 2, 3]).filter(F.col("customer_id").isNotNull())
    return lines.groupBy("source_system", F.col("customer_id").alias("customer_src_id")).agg(
        F.max("event_dt").alias("last_sale_dt"))


def lookup_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core sale line bound to its customer's version valid on the sale date."""
    w = open_warehouse(spark, data_dir)
    lines = w.table("core_sales").select("source_system", "source_row_id", "event_dt",
                                         F.col("customer_id").alias("_durable"))
    return bind_customer_version(lines, w.table("core_customers"))


def bind_customer_version(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Binds lines carrying the durable customer id (``_durable``) to the version valid on event_dt."""
    versions = customers.filter(F.col("customer_id") != UNKNOWN_KEY).withColumnRenamed("customer_id", "_durable")
    bound = version_as_of(lines, versions.withColumn("customer_id", F.col("_durable")), ["_durable"], "event_dt",
                          "customer_id")
    return bound.select("source_system", "source_row_id", "event_dt",
                        F.when(F.col("version_start_dt").isNotNull(), F.col("_durable"))
                        .otherwise(F.lit(UNKNOWN_KEY).cast("long")).alias("customer_id"),
                        "version_start_dt")


def sales_as_of_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per customer version, by the version valid on each sale date."""
    w = open_warehouse(spark, data_dir)
    return reports.sales_as_of_customer_version(w.table("core_sales"), w.table("core_customers"))


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, e-mail changes and address changes per customer (a change back counts again)."""
    cust = open_warehouse(spark, data_dir).table("core_customers").filter(F.col("customer_id") != UNKNOWN_KEY)
    w = Window.partitionBy("source_system", "customer_src_id").orderBy("start_dt")
    steps = (cust.withColumn("_prev_email", F.lag("email").over(w))
             .withColumn("_prev_addr", F.lag("address_src_id").over(w))
             .withColumn("_first", F.row_number().over(w) == 1))

    def changed(c: str, p: str):
        return F.when(~F.col("_first") & ~F.col(c).eqNullSafe(F.col(p)), 1).otherwise(0)

    return steps.groupBy("source_system", "customer_src_id").agg(
        F.count("*").cast("long").alias("versions"),
        F.sum(changed("email", "_prev_email")).cast("long").alias("email_changes"),
        F.sum(changed("address_src_id", "_prev_addr")).cast("long").alias("address_changes"),
        F.min("start_dt").alias("first_start"), F.max("start_dt").alias("last_start"))


def customer_addresses_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions of a customer whose address changed, with old and new street and city."""
    w = open_warehouse(spark, data_dir)
    cust = w.table("core_customers").filter(F.col("customer_id") != UNKNOWN_KEY)
    win = Window.partitionBy("source_system", "customer_src_id").orderBy("start_dt")
    pairs = (cust.withColumn("_prev_src", F.lag("address_src_id").over(win))
             .withColumn("_prev_id", F.lag("address_id").over(win))
             .withColumn("_n", F.row_number().over(win))
             .filter((F.col("_n") > 1) & ~F.col("address_src_id").eqNullSafe(F.col("_prev_src"))))
    addr = w.table("core_addresses").filter(F.col("address_id") != UNKNOWN_KEY)
    old = addr.select(F.col("address_id").alias("_prev_id"), F.col("street_address").alias("old_street"),
                      F.col("city_name").alias("old_city"))
    new = addr.select(F.col("address_id").alias("address_id"), F.col("street_address").alias("new_street"),
                      F.col("city_name").alias("new_city"))
    return (pairs.join(old, "_prev_id", "left").join(new, "address_id", "left")
            .select("source_system", "customer_src_id", F.col("start_dt").alias("moved_on"),
                    *[F.coalesce(c, F.lit(UNKNOWN_TEXT)).alias(c) for c in
                      ("old_street", "old_city", "new_street", "new_city")]))


def lookup_by_source_id(spark: SparkSession, data_dir: str, promotion_src_id: str = "14") -> DataFrame:
    """Point lookup of a promotion by canonical source id, one row per source system."""
    promos = open_warehouse(spark, data_dir).table("core_promotions")
    return promos.filter(F.col("promotion_src_id") == promotion_src_id).select(
        "source_system", "promotion_src_id", "promotion_name", "ta_insert_dt", "ta_update_dt")


def offset_rows(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Customer versions after the first ``n`` in (feed, id as a number, start) order.

    Rows are numbered with distributed range numbering instead of a single-partition OFFSET.
    """
    cust = open_warehouse(spark, data_dir).table("core_customers").filter(F.col("customer_id") != UNKNOWN_KEY)
    rows = cust.select("source_system", "customer_src_id", "start_dt", "email")
    order = [F.col("source_system"), *numeric_order("customer_src_id"), F.col("start_dt")]
    return number_in_order(rows, order, 0, "_pos").filter(F.col("_pos") > n).drop("_pos")


def seed_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown rows stored in each dimension after its loads were applied and replayed: one each."""
    w = open_warehouse(spark, data_dir)
    warehouse_refresh(spark, w.root, parquet_deliveries(spark, data_dir), RETAIL_LOADS)
    counts = None
    for table, key in DIMENSION_KEYS.items():
        row = w.table(table).agg(F.sum(F.when(F.col(key) == UNKNOWN_KEY, 1).otherwise(0)).cast("long").alias("unknown_rows"))
        row = row.select(F.lit(table).alias("table_name"), "unknown_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def resolve_via_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed line's customer city resolved through the crosswalk to the merged core city."""
    w = open_warehouse(spark, data_dir)
    lines = w.typed().select("source_system", "id", F.col("customer_city_id").alias("city_src_id"))
    return resolve_city(lines, w.table("city_crosswalk"), w.table("core_cities")).select(
        "source_system", "id", "city_src_id", "city_name", "city_id")


def date_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core line with its calendar key and holiday and weekend flags (null outside the calendar)."""
    w = open_warehouse(spark, data_dir)
    cal = w.calendar().select(F.col("date_date").alias("event_dt"), "date_id", "date_is_holiday", "date_is_weekend")
    return w.table("core_sales").select("source_system", "source_row_id", "event_dt").join(
        F.broadcast(cal), "event_dt", "left").select(
        "source_system", "source_row_id", "event_dt", "date_id", "date_is_holiday", "date_is_weekend")


def monthly_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the core fact by (month, load) to a new folder and reports each partition read back."""
    facts = open_warehouse(spark, data_dir).table("core_sales")
    path = scratch_folder(spark, "facts-by-month")
    write_by_month(facts, path)
    return partitions_written(spark.read.schema(schema_of(CORE_SALES)).parquet(path))


def partition_scan(spark: SparkSession, data_dir: str, month: _dt.date = _dt.date(2018, 3, 1)) -> DataFrame:
    """The core lines of one month, read from the month-partitioned fact."""
    w = open_warehouse(spark, data_dir)
    return w.wh.read_facts("core_sales").filter(F.col("event_month") == F.lit(month)).select(
        "source_system", "source_row_id", "batch_id", "event_dt", "sale_revenue")


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with their processed flag after loads 1-3 are refreshed and load 4 is only staged."""
    from tessera.plans.warehouse import warehouse_folder
    from tessera.session import publish_once

    prepare(spark)
    deliveries = parquet_deliveries(spark, data_dir)

    def build(own: str) -> None:
        wh = warehouse_refresh(spark, own, deliveries, RETAIL_LOADS[:3])
        stage_feeds(wh, 4, deliveries(4))

    root = publish_once(spark, warehouse_folder(spark, data_dir, "warehouse-through-3"), build)
    wh = Warehouse(spark, root)
    return with_processed_flag(wh.read_lines("staging", STAGED_DDL), wh.processed_loads())


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines of a warehouse in which edited deliveries replace earlier ones, with their number of corrections."""
    from tessera.plans.warehouse import warehouse_folder
    from tessera.session import publish_once

    prepare(spark)
    root = publish_once(spark, warehouse_folder(spark, data_dir, "warehouse-corrected"), lambda own: warehouse_refresh(
        spark, own, parquet_deliveries(spark, data_dir), RETAIL_LOADS, corrections=True))
    return corrected_sales(Warehouse(spark, root))


def corrected_sales(wh: Warehouse) -> DataFrame:
    """Each core sale line as last corrected, with the load that first brought it."""
    changes = wh.read_lines("corrections", CORRECTIONS).withColumnRenamed("id", "source_row_id")
    return (wh.read_facts("core_sales").join(changes, ["source_system", "source_row_id", "batch_id"], "left")
            .select("source_system", "source_row_id", F.coalesce("first_batch_id", "batch_id").alias("first_batch_id"), "batch_id",
                    F.coalesce("corrections", F.lit(0)).alias("corrections"), "event_dt", "sale_transaction_id", "sale_quantity",
                    "sale_revenue", "sale_regular_price", "sale_cost", "sale_amount"))


# Reports -----------------------------------------------------------------------------------------

def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit by sale month and product category name, through the mart."""
    w = open_warehouse(spark, data_dir)
    return reports.monthly_sales_by_category(w.table("mart_sales"), w.table("mart_products"))


def sales_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.sales_by_city_month(w.table("mart_sales"), w.table("mart_customers"))


def promotion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.promotion_revenue(w.table("mart_sales"), w.table("mart_promotions"), w.table("core_promotions"))


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.customer_sales_summary(w.table("core_sales"), w.table("core_customers"))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.payment_mix_by_month(w.table("mart_sales"), w.table("mart_payment_methods"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.top_products_per_category(w.table("mart_sales"), w.table("mart_products"),
                                             w.table("core_products"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(open_warehouse(spark, data_dir).table("core_sales"))


def sales_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    w = open_warehouse(spark, data_dir)
    return reports.sales_by_day_type(w.table("core_sales"), w.calendar(), _dt.date(2017, 1, 1),
                                     _dt.date(2018, 12, 31))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(open_warehouse(spark, data_dir).table("core_sales"))


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_basket_value_quantiles(open_warehouse(spark, data_dir).table("core_sales"))


def returning_customers_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and feed: how many customers the warehouse already knew, and what they bought."""
    return reports.returning_customers_by_load(open_warehouse(spark, data_dir).typed())


def unified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers of both feeds as one list of persons with their newest details and total purchases."""
    return reports.unified_customers(open_warehouse(spark, data_dir).typed())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that shares a basket, with its frequency and lift."""
    w = open_warehouse(spark, data_dir)
    return reports.products_bought_together(w.table("core_sales"), w.table("core_products"))


def flat_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the star schema as one wide table for reporting tools, and returns it."""
    w = open_warehouse(spark, data_dir)
    path = scratch_folder(spark, "flat-sales")
    flat = reports.flat_sales_table(w.table)
    flat.write.parquet(path)
    return spark.read.schema(flat.schema).parquet(path)


# Checks ------------------------------------------------------------------------------------------

SALES_CHECKS = [
    ("negative_revenue", "No core line has a revenue below 0.", "SELECT * FROM {core_sales} WHERE sale_revenue < 0"),
    ("unknown_product", "Every mart line names a known product.", "SELECT * FROM {mart_sales} WHERE product_surr_id = -1"),
    ("profit_mismatch", "The profit is the revenue less the cost of all units.",
     "SELECT * FROM {core_sales} WHERE sale_amount <> sale_revenue - sale_cost * sale_quantity"),
    ("missing_table", "A check of a table that is not there yet.", "SELECT * FROM {no_such_table}"),
]


def run_user_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers four checks of the sale lines, runs all registered checks and returns their verdicts."""
    w = open_warehouse(spark, data_dir)
    user_checks.register_checks(w.wh, SALES_CHECKS)
    return user_checks.run_checks(w.wh, w.table)


MART_GRAIN = ["product_surr_id", "customer_surr_id", "store_surr_id", "employee_surr_id", "promotion_surr_id",
              "payment_method_surr_id", "event_dt"]
MART_UNIQUE = MART_GRAIN + ["sale_transaction_id"]


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart fact rows against distinct (six surrogates, date) tuples."""
    return quality.check_duplicates(open_warehouse(spark, data_dir).table("mart_sales"), MART_GRAIN)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction ids missing from the mart fact, counted."""
    w = open_warehouse(spark, data_dir)
    return quality.check_completeness(w.staged(), w.table("mart_sales"), "transaction_id", "sale_transaction_id")


def except_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction ids missing from the mart fact."""
    w = open_warehouse(spark, data_dir)
    return quality.except_keys(w.staged(), w.table("mart_sales"), "transaction_id", "sale_transaction_id")


def _declared_keys() -> list[tuple[str, list[str]]]:
    keys = [(t, [k]) for t, k in DIMENSION_KEYS.items() if t != "core_customers"]
    keys.append(("core_customers", ["customer_id", "start_dt"]))
    keys += [("core_sales", ["source_system", "source_row_id"]), ("mart_sales", ["source_system", "source_row_id"]),
             ("mart_sales", MART_UNIQUE)]
    return keys


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and null values of every declared key."""
    w = open_warehouse(spark, data_dir)
    out = None
    for table, key in _declared_keys():
        row = quality.key_violations(w.table(table), table, key)
        out = row if out is None else out.unionByName(row)
    return out


FOREIGN_KEYS = [
    ("core_products", "category_id", "core_categories"), ("core_addresses", "city_id", "core_cities"),
    ("core_stores", "address_id", "core_addresses"), ("core_employees", "address_id", "core_addresses"),
    ("core_customers", "address_id", "core_addresses"), ("core_sales", "product_id", "core_products"),
    ("core_sales", "store_id", "core_stores"), ("core_sales", "employee_id", "core_employees"),
    ("core_sales", "promotion_id", "core_promotions"), ("core_sales", "payment_method_id", "core_payment_methods"),
    ("mart_sales", "product_surr_id", "mart_products"), ("mart_sales", "customer_surr_id", "mart_customers"),
    ("mart_sales", "store_surr_id", "mart_stores"), ("mart_sales", "employee_surr_id", "mart_employees"),
    ("mart_sales", "promotion_surr_id", "mart_promotions"),
    ("mart_sales", "payment_method_surr_id", "mart_payment_methods"),
]


REFUSED_LINES = "refused_lines"


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned references per relation; null passes and -1 matches the unknown member."""
    w = open_warehouse(spark, data_dir)
    out = None
    for child, column, parent in FOREIGN_KEYS:
        row = quality.orphans(w.table(child), column, w.table(parent), DIMENSION_KEYS[parent],
                              f"{child}.{column}->{parent}")
        out = row if out is None else out.unionByName(row)
    return out


def check_row_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines the typed warehouse would refuse, with every reason.

    The whole lines are kept in the warehouse's table ``refused_lines``, written once."""
    w = open_warehouse(spark, data_dir)
    refused = publish_once(spark, w.wh.path(REFUSED_LINES), lambda own: row_contract_violations(w.staged()).write.parquet(own))
    return spark.read.schema(QUARANTINE_DDL).parquet(refused).select("source_system", "id", "reasons")


def reconcile_layers(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2018, 12, 31)) -> DataFrame:
    """Monthly line counts of the core and mart facts up to the cutoff, side by side."""
    w = open_warehouse(spark, data_dir)
    key = int(cutoff.strftime("%Y%m%d"))
    return quality.reconcile_counts(w.table("core_sales"), w.table("mart_sales"), "event_month", "event_month",
                                    F.col("event_dt") <= F.lit(cutoff), F.col("event_dt") <= F.lit(key))


def count_through_date(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2018, 6, 30)) -> DataFrame:
    """Fact lines on or before the cutoff in the core (by date) and the mart (by date key)."""
    w = open_warehouse(spark, data_dir)
    key = int(cutoff.strftime("%Y%m%d"))
    core = w.table("core_sales").filter(F.col("event_dt") <= F.lit(cutoff)).agg(F.count("*").alias("lines"))
    mart = w.table("mart_sales").filter(F.col("event_dt") <= F.lit(key)).agg(F.count("*").alias("lines"))
    return core.select(F.lit("bl_3nf").alias("layer"), F.col("lines").cast("long")).unionByName(
        mart.select(F.lit("bl_dm").alias("layer"), F.col("lines").cast("long")))


PROFILED = [("bl_3nf", t) for t in ("core_payment_methods", "core_promotions", "core_categories", "core_products",
                                     "core_cities", "core_addresses", "core_employees", "core_stores",
                                     "core_customers", "core_sales")] + \
           [("bl_dm", t) for t in ("mart_payment_methods", "mart_promotions", "mart_products", "mart_stores",
                                    "mart_employees", "mart_customers", "build_calendar", "mart_sales")]


def profile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, rows and stored bytes of every core and mart table."""
    w = open_warehouse(spark, data_dir)
    out = None
    for layer, table in PROFILED:
        df = w.calendar() if table == "build_calendar" else w.table(table)
        n_cols = len(schema_of(table_ddl("calendar" if table == "build_calendar" else table)).fields)
        row = quality.rows_and_size(df).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                         F.lit(n_cols).cast("int").alias("column_count"), "row_count", "table_size")
        out = row if out is None else out.unionByName(row)
    return out


CHECK_DESCRIPTIONS = {
    "check_duplicates": "Mart fact rows equal distinct tuples of six surrogates and the date.",
    "check_completeness": "Every staged transaction id reaches the mart fact.",
    "check_unique_key": "No declared key has duplicate or null values.",
    "check_foreign_keys": "Every non-null reference matches a parent key.",
    "check_row_contract": "No staged line breaks the typed row contract.",
    "reconcile_layers": "Core and mart facts hold the same lines per month.",
}


def _failures(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "check_duplicates": lambda: check_duplicates(spark, data_dir).select(F.col("surplus").alias("failures")),
        "check_completeness": lambda: check_completeness(spark, data_dir).select(F.col("missing").alias("failures")),
        "check_unique_key": lambda: check_unique_key(spark, data_dir).agg(
            F.sum(F.col("duplicate_keys") + F.col("null_keys")).alias("failures")),
        "check_foreign_keys": lambda: check_foreign_keys(spark, data_dir).agg(F.sum("orphans").alias("failures")),
        "check_row_contract": lambda: check_row_contract(spark, data_dir).agg(F.count("*").alias("failures")),
        "reconcile_layers": lambda: reconcile_layers(spark, data_dir).agg(
            F.sum(F.when(~F.col("equal"), 1).otherwise(0)).alias("failures")),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every registered check in one action, appends the verdicts and returns them.

    A check that cannot run is recorded as failed with a null failure count: if the combined
    action fails, the checks are evaluated one by one so the others still get their verdicts.
    """
    w = open_warehouse(spark, data_dir)

    def verdict(name: str, build) -> DataFrame:
        try:
            one = build().select(F.coalesce(F.col("failures").cast("long"), F.lit(0)).alias("failures"))
        except Exception:
            one = spark.createDataFrame([(None,)], "failures bigint")
        return one.select(F.lit(name).alias("test_name"), F.lit(CHECK_DESCRIPTIONS[name]).alias("test_description"),
                          F.coalesce(F.col("failures") == 0, F.lit(False)).alias("test_passed"), "failures",
                          F.current_timestamp().alias("test_time"))

    checks = _failures(spark, data_dir)
    try:
        rows = None
        for name, build in checks.items():
            one = verdict(name, build)
            rows = one if rows is None else rows.unionByName(one)
        collected = rows.collect()
    except Exception:
        collected = []
        for name, build in checks.items():
            try:
                collected += verdict(name, build).collect()
            except Exception:
                collected += verdict(name, _cannot_run).collect()
    results = spark.createDataFrame(collected, TEST_RESULTS)
    results.coalesce(1).write.mode("append").parquet(w.wh.path("control", "test_results"))
    return results


def _cannot_run() -> DataFrame:
    raise RuntimeError("the check could not run")


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension for 2016-2020 with the holidays of ``data_dir``, written once and reused."""
    from tessera.plans.calendar import build_calendar as generate
    from tessera.plans.warehouse import CALENDAR_END, CALENDAR_START
    from tessera.sources.tables import read_table

    from tessera.plans.warehouse import warehouse_folder
    from tessera.session import publish_once

    prepare(spark)

    def build(own: str) -> None:
        generate(spark, CALENDAR_START, CALENDAR_END, read_table(spark, data_dir, "holidays")) \
            .write.mode("overwrite").parquet(f"{own}/table")

    root = publish_once(spark, warehouse_folder(spark, data_dir, "calendar"), build)
    return spark.read.schema(schema_of(table_ddl("calendar"))).parquet(f"{root}/table")


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer histories that break the type 2 rules: a gap or overlap between consecutive
    versions, an open version that is not the last, or a key without exactly one open version."""
    cust = open_warehouse(spark, data_dir).table("core_customers").filter(F.col("customer_id") != UNKNOWN_KEY)
    key = ["source_system", "customer_src_id"]
    w = Window.partitionBy(*key).orderBy("start_dt")
    steps = (cust.withColumn("_next_start", F.lead("start_dt").over(w))
             .withColumn("_open", F.sum(F.col("is_active").cast("int")).over(Window.partitionBy(*key))))
    problem = (F.when(F.col("_open") != 1, F.lit("open versions != 1"))
               .when(F.col("_next_start").isNotNull() & (F.col("_next_start") > F.col("end_dt")), F.lit("gap"))
               .when(F.col("_next_start").isNotNull() & (F.col("_next_start") < F.col("end_dt")), F.lit("overlap"))
               .when(F.col("_next_start").isNotNull() & F.col("is_active"), F.lit("open version not last"))
               .when(F.col("_next_start").isNull() & (F.col("end_dt") != F.lit(OPEN_END)), F.lit("last version closed")))
    return steps.select(*key, "start_dt", "end_dt", problem.alias("problem")).filter(F.col("problem").isNotNull())


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines quarantined by the refresh, per load, feed and failing column."""

    w = open_warehouse(spark, data_dir)
    bad = w.wh.read_lines("quarantine", QUARANTINE_DDL)
    if bad is None:
        return spark.createDataFrame([], "batch_id int, source_system string, reason string, lines bigint")
    return (bad.select("batch_id", "source_system", F.explode("reasons").alias("reason"))
            .groupBy("batch_id", "source_system", "reason").agg(F.count("*").cast("long").alias("lines")))


def reconcile_revenue_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per sale month in the typed lines, the core fact and the mart fact, side by
    side; ``equal`` is true when all three agree. Each side is aggregated before the join."""
    w = open_warehouse(spark, data_dir)

    def per_month(df: DataFrame, month: F.Column, prefix: str) -> DataFrame:
        return df.groupBy(month.alias("event_month")).agg(
            F.count("*").cast("long").alias(f"{prefix}_lines"),
            F.sum(F.col("revenue")).cast("decimal(38,2)").alias(f"{prefix}_revenue"))

    typed = per_month(w.typed(), F.trunc("event_dt", "month"), "typed")
    core = per_month(w.table("core_sales").withColumnRenamed("sale_revenue", "revenue"), F.col("event_month"),
                     "core")
    mart = per_month(w.table("mart_sales").withColumnRenamed("sale_revenue", "revenue"), F.col("event_month"),
                     "mart")
    out = typed.join(core, "event_month", "full").join(mart, "event_month", "full")
    counts = [F.coalesce(F.col(f"{p}_lines"), F.lit(0)).alias(f"{p}_lines") for p in ("typed", "core", "mart")]
    money = [F.col(f"{p}_revenue") for p in ("typed", "core", "mart")]
    out = out.select("event_month", *counts, *money)
    equal = ((F.col("typed_lines") == F.col("core_lines")) & (F.col("core_lines") == F.col("mart_lines"))
             & F.col("typed_revenue").eqNullSafe(F.col("core_revenue"))
             & F.col("core_revenue").eqNullSafe(F.col("mart_revenue")))
    return out.withColumn("equal", equal)
