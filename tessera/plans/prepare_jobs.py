"""Jobs that turn the raw daily sales extract and person profiles into sale feeds.

Each job takes (spark, data_dir) and reads ``raw_sales``, ``person_profiles`` or
``documents`` from that folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import prepare as prep
from tessera.operators.conform import conform_feed, feed_shape, union_feeds
from tessera.plans.refresh import csv_deliveries, warehouse_refresh
from tessera.plans.reports import monthly_sales_by_source_category
from tessera.schema import CARD_SYSTEM, CASH_SYSTEM, CONFORMED_TEXT, FEEDS, RETAIL_LOADS
from tessera.session import prepare, scratch_folder
from tessera.sources.csv import csv_feed_export
from tessera.sources.tables import read_table


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return prep.clean_raw_sales(read_table(spark, data_dir, "raw_sales"))


def clean_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales without zero sales, unused columns, incomplete rows and late dates, renamed."""
    return cleaned(spark, data_dir)


def derive_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with a seeded unit cost of 55-64 % of the price and the line profit."""
    return prep.derive_cost_profit(cleaned(spark, data_dir))


def strip_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer product and store numbers parsed from the prefixed codes of every raw row."""
    prepare(spark)
    raw = read_table(spark, data_dir, "raw_sales").select("product_id", "store_id", "date")
    return prep.strip_id_prefix(raw)


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, city and employee bins of product and store numbers of the cleaned rows."""
    return prep.equal_width_bins(prep.strip_id_prefix(cleaned(spark, data_dir)))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-case words longer than two characters over every document text."""
    prepare(spark)
    return prep.build_vocabulary(read_table(spark, data_dir, "documents"), "text")


def assign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names: distinct product numbers paired with vocabulary words by position."""
    nums = prep.strip_id_prefix(cleaned(spark, data_dir))
    vocab = prep.build_vocabulary(read_table(spark, data_dir, "documents"), "text")
    return prep.assign_labels(nums, "product_num", vocab, "product_name")


def assign_random_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform promotion, customer and payment method ids per cleaned row."""
    return prep.assign_random_keys(cleaned(spark, data_dir).select("product_id", "store_id", "date"))


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row with the employee profile of its store's employee bin."""
    rows = prep.strip_id_prefix(cleaned(spark, data_dir))
    rows = prep.with_bin(rows, "store_num", 200, "employee_id")
    out = prep.attach_profiles(rows, "employee_id", read_table(spark, data_dir, "person_profiles"), "employee", 200)
    return out.select("product_id", "store_id", "date", "employee_id", "employee_firstname", "employee_surname",
                      "employee_gender", "employee_birth", "employee_email", "employee_address")


def split_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person profiles split into first name, surname and street line."""
    prepare(spark)
    return prep.split_profile_fields(read_table(spark, data_dir, "person_profiles"))


def dense_rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes of the raw extract as consecutive integers 1..n."""
    prepare(spark)
    return prep.dense_rank_encode(read_table(spark, data_dir, "raw_sales"), "store_id", "store_rank")


PAYMENT_METHODS = {1: "Credit", 2: "Debit", 3: "Gift card", 4: "Cash"}


def prepared_lines(spark: SparkSession, data_dir: str, seed: int = 42,
                   payment_methods: dict[int, str] = PAYMENT_METHODS) -> DataFrame:
    """Builds card and cash sale lines from the raw extract, profiles and a vocabulary.

    Each cleaned row becomes one line, with an id made of its content. Products get vocabulary names
    and 32 category bins; stores get 20 city bins and 200 employee bins; promotions, customers and
    payment methods are seeded draws; people come from the profile table (employees by bin, customers
    by drawn id). The result has the aligned feed columns with ``source_system`` telling the card feed
    from the cash feed (payment method 4).
    """
    rows = prep.derive_cost_profit(prep.identify_rows(cleaned(spark, data_dir)), seed)
    rows = prep.strip_id_prefix(rows)
    rows = prep.with_bin(rows, "product_num", 32, "category_num")
    lo, hi = prep.observed_range(rows, "store_num")
    rows = prep.with_bin(rows, "store_num", 20, "city_num", lo, hi)
    rows = prep.with_bin(rows, "store_num", 200, "employee_num", lo, hi)
    rows = prep.assign_random_keys(rows, seed)
    vocab = prep.build_vocabulary(read_table(spark, data_dir, "documents"), "text")
    names = prep.assign_labels(rows, "product_num", vocab, "product_name")
    categories = prep.assign_labels(rows.select(F.col("category_num").cast("long").alias("category_num")),
                                    "category_num", vocab, "category_name")
    profiles = read_table(spark, data_dir, "person_profiles")
    rows = (rows.join(names, "product_num", "left")
            .withColumn("category_num", F.col("category_num").cast("long"))
            .join(categories, "category_num", "left"))
    rows = prep.attach_profiles(rows, "employee_num", profiles, "employee", 200)
    rows = prep.attach_profiles(rows, "customer_id", profiles, "customer", 5000)
    pay = F.create_map(*[x for k, v in payment_methods.items() for x in (F.lit(k), F.lit(v))])
    city = F.concat(F.lit("City "), F.col("city_num").cast("string"))
    is_cash = F.col("payment_method_id") == 4
    txn = prep.compose_key([F.col("customer_id").cast("string"), F.col("employee_num").cast("string"),
                            F.col("store_num").cast("string"), F.col("date")], "")
    text = {
        "product_id": F.col("product_num").cast("string"), "store_id": F.col("store_num").cast("string"),
        "date": F.col("date"), "quantity": F.round(F.col("quantity"), 0).cast("long").cast("string"),
        "revenue": F.col("revenue").cast("decimal(18,2)").cast("string"),
        "regular_price": F.col("regular_price").cast("decimal(18,2)").cast("string"),
        "cost": F.col("cost").cast("string"), "profit": F.col("profit").cast("string"),
        "product_name": F.col("product_name"), "category_id": F.col("category_num").cast("string"),
        "category_name": F.col("category_name"), "promotion_id": F.col("promotion_id").cast("string"),
        "promotion_name": F.concat(F.lit("promotion "), F.col("promotion_id").cast("string")),
        "store_name": F.concat(F.lit("Store "), F.col("store_num").cast("string")),
        "store_address_id": F.col("store_num").cast("string"), "store_city": city,
        "employee_id": F.col("employee_num").cast("string"), "employee_surname": F.col("employee_surname"),
        "employee_gender": F.col("employee_gender"), "employee_birth": F.col("employee_birth").cast("string"),
        "employee_email": F.col("employee_email"), "employee_address_id": F.col("employee_num").cast("string"),
        "employee_address": F.col("employee_address"),
        "employee_city_id": (F.col("city_num") + F.when(is_cash, 0).otherwise(100)).cast("string"),
        "employee_city": city,
        "customer_id": F.col("customer_id").cast("string"), "customer_firstname": F.col("customer_firstname"),
        "customer_surname": F.col("customer_surname"), "customer_gender": F.col("customer_gender"),
        "customer_birth": F.col("customer_birth").cast("string"), "customer_email": F.col("customer_email"),
        "customer_address_id": F.col("customer_id").cast("string"), "customer_address": F.col("customer_address"),
        "customer_city_id": (F.pmod(F.col("customer_id"), F.lit(20)) + 1
                             + F.when(is_cash, 0).otherwise(100)).cast("string"),
        "customer_city": F.concat(F.lit("City "), (F.pmod(F.col("customer_id"), F.lit(20)) + 1).cast("string")),
        "payment_method_id": F.col("payment_method_id").cast("string"),
        "payment_method": pay[F.col("payment_method_id")], "transaction_id": txn,
        "store_address": F.when(is_cash, F.concat(F.col("store_num").cast("string"), F.lit(" Market Street"))),
        "store_city_id": F.when(is_cash, F.col("city_num").cast("string")),
        "employee_firstname": F.when(is_cash, F.col("employee_firstname")),
    }
    return rows.select(
        F.when(is_cash, F.lit(CASH_SYSTEM)).otherwise(F.lit(CARD_SYSTEM)).alias("source_system"), "id",
        *[text[c].alias(c) for c in CONFORMED_TEXT])


def write_sales_feeds(lines: DataFrame, root: str, loads: list[tuple[int, _dt.date]]) -> dict[str, dict[int, str]]:
    """Writes prepared lines as CSV files with a header, id first; returns each feed's folder per load.

    A line belongs to the first load whose date is after its sale date, or else to the last one."""
    spark = lines.sparkSession
    batch = F.lit(max(loads)[0])
    for number, load_date in sorted(loads, reverse=True):
        batch = F.when(F.col("date") < F.lit(str(load_date)), F.lit(number)).otherwise(batch)
    # Stored once, as each feed reads all lines.
    lines.withColumn("batch_id", batch.cast("int")).write.parquet(f"{root}/lines")
    stored = spark.read.parquet(f"{root}/lines")
    return {feed: csv_feed_export(feed_shape(stored.filter(F.col("source_system") == system), feed), feed, root)
            for feed, (system, _, _) in FEEDS.items()}


def prepare_sales_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the card and cash feed files of the raw extract, one folder per feed and scheduled load, and returns their lines."""
    deliver = csv_deliveries(spark, write_sales_feeds(prepared_lines(spark, data_dir), scratch_folder(spark, "sales-feeds"), RETAIL_LOADS))
    return union_feeds(*[conform_feed(rows, feed) for load, _ in RETAIL_LOADS for feed, rows in deliver(load).items()])


def warehouse_from_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes the raw extract all the way: feed files, a new warehouse loaded from them in one load, and its sales by month and category."""
    root, load = scratch_folder(spark, "raw-sales"), RETAIL_LOADS[-1]
    folders = write_sales_feeds(prepared_lines(spark, data_dir), root, [load])
    wh = warehouse_refresh(spark, f"{root}/warehouse", csv_deliveries(spark, folders), [load])
    return monthly_sales_by_source_category(
        wh.read_facts("mart_sales"), wh.read_snapshot("mart_products", load[0]), wh.read_snapshot("core_categories", load[0]))
