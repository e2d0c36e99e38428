"""Business reports over the star schema.

Facts are aggregated to the grain of the report's dimension keys first (map-side
combined), and only those small aggregates are joined to dimensions, so no join moves the
line-level fact and a hot key (a house account) is combined before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import strict_date
from tessera.functions.text import numeric_order, or_unknown
from tessera.operators.history import version_as_of
from tessera.operators.ranking import top_k_per_group
from tessera.schema import CASH_SYSTEM, LOW_DATE, MANUAL_SOURCE, UNKNOWN_KEY, UNKNOWN_TEXT

MONEY_SUM = "decimal(38,2)"


def _money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def monthly_sales_by_category(mart_sales: DataFrame, mart_products: DataFrame) -> DataFrame:
    """Lines, revenue and profit by sale month and product category name."""
    per_product = mart_sales.groupBy("event_month", "product_surr_id").agg(
        F.count("*").alias("lines"), F.sum("sale_revenue").alias("revenue"), F.sum("sale_amount").alias("profit"))
    names = mart_products.select("product_surr_id", "category_name")
    return (per_product.join(names, "product_surr_id", "left")
            .withColumn("category_name", F.coalesce("category_name", F.lit(UNKNOWN_TEXT)))
            .groupBy("event_month", "category_name")
            .agg(F.sum("lines").cast("long").alias("lines"), _money("revenue").alias("revenue"),
                 _money("profit").alias("profit")))


def monthly_sales_by_source_category(mart_sales: DataFrame, mart_products: DataFrame, core_categories: DataFrame) -> DataFrame:
    """Lines, quantity and revenue by sale month and the category's id in the source system."""
    per_product = mart_sales.groupBy("event_month", "product_surr_id").agg(
        F.count("*").alias("lines"), F.sum("sale_quantity").alias("quantity"), F.sum("sale_revenue").alias("revenue"))
    categories = core_categories.filter(F.col("category_id") != UNKNOWN_KEY).select("category_id", "category_src_id")
    products = mart_products.select("product_surr_id", "category_id").join(categories, "category_id", "left")
    return (per_product.join(products, "product_surr_id", "left")
            .groupBy("event_month", F.coalesce("category_src_id", F.lit(UNKNOWN_TEXT)).alias("category_src_id"))
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
                 _money("revenue").alias("revenue")))


def sales_by_city_month(mart_sales: DataFrame, mart_customers: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers by the customer version's city and sale month."""
    per_version = mart_sales.groupBy("event_month", "customer_surr_id").agg(
        F.count("*").alias("lines"), F.sum("sale_revenue").alias("revenue"))
    cust = mart_customers.select("customer_surr_id", "customer_src_id", "city_name")
    return (per_version.join(cust, "customer_surr_id", "left")
            .withColumn("city_name", F.coalesce("city_name", F.lit(UNKNOWN_TEXT)))
            .withColumn("customer_src_id", F.coalesce("customer_src_id", F.lit(UNKNOWN_TEXT)))
            .groupBy("event_month", "city_name")
            .agg(F.sum("lines").cast("long").alias("lines"), _money("revenue").alias("revenue"),
                 F.count_distinct("customer_src_id").cast("long").alias("customers")))


def promotion_revenue(mart_sales: DataFrame, mart_promotions: DataFrame, core_promotions: DataFrame) -> DataFrame:
    """Lines, revenue and profit per promotion natural key, under the promotion's current name."""
    per_promo = mart_sales.groupBy("promotion_surr_id").agg(
        F.count("*").alias("lines"), F.sum("sale_revenue").alias("revenue"), F.sum("sale_amount").alias("profit"))
    core = core_promotions.filter(F.col("promotion_id") != UNKNOWN_KEY).select(
        F.col("promotion_id").cast("string").alias("_core_id"), F.col("source_system").alias("_ss"),
        F.col("promotion_src_id").alias("_src"))
    promos = mart_promotions.join(core, F.col("promotion_src_id") == F.col("_core_id"), "left").select(
        "promotion_surr_id", F.coalesce("_ss", F.lit(MANUAL_SOURCE)).alias("source_system"),
        F.coalesce("_src", F.lit(UNKNOWN_TEXT)).alias("promotion_src_id"), "promotion_name")
    return (per_promo.join(promos, "promotion_surr_id", "left")
            .groupBy("source_system", "promotion_src_id")
            .agg(F.first("promotion_name", ignorenulls=True).alias("promotion_name"),
                 F.sum("lines").cast("long").alias("lines"), _money("revenue").alias("revenue"),
                 _money("profit").alias("profit")))


def customer_sales_summary(core_sales: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Per known customer: first and last sale, lines, distinct baskets and revenue."""
    per_id = core_sales.filter(F.col("customer_id") != UNKNOWN_KEY).groupBy("customer_id").agg(
        F.min("event_dt").alias("first_sale"), F.max("event_dt").alias("last_sale"),
        F.count("*").cast("long").alias("lines"),
        F.count_distinct("sale_transaction_id").cast("long").alias("baskets"),
        _money("sale_revenue").alias("revenue"))
    keys = core_customers.filter(F.col("customer_id") != UNKNOWN_KEY).select(
        "customer_id", "source_system", "customer_src_id").distinct()
    return per_id.join(keys, "customer_id", "inner").select(
        "source_system", "customer_src_id", "first_sale", "last_sale", "lines", "baskets", "revenue")


def payment_mix_by_month(mart_sales: DataFrame, mart_payment_methods: DataFrame) -> DataFrame:
    """Lines, revenue and share of monthly revenue per payment method."""
    per_method = mart_sales.groupBy("event_month", "payment_method_surr_id").agg(
        F.count("*").alias("lines"), F.sum("sale_revenue").alias("revenue"))
    names = mart_payment_methods.select("payment_method_surr_id", "payment_method")
    mix = (per_method.join(names, "payment_method_surr_id", "left")
           .withColumn("payment_method", F.coalesce("payment_method", F.lit(UNKNOWN_TEXT)))
           .groupBy("event_month", "payment_method")
           .agg(F.sum("lines").cast("long").alias("lines"), _money("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("event_month")).cast("double")
    return mix.withColumn("share", F.when(total != 0, F.col("revenue").cast("double") / total))


def top_products_per_category(mart_sales: DataFrame, mart_products: DataFrame, core_products: DataFrame,
                              k: int = 3) -> DataFrame:
    """The k best-selling product members by revenue in each category name."""
    per_product = mart_sales.filter(F.col("product_surr_id") != UNKNOWN_KEY).groupBy("product_surr_id").agg(
        F.sum("sale_revenue").alias("revenue"))
    core = core_products.filter(F.col("product_id") != UNKNOWN_KEY).select(
        F.col("product_id").cast("string").alias("_core_id"), "source_system", "product_src_id", "product_name")
    mart = mart_products.select("product_surr_id", F.col("product_src_id").alias("_core_id"), "category_name")
    members = (per_product.join(mart, "product_surr_id", "inner").join(core, "_core_id", "inner")
               .select("category_name", "source_system", "product_src_id", "product_name",
                       F.col("revenue").cast(MONEY_SUM).alias("revenue")))
    order = [F.col("revenue").desc_nulls_last(), F.col("source_system"), *numeric_order("product_src_id")]
    ranked = top_k_per_group(members, ["category_name"], order, k, salt_on=["source_system", "product_src_id"])
    return ranked.select("category_name", F.col("rank").cast("int"), "source_system", "product_src_id",
                         "product_name", "revenue")


def late_arrivals(core_sales: DataFrame) -> DataFrame:
    """Per (month, load) with lines that arrived after an earlier load already held that month."""
    per_load = core_sales.groupBy("event_month", "batch_id").agg(
        F.count("*").cast("long").alias("late_lines"), _money("sale_revenue").alias("late_revenue"))
    earliest = F.min("batch_id").over(Window.partitionBy("event_month"))
    return (per_load.withColumn("earliest_batch", earliest.cast("int"))
            .filter(F.col("batch_id") > F.col("earliest_batch"))
            .select("event_month", F.col("batch_id").cast("int"), "late_lines", "late_revenue", "earliest_batch"))


def sales_by_day_type(core_sales: DataFrame, calendar: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Average daily revenue on holidays, weekends and ordinary days per year, empty days included."""
    per_day = core_sales.filter(F.col("event_dt").between(F.lit(start), F.lit(end))).groupBy("event_dt").agg(
        F.sum("sale_revenue").alias("revenue"))
    days = calendar.filter(F.col("date_date").between(F.lit(start), F.lit(end))).select(
        F.col("date_date").alias("event_dt"), F.col("date_year").alias("year"),
        F.when(F.col("date_is_holiday"), F.lit("holiday")).when(F.col("date_is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("ordinary")).alias("day_type"))
    return (days.join(per_day, "event_dt", "left").groupBy("year", "day_type")
            .agg(F.count("*").cast("int").alias("days"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .withColumn("avg_daily_revenue", F.col("revenue").cast("double") / F.col("days")))


def approx_distinct_customers_by_month(core_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (feed, customer) per month, with the exact line count."""
    return core_sales.groupBy("event_month").agg(
        F.approx_count_distinct(F.struct("source_system", "customer_id"), rsd).cast("double").alias("approx_customers"),
        F.count("*").cast("long").alias("lines"))


def approx_basket_value_quantiles(core_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of basket value per month from a mergeable quantile sketch."""
    baskets = (core_sales.groupBy("event_month", "source_system", "sale_transaction_id", "event_dt")
               .agg(F.sum("sale_revenue").alias("value")).filter(F.col("value").isNotNull()))
    return baskets.groupBy("event_month").agg(
        F.count("*").cast("long").alias("baskets"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    ).select("event_month", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sales_as_of_customer_version(core_sales: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Lines, revenue and profit per customer version, each sale bound to the version valid on its date.

    Lines are first combined per (customer, day), so the interval join sees one row per
    customer and day however many lines a house account has.
    """
    per_day = (core_sales.filter(F.col("customer_id") != UNKNOWN_KEY)
               .groupBy("customer_id", "event_dt")
               .agg(F.count("*").alias("lines"), F.sum("sale_revenue").alias("revenue"),
                    F.sum("sale_amount").alias("profit")))
    versions = core_customers.filter(F.col("customer_id") != UNKNOWN_KEY)
    bound = version_as_of(per_day, versions, ["customer_id"], "event_dt", "customer_id")
    per_version = (bound.filter(F.col("version_start_dt").isNotNull())
                   .groupBy("customer_id", F.col("version_start_dt").alias("start_dt"))
                   .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                        F.sum("profit").alias("profit")))
    return (versions.select("customer_id", "source_system", "customer_src_id", "start_dt", "end_dt", "email")
            .join(per_version, ["customer_id", "start_dt"], "left")
            .select("source_system", "customer_src_id", "start_dt", "end_dt", "email",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                    F.coalesce("profit", F.lit(0)).cast(MONEY_SUM).alias("profit")))


def returning_customers_by_load(typed: DataFrame) -> DataFrame:
    """Customers, lines and revenue per load and feed, in total and of customers that an earlier load
    of the same feed had brought.

    Lines are first combined per customer and load, so the window sees at most one row per load of a customer."""
    per_load = typed.filter(F.col("customer_id").isNotNull()).groupBy("source_system", "customer_id", "batch_id").agg(
        F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    first = F.min("batch_id").over(Window.partitionBy("source_system", "customer_id"))
    known = F.col("batch_id") > F.col("_first")

    def revenue(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    return (per_load.withColumn("_first", first).groupBy("batch_id", "source_system")
            .agg(F.count("*").alias("customers"), F.count_if(known).alias("known_customers"),
                 F.sum("lines").alias("lines"), F.sum(F.when(known, F.col("lines")).otherwise(0)).alias("known_lines"),
                 revenue(F.col("revenue")).alias("revenue"), revenue(F.when(known, F.col("revenue"))).alias("known_revenue")))


def unified_customers(typed: DataFrame) -> DataFrame:
    """One row per customer id over both feeds, with the newest known value of each detail and all purchases.

    The newest value is that of the latest line by date and id, card before cash."""
    card = F.col("source_system") != CASH_SYSTEM
    latest = F.struct("event_dt", "id", card.alias("card"))

    def newest(value: F.Column) -> F.Column:
        return F.max_by(value, F.when(value.isNotNull(), latest))

    details = {"first_name": "customer_firstname", "last_name": "customer_surname", "gender": "customer_gender",
               "email": "customer_email"}
    merged = typed.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("customer_src_id")).agg(
        *[newest(F.col(column)).alias(name) for name, column in details.items()],
        newest(strict_date("customer_birth")).alias("birth_date"),
        F.count_if(card).alias("card_lines"), F.count_if(~card).alias("cash_lines"),
        F.min("event_dt").alias("first_sale"), F.max("event_dt").alias("last_sale"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return merged.select(
        "customer_src_id", or_unknown("first_name").alias("first_name"), or_unknown("last_name").alias("last_name"),
        F.coalesce("birth_date", F.lit(LOW_DATE).cast("date")).alias("birth_date"), or_unknown("gender").alias("gender"),
        or_unknown("email").alias("email"), "card_lines", "cash_lines", "first_sale", "last_sale", "revenue")


def products_bought_together(core_sales: DataFrame, core_products: DataFrame) -> DataFrame:
    """Every pair of products that shares a basket, with the number of such baskets and its lift.

    A lift above 1 means that the products meet more often than if they were bought independently.
    A basket's repeated products are combined before any are paired."""
    basket = ["source_system", "sale_transaction_id"]
    names = core_products.filter(F.col("product_id") != UNKNOWN_KEY).select("product_id", "product_src_id")
    held = (core_sales.filter(F.col("sale_transaction_id").isNotNull() & (F.col("product_id") != UNKNOWN_KEY))
            .select(*basket, "product_id").distinct().join(names, "product_id").select(*basket, "product_src_id"))
    a = held.withColumnRenamed("product_src_id", "product_a")
    b = held.withColumnRenamed("product_src_id", "product_b")
    pairs = a.join(b, basket).filter(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("baskets"))
    single = held.groupBy("product_src_id").agg(F.count("*").cast("double").alias("n"))
    baskets = held.agg(F.count_distinct(*basket).cast("double")).scalar()
    return (pairs.join(single.select(F.col("product_src_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(single.select(F.col("product_src_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets") * baskets / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def flat_sales_table(table: Callable[[str], DataFrame]) -> DataFrame:
    """The star schema as one wide table: every mart line with readable dimension and calendar attributes.

    ``table`` gives a warehouse table by name. A date outside the calendar has null attributes."""
    core_ids = table("core_customers").select(F.col("customer_id").cast("string").alias("_core_id"),
                                              F.col("customer_src_id").alias("_feed_id")).distinct()
    customers = table("mart_customers").join(core_ids, F.col("customer_src_id") == F.col("_core_id"), "left").select(
        "customer_surr_id", or_unknown("_feed_id").alias("customer_src_id"), F.col("last_name").alias("customer_last_name"),
        F.col("city_name").alias("customer_city"))
    dimensions = {
        "product_surr_id": table("mart_products").select("product_surr_id", "product_name", "category_name"),
        "store_surr_id": table("mart_stores").select("store_surr_id", "store_name", F.col("address.city_name").alias("store_city")),
        "employee_surr_id": table("mart_employees").select("employee_surr_id", F.col("last_name").alias("employee_last_name")),
        "customer_surr_id": customers,
        "promotion_surr_id": table("mart_promotions").select("promotion_surr_id", "promotion_name"),
        "payment_method_surr_id": table("mart_payment_methods").select("payment_method_surr_id", "payment_method"),
        "event_dt": table("calendar").select(
            F.col("date_id").alias("event_dt"), F.col("date_date").alias("sale_date"),
            F.col("date_day_of_week").alias("day_of_week"), F.col("date_year_month").alias("year_month"),
            F.col("date_is_holiday").alias("is_holiday")),
    }
    lines = table("mart_sales").select("source_system", "source_row_id", *dimensions, "sale_quantity", "sale_revenue", "sale_amount")
    for key, dimension in dimensions.items():
        lines = lines.join(dimension, key, "left")
    return lines.select(
        "source_system", "source_row_id", "sale_date", "day_of_week", "year_month", "is_holiday", "product_name",
        "category_name", "store_name", "store_city", "employee_last_name", "customer_src_id", "customer_last_name",
        "customer_city", "promotion_name", "payment_method", "sale_quantity", "sale_revenue", "sale_amount")
