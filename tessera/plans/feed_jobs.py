"""Jobs over the delivered feeds: alignment, staging, typing and per-line derivations.

Every job takes (spark, data_dir), reads the card and cash feed tables of that folder and
returns a DataFrame. Staging over all loads equals staging load by load: the first
delivery of an id is the one with the lowest load id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import strict_date
from tessera.functions.ratios import sale_ratio_columns
from tessera.functions.text import numeric_order, or_unknown
from tessera.operators.casting import TYPED_COLUMNS
from tessera.operators.casting import cast_staged_columns as cast_lines
from tessera.operators.conform import conform_feed as align_feed
from tessera.operators.conform import union_feeds
from tessera.operators.keys import number_in_order
from tessera.operators.quality import count_distinct_grain as distinct_grain
from tessera.operators.staging import duplicate_deliveries as repeated_ids
from tessera.operators.staging import STAGED_COLUMNS, first_deliveries
from tessera.operators.staging import pending_rows as unprocessed
from tessera.plans.warehouse import open_warehouse
from tessera.schema import CASH_SYSTEM, CONFORMED_TEXT, FEEDS, LOW_DATE
from tessera.session import prepare
from tessera.sources.tables import read_feed


def aligned_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return union_feeds(*[align_feed(read_feed(spark, data_dir, f), f) for f in FEEDS])


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of both feeds, one per feed and trimmed id, first delivery winning."""
    prepare(spark)
    return union_feeds(*[first_deliveries(read_feed(spark, data_dir, f), f) for f in FEEDS])


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of every load: canonical ids, dates, integer quantities and money."""
    return cast_lines(staged_lines(spark, data_dir))


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds under one set of column names, tagged with their source; every row kept."""
    return aligned_feeds(spark, data_dir)


def stage_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's staging table after every load was staged (see ``tessera.plans.refresh.stage_feeds``)."""
    return open_warehouse(spark, data_dir).staged().select(*STAGED_COLUMNS)


def cast_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's typed lines. Lines whose text cannot be cast are in its quarantine, with every failing column."""
    return open_warehouse(spark, data_dir).typed().select(*TYPED_COLUMNS)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids delivered more than once per feed, telling re-deliveries from edits."""
    return repeated_ids(aligned_feeds(spark, data_dir))


def pending_rows(spark: SparkSession, data_dir: str, processed: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Staged lines of loads not yet processed, here with loads 1 and 2 processed."""
    return unprocessed(staged_lines(spark, data_dir), list(processed))


def split_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes each aligned row to the cash feed (payment method 4) or the card feed."""
    rows = aligned_feeds(spark, data_dir)
    feed = F.when(F.trim(F.col("payment_method_id")) == "4", F.lit("cash")).otherwise(F.lit("card"))
    return rows.select(feed.alias("feed"), "id", "batch_id", "payment_method_id")


LINE_GRAIN = ["source_system", "product_id", "customer_id", "store_id", "employee_id", "promotion_id",
              "payment_method_id", "event_dt"]


def count_distinct_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (feed, six member ids, date) tuples among typed lines, nulls counting as values."""
    return distinct_grain(typed(spark, data_dir), LINE_GRAIN)


def sale_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, return on investment and gross margin of each typed line."""
    r = sale_ratio_columns("revenue", "cost", "profit")
    return typed(spark, data_dir).select("source_system", "id", r["margin"].alias("margin"),
                                         r["roi"].alias("roi"), r["gross_margin"].alias("gross_margin"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer attributes of each typed line with missing values replaced by typed sentinels."""
    return typed(spark, data_dir).select(
        "source_system", "id",
        or_unknown("customer_firstname").alias("first_name"), or_unknown("customer_surname").alias("last_name"),
        or_unknown("customer_gender").alias("gender"), or_unknown("customer_email").alias("email"),
        F.coalesce(strict_date("customer_birth"), F.lit(LOW_DATE).cast("date")).alias("birth_date"),
        or_unknown("customer_address_id").alias("address_src_id"))


def compose_transaction_id(spark: SparkSession, data_dir: str, separator: str = "|") -> DataFrame:
    """A basket key joining customer, employee, store and sale date with a separator (null if a part is)."""
    parts = [F.col("customer_id"), F.col("employee_id"), F.col("store_id"), F.date_format("event_dt", "yyyy-MM-dd")]
    key = F.when(F.greatest(*[p.isNull().cast("int") for p in parts]) == 0, F.concat_ws(separator, *parts))
    return typed(spark, data_dir).select("source_system", "id", key.alias("transaction_key"))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase line per feed: earliest date, then smallest id as a number."""
    lines = typed(spark, data_dir).filter(F.col("customer_id").isNotNull())
    order = F.struct(F.col("event_dt"), *numeric_order("id"))
    first = F.min_by(F.struct("id", "event_dt", "batch_id"), order)
    return (lines.groupBy("source_system", F.col("customer_id").alias("customer_src_id"))
            .agg(first.alias("_f"))
            .select("source_system", "customer_src_id", "_f.id", "_f.event_dt", F.col("_f.batch_id").cast("int").alias("batch_id")))


def stack_role_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, employee (card) and customer address tuples of all lines as one distinct list."""
    lines = typed(spark, data_dir)
    card = F.col("source_system") != CASH_SYSTEM
    roles = F.array(
        F.struct(F.lit("store").alias("address_role"), F.col("store_address_id").alias("address_src_id"),
                 F.col("store_address").alias("street"), F.col("store_city_id").alias("city_src_id")),
        F.struct(F.lit("employee").alias("address_role"), F.when(card, F.col("employee_address_id")).alias("address_src_id"),
                 F.col("employee_address").alias("street"), F.col("employee_city_id").alias("city_src_id")),
        F.struct(F.lit("customer").alias("address_role"), F.col("customer_address_id").alias("address_src_id"),
                 F.col("customer_address").alias("street"), F.col("customer_city_id").alias("city_src_id")),
    )
    return (lines.select("source_system", F.inline(roles)).filter(F.col("address_src_id").isNotNull())
            .distinct())


def split_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets (feed, transaction id) whose lines arrived in more than one load."""
    lines = typed(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    return (lines.groupBy("source_system", "transaction_id")
            .agg(F.count_distinct("batch_id").cast("int").alias("loads"),
                 F.min("batch_id").cast("int").alias("first_batch"), F.max("batch_id").cast("int").alias("last_batch"),
                 F.count("*").cast("long").alias("lines"))
            .filter(F.col("loads") > 1))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys as the load-by-load refresh gives them: members of each load numbered after
    the highest existing key in natural order, so numbering by (first load, natural key) is the same."""
    members = (typed(spark, data_dir).filter(F.col("customer_id").isNotNull())
               .groupBy("source_system", F.col("customer_id").alias("customer_src_id"))
               .agg(F.min("batch_id").cast("int").alias("first_batch")))
    order = [F.col("first_batch"), F.col("source_system"), *numeric_order("customer_src_id")]
    return number_in_order(members, order, 0, "surrogate_key").select(
        "source_system", "customer_src_id", "surrogate_key", "first_batch")



def csv_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both feeds as CSV, one folder per feed and load, and returns what reads back."""
    from tessera.sources.csv import csv_feed_export as export, csv_feed_scan as scan
    from tessera.session import scratch_folder

    prepare(spark)
    root = scratch_folder(spark, "feed-export")
    parts = []
    for feed in FEEDS:
        folders = export(read_feed(spark, data_dir, feed), feed, root)
        parts.append(align_feed(scan(spark, folders, feed), feed))
    return union_feeds(*parts).drop("source_entity").select("source_system", "id", "batch_id",
                                                             *[c for c in CONFORMED_TEXT])
