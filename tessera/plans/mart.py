"""Loaders of the star-schema mart, one function per table and load.

The mart has its own key space: ``<x>_surr_id`` is new and ``<x>_src_id`` holds the core
surrogate as text. Members reach the mart in the load they reach the core; dimensions are
flattened with their parents (product with category, stores, employees and customers with
address and city).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import date_key
from tessera.functions.ratios import safe_divide
from tessera.operators.lookups import address_struct, anti_join_new_keys, flatten_hierarchy, resolve_parent_keys
from tessera.operators.keys import unknown_member
from tessera.operators.members import kept, merge_scd1, number_new_members
from tessera.plans.layout import LoadContext
from tessera.plans.tables import schema_of, table_ddl
from tessera.schema import CORE_SYSTEM, UNKNOWN_KEY, UNKNOWN_TEXT

def _unknown() -> Column:
    return F.lit(UNKNOWN_KEY).cast("long")

def _lit_date(d) -> Column:
    return F.lit(d).cast("date")

def _start(ctx: LoadContext, table: str) -> DataFrame:
    prev = ctx.before(table)
    return prev if prev is not None else unknown_member(ctx.spark, schema_of(table_ddl(table)))

def _known(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key) != UNKNOWN_KEY)

def _publish_members(ctx: LoadContext, table: str, surr: str, src: str, members: DataFrame,
                     entity: str, order_col: str, current: DataFrame | None = None) -> int:
    """Inserts core members whose source id is not in the mart yet; returns how many."""
    changed = current is not None or ctx.previous is None
    current = current if current is not None else _start(ctx, table)
    cols = schema_of(table_ddl(table)).fieldNames()
    audit = {"source_system": F.lit(CORE_SYSTEM), "source_entity": F.lit(entity),
             "ta_insert_dt": _lit_date(ctx.load_date), "ta_update_dt": _lit_date(ctx.load_date)}
    with kept(anti_join_new_keys(members, current, [src])) as candidates:
        new, n = number_new_members(candidates, current, surr, [F.col(order_col)], ctx.numbered_before(table), [src])
        rows = new.select(*[audit[c].alias(c) if c in audit else F.col(c) for c in cols])
        if n:
            ctx.publish(table, current.select(*cols).unionByName(rows))
        elif changed:
            ctx.publish(table, current)
        else:
            ctx.keep(table)
    return n

def _with_address(df: DataFrame, ctx: LoadContext) -> DataFrame:
    """Flattens a member's core address and city; unresolved parts become 'n. a.' and -1."""
    return flatten_hierarchy(df, ctx.after("core_addresses"), "address_id", "address_id", {
        "address_id": ("address_id", UNKNOWN_KEY), "street_address": ("street_address", UNKNOWN_TEXT),
        "city_id": ("city_id", UNKNOWN_KEY), "city_name": ("city_name", UNKNOWN_TEXT)})


def mart_payment_methods(ctx: LoadContext) -> int:
    members = _known(ctx.after("core_payment_methods"), "payment_method_id").select(
        F.col("payment_method_id").alias("_core_id"),
        F.col("payment_method_id").cast("string").alias("payment_method_src_id"), "payment_method")
    return _publish_members(ctx, "mart_payment_methods", "payment_method_surr_id", "payment_method_src_id",
                            members, "ce_payment_methods", "_core_id")

def mart_promotions(ctx: LoadContext) -> tuple[int, int]:
    """New promotions are inserted; a renamed one takes the new name and this load's update date."""
    table = "mart_promotions"
    members = _known(ctx.after("core_promotions"), "promotion_id").select(
        F.col("promotion_id").alias("_core_id"), F.col("promotion_id").cast("string").alias("promotion_src_id"),
        "promotion_name")
    current, updated = merge_scd1(_start(ctx, table), members.select("promotion_src_id", "promotion_name"),
                                  ["promotion_src_id"], ["promotion_name"], ctx.load_date)
    inserted = _publish_members(ctx, table, "promotion_surr_id", "promotion_src_id", members, "ce_promotions",
                                "_core_id", current=current if updated else None)
    return inserted, updated


def mart_products(ctx: LoadContext) -> int:
    members = flatten_hierarchy(_known(ctx.after("core_products"), "product_id"), ctx.after("core_categories"),
                                "category_id", "category_id", {"category_id": ("category_id", UNKNOWN_KEY),
                                                               "category_name": ("category_name", UNKNOWN_TEXT)})
    members = members.select(F.col("product_id").alias("_core_id"),
                             F.col("product_id").cast("string").alias("product_src_id"), "product_name",
                             "category_id", "category_name")
    return _publish_members(ctx, "mart_products", "product_surr_id", "product_src_id", members,
                            "ce_products, ce_categories", "_core_id")


def mart_stores(ctx: LoadContext) -> int:
    members = _with_address(_known(ctx.after("core_stores"), "store_id"), ctx).select(
        F.col("store_id").alias("_core_id"), F.col("store_id").cast("string").alias("store_src_id"), "store_name",
        "address_id", "city_id", address_struct("street_address", "city_name").alias("address"))
    return _publish_members(ctx, "mart_stores", "store_surr_id", "store_src_id", members,
                            "ce_stores, ce_addresses, ce_cities", "_core_id")


def mart_employees(ctx: LoadContext) -> int:
    members = _with_address(_known(ctx.after("core_employees"), "employee_id"), ctx).select(
        F.col("employee_id").alias("_core_id"), F.col("employee_id").cast("string").alias("employee_src_id"),
        "first_name", "last_name", "birth_date", "gender", "email", "address_id", "street_address", "city_id",
        "city_name")
    return _publish_members(ctx, "mart_employees", "employee_surr_id", "employee_src_id", members,
                            "ce_employees, ce_addresses, ce_cities", "_core_id")

def mart_customers(ctx: LoadContext) -> int:
    """Mirrors every core customer version, each with its own stable surrogate.

    Existing versions keep their surrogate and take the core's end date and flag; new
    versions are numbered after the highest surrogate. Returns inserted plus updated rows.
    One join of the core versions with the previous mart rows tells kept, updated and new
    versions apart; it is kept for the step, since the counts and the write all read it.
    """
    table = "mart_customers"
    keys = ["customer_src_id", "start_dt"]
    cols = schema_of(table_ddl(table)).fieldNames()
    versions = _with_address(_known(ctx.after("core_customers"), "customer_id"), ctx).select(
        F.col("customer_id").alias("_core_id"), F.col("customer_id").cast("string").alias("customer_src_id"),
        "start_dt", "end_dt", "is_active", "first_name", "last_name", "birth_date", "gender", "email",
        "address_id", "street_address", "city_id", "city_name",
        F.lit(CORE_SYSTEM).alias("source_system"),
        F.lit("ce_customers_scd, ce_addresses, ce_cities").alias("source_entity"))
    previous = _start(ctx, table)
    joined = versions.join(previous.select(*keys, "customer_surr_id", F.col("end_dt").alias("_old_end"),
                                           F.col("is_active").alias("_old_active")), keys, "left")
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_new = F.col("customer_surr_id").isNull()
        changed = ~F.col("end_dt").eqNullSafe(F.col("_old_end")) | ~F.col("is_active").eqNullSafe(F.col("_old_active"))
        counts = joined.agg(F.sum(F.when(is_new, 1).otherwise(0)).alias("new"),
                            F.sum(F.when(~is_new & changed, 1).otherwise(0)).alias("updated")).first()
        n, updated = int(counts["new"] or 0), int(counts["updated"] or 0)
        state = previous.filter(F.col("customer_surr_id") == UNKNOWN_KEY).select(*cols).unionByName(
            joined.filter(~is_new).select(*cols))
        if n:
            new, _ = number_new_members(joined.filter(is_new).drop("customer_surr_id"), previous, "customer_surr_id",
                                        [F.col("_core_id"), F.col("start_dt")], ctx.numbered_before(table), keys)
            state = state.unionByName(new.select(*cols))
        ctx.publish(table, state)
    finally:
        joined.unpersist()
    return n + updated


def mart_sales(ctx: LoadContext) -> int:
    """Re-keys this load's core lines to mart surrogates and adds the date key and ratios.

    Each surrogate is the mart row whose source id is the line's core id; the customer is the
    mart version active after this load.
    """
    facts = ctx.wh.read_facts("core_sales", [ctx.batch])
    lookups = {}
    for table, core_col, surr, only_active in (
            ("mart_products", "product_id", "product_surr_id", False),
            ("mart_customers", "customer_id", "customer_surr_id", True),
            ("mart_stores", "store_id", "store_surr_id", False),
            ("mart_employees", "employee_id", "employee_surr_id", False),
            ("mart_promotions", "promotion_id", "promotion_surr_id", False),
            ("mart_payment_methods", "payment_method_id", "payment_method_surr_id", False)):
        dim = ctx.after(table)
        if only_active:
            dim = dim.filter(F.col("is_active"))
        facts = facts.withColumn(f"_t_{core_col}", F.col(core_col).cast("string"))
        lookups[surr] = (dim, {f"_t_{core_col}": core_col.replace("_id", "_src_id")}, surr)
    facts = resolve_parent_keys(facts, lookups)
    r, c, a = F.col("sale_revenue"), F.col("sale_cost"), F.col("sale_amount")
    out = facts.select(
        "source_system", "source_row_id", "batch_id", "event_month",
        "product_surr_id", "customer_surr_id", "store_surr_id", "employee_surr_id", "promotion_surr_id",
        "payment_method_surr_id",
        "sale_transaction_id", date_key("event_dt").alias("event_dt"), "sale_quantity", "sale_revenue",
        "sale_regular_price", "sale_cost", "sale_amount",
        safe_divide(safe_divide(r, c), r).alias("sale_profit_margin"),
        (safe_divide(a, c) * F.lit(100.0)).alias("sale_return_of_investment"),
        safe_divide(a, r).alias("sale_gross_margin"),
        F.col("ta_insert_dt"), F.col("ta_insert_dt").alias("ta_update_dt"),
    )
    return ctx.wh.write_facts("mart_sales", ctx.batch, out)
