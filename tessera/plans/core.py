"""Loaders of the normalised core layer, one function per table and load.

Each loader reads this load's typed lines and the previous snapshots, writes the table's
next snapshot and returns the number of rows it inserted or changed. Members are keyed by
(source_system, canonical source id): the same id in the card and the cash feed is two
members. Only cities are merged across feeds, by exact name.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, strict_date
from tessera.functions.text import or_unknown
from tessera.operators.history import merge_scd2
from tessera.operators.keys import unknown_member
from tessera.operators.lookups import anti_join_new_keys, resolve_parent_key, resolve_parent_keys
from tessera.operators.members import kept, latest_per_key, merge_scd1, natural_order, number_new_members
from tessera.plans.layout import LoadContext
from tessera.plans.tables import schema_of, table_ddl
from tessera.schema import (
    CARD_ENTITY, CARD_SYSTEM, CASH_ENTITY, CONTROL_SYSTEM, INITIAL_START, LOW_DATE, OPEN_END, UNKNOWN_KEY,
    UNKNOWN_TEXT,
)

CUSTOMER_TRACKED = ["first_name", "last_name", "birth_date", "gender", "email", "address_src_id"]


def source_entity() -> Column:
    """The feed table a member came from."""
    return F.when(F.col("source_system") == CARD_SYSTEM, F.lit(CARD_ENTITY)).otherwise(F.lit(CASH_ENTITY))


def is_card() -> Column:
    return F.col("source_system") == CARD_SYSTEM


def _lit_date(d) -> Column:
    return F.lit(d).cast("date")


def _start(ctx: LoadContext, table: str) -> DataFrame:
    prev = ctx.before(table)
    return prev if prev is not None else unknown_member(ctx.spark, schema_of(table_ddl(table)))


def _insert_only(ctx: LoadContext, table: str, id_col: str, src_col: str, incoming: DataFrame,
                 columns: dict[str, Column], keys: list[str] | None = None,
                 order: list[Column] | None = None, current: DataFrame | None = None) -> int:
    """Appends unseen members, numbered in natural-key order, and publishes the snapshot."""
    keys = keys or ["source_system", src_col]
    changed = current is not None or ctx.previous is None
    current = current if current is not None else _start(ctx, table)
    cols = schema_of(table_ddl(table)).fieldNames()
    # The new members feed both the count and the write, so they are computed once.
    with kept(anti_join_new_keys(incoming, current, keys)) as candidates:
        new, n = number_new_members(candidates, current, id_col,
                                    order or natural_order("source_system", src_col), ctx.numbered_before(table), keys)
        rows = new.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in cols])
        if n:
            ctx.publish(table, current.select(*cols).unionByName(rows))
        elif changed:
            ctx.publish(table, current)
        else:
            ctx.keep(table)
    return n


def _audit(ctx: LoadContext) -> dict[str, Column]:
    return {"source_entity": source_entity(), "ta_insert_dt": _lit_date(ctx.load_date),
            "ta_update_dt": _lit_date(ctx.load_date)}


def core_payment_methods(ctx: LoadContext) -> int:
    """Insert-only payment methods: the name on the first load's latest line is kept."""
    incoming = latest_per_key(ctx.typed, ["source_system", "payment_method_id"],
                              {"payment_method": F.col("payment_method")}
                              ).withColumnRenamed("payment_method_id", "payment_method_src_id")
    return _insert_only(ctx, "core_payment_methods", "payment_method_id", "payment_method_src_id", incoming,
                        _audit(ctx))


def core_promotions(ctx: LoadContext) -> tuple[int, int]:
    """Type 1 promotions: new keys are inserted; a changed name is overwritten in place.

    Returns (inserted, updated); the surrogate and insert date of a renamed row stay.
    """
    table = "core_promotions"
    keys = ["source_system", "promotion_src_id"]
    incoming = latest_per_key(ctx.typed, ["source_system", "promotion_id"],
                              {"promotion_name": F.col("promotion_name")}
                              ).withColumnRenamed("promotion_id", "promotion_src_id")
    current, updated = merge_scd1(_start(ctx, table), incoming, keys, ["promotion_name"], ctx.load_date)
    inserted = _insert_only(ctx, table, "promotion_id", "promotion_src_id", incoming, _audit(ctx),
                            current=current if updated else None)
    return inserted, updated


def core_categories(ctx: LoadContext) -> int:
    """Insert-only categories; a null name becomes 'n. a.'."""
    incoming = latest_per_key(ctx.typed, ["source_system", "category_id"],
                              {"category_name": or_unknown("category_name")}
                              ).withColumnRenamed("category_id", "category_src_id")
    return _insert_only(ctx, "core_categories", "category_id", "category_src_id", incoming, _audit(ctx))


def core_products(ctx: LoadContext) -> int:
    """Insert-only products with their category key; later renames are ignored."""
    incoming = latest_per_key(ctx.typed, ["source_system", "product_id"],
                              {"product_name": or_unknown("product_name"), "category_src_id": F.col("category_id")}
                              ).withColumnRenamed("product_id", "product_src_id")
    incoming = resolve_parent_key(incoming, ctx.after("core_categories"),
                                  {"source_system": "source_system", "category_src_id": "category_src_id"},
                                  "category_id", "category_id")
    return _insert_only(ctx, "core_products", "product_id", "product_src_id", incoming, _audit(ctx))


def city_pairs(typed: DataFrame) -> DataFrame:
    """(source_system, city_src_id, city_name) of every city role on each line, with its line order."""
    roles = F.array(
        F.struct(F.col("customer_city_id").alias("city_src_id"), F.col("customer_city").alias("city_name"),
                 F.lit(3).alias("role_rank")),
        F.struct(F.col("employee_city_id").alias("city_src_id"), F.col("employee_city").alias("city_name"),
                 F.lit(2).alias("role_rank")),
        F.struct(F.col("store_city_id").alias("city_src_id"), F.col("store_city").alias("city_name"),
                 F.lit(1).alias("role_rank")),
    )
    return typed.select("source_system", "event_dt", "id", F.inline(roles)).filter(F.col("city_src_id").isNotNull())


def build_city_crosswalk(ctx: LoadContext) -> int:
    """One map row per (source_system, city_src_id); a map row never changes once made."""
    table = "city_crosswalk"
    incoming = latest_per_key(city_pairs(ctx.typed), ["source_system", "city_src_id"],
                              {"city_name": F.col("city_name")}, order=("event_dt", "id", "role_rank"))
    first = None if ctx.previous is not None else ctx.spark.createDataFrame([], schema_of(table_ddl(table)))
    return _insert_only(ctx, table, "map_id", "city_src_id", incoming,
                        {"source_entity": source_entity(), "ta_insert_dt": _lit_date(ctx.load_date)},
                        current=first)


def core_cities(ctx: LoadContext) -> int:
    """Cities merged across feeds by exact name; the source id is the name's smallest map id."""
    names = (ctx.after("city_crosswalk").filter(F.col("city_name").isNotNull())
             .groupBy("city_name").agg(F.min("map_id").alias("_first_map")))
    return _insert_only(
        ctx, "core_cities", "city_id", "city_src_id", names, {
            "city_src_id": F.col("_first_map").cast("string"),
            "source_system": F.lit(CONTROL_SYSTEM), "source_entity": F.lit("t_map_cities"),
            "ta_insert_dt": _lit_date(ctx.load_date), "ta_update_dt": _lit_date(ctx.load_date)},
        keys=["city_name"], order=[F.col("_first_map")])


def address_roles(typed: DataFrame) -> DataFrame:
    """Store, customer and (card only) employee addresses of each line, one row per role.

    Card stores carry no street or city. One scan of the lines yields all roles.
    """
    card = F.col("source_system") == CARD_SYSTEM
    roles = F.array(
        F.struct(F.lit("store").alias("address_role"), F.col("store_address_id").alias("address_src_id"),
                 F.when(card, F.lit(UNKNOWN_TEXT)).otherwise(F.col("store_address")).alias("street"),
                 F.when(card, F.lit(None).cast("string")).otherwise(F.col("store_city_id")).alias("city_src_id")),
        F.struct(F.lit("customer").alias("address_role"), F.col("customer_address_id").alias("address_src_id"),
                 F.col("customer_address").alias("street"), F.col("customer_city_id").alias("city_src_id")),
        F.struct(F.lit("employee").alias("address_role"),
                 F.when(card, F.col("employee_address_id")).alias("address_src_id"),
                 F.col("employee_address").alias("street"), F.col("employee_city_id").alias("city_src_id")),
    )
    return (typed.select("source_system", "event_dt", "id", F.inline(roles))
            .filter(F.col("address_src_id").isNotNull()))


def resolve_city(df: DataFrame, crosswalk: DataFrame, cities: DataFrame) -> DataFrame:
    """Adds city_name and city_id: source city id -> crosswalk name -> merged core city ('n. a.', -1)."""
    xw = crosswalk.select("source_system", "city_src_id", F.col("city_name").alias("_xw_name"))
    ct = cities.filter(F.col("city_id") != UNKNOWN_KEY).select(F.col("city_name").alias("_xw_name"),
                                                               F.col("city_id").alias("_city_id"))
    return (df.join(xw, ["source_system", "city_src_id"], "left").join(ct, "_xw_name", "left")
            .withColumn("city_name", F.coalesce("_xw_name", F.lit(UNKNOWN_TEXT)))
            .withColumn("city_id", F.coalesce("_city_id", F.lit(UNKNOWN_KEY).cast("long")))
            .drop("_xw_name", "_city_id"))


def core_addresses(ctx: LoadContext) -> int:
    """Insert-only addresses keyed by (source_system, role, source id), with their merged city."""
    keys = ["source_system", "address_role", "address_src_id"]
    incoming = latest_per_key(address_roles(ctx.typed), keys,
                              {"street_address": or_unknown("street"), "city_src_id": F.col("city_src_id")})
    incoming = resolve_city(incoming, ctx.after("city_crosswalk"), ctx.after("core_cities"))
    return _insert_only(ctx, "core_addresses", "address_id", "address_src_id", incoming, _audit(ctx), keys=keys,
                        order=[F.col("source_system"), F.col("address_role"),
                               *natural_order("source_system", "address_src_id")[1:]])


def with_address_key(ctx: LoadContext, df: DataFrame, role: str) -> DataFrame:
    """Adds address_id: the core address of (source_system, role, address_src_id), or -1."""
    addresses = ctx.after("core_addresses").filter(F.col("address_role") == role)
    return resolve_parent_key(df, addresses, {"source_system": "source_system", "address_src_id": "address_src_id"},
                              "address_id", "address_id")


def core_employees(ctx: LoadContext) -> int:
    """Insert-only employees; what a feed lacks is filled with 'n. a.' and 1900-01-01."""
    card = is_card()
    incoming = latest_per_key(ctx.typed, ["source_system", "employee_id"], {
        "first_name": F.when(card, F.lit(UNKNOWN_TEXT)).otherwise(or_unknown("employee_firstname")),
        "last_name": or_unknown("employee_surname"),
        "birth_date": F.coalesce(strict_date("employee_birth"), _lit_date(LOW_DATE)),
        "gender": F.when(card, or_unknown("employee_gender")).otherwise(F.lit(UNKNOWN_TEXT)),
        "email": F.when(card, or_unknown("employee_email")).otherwise(F.lit(UNKNOWN_TEXT)),
        "address_src_id": F.when(card, or_unknown("employee_address_id")).otherwise(F.lit(UNKNOWN_TEXT)),
    }).withColumnRenamed("employee_id", "employee_src_id")
    return _insert_only(ctx, "core_employees", "employee_id", "employee_src_id",
                        with_address_key(ctx, incoming, "employee"), _audit(ctx))


def core_stores(ctx: LoadContext) -> int:
    """Insert-only stores with their name and store address key."""
    incoming = latest_per_key(ctx.typed, ["source_system", "store_id"], {
        "store_name": or_unknown("store_name"), "address_src_id": F.col("store_address_id"),
    }).withColumnRenamed("store_id", "store_src_id")
    return _insert_only(ctx, "core_stores", "store_id", "store_src_id",
                        with_address_key(ctx, incoming, "store"), _audit(ctx))


def customer_values(typed: DataFrame) -> DataFrame:
    """Each customer's tracked values in a set of lines, from its latest line, defaults filled."""
    return latest_per_key(typed, ["source_system", "customer_id"], {
        "first_name": or_unknown("customer_firstname"),
        "last_name": or_unknown("customer_surname"),
        "birth_date": F.coalesce(strict_date("customer_birth"), _lit_date(LOW_DATE)),
        "gender": or_unknown("customer_gender"),
        "email": or_unknown("customer_email"),
        "address_src_id": or_unknown("customer_address_id"),
    }).withColumnRenamed("customer_id", "customer_src_id")


def core_customers(ctx: LoadContext) -> int:
    """Type 2 customers: new keys open a version, changed keys close theirs at the boundary.

    The boundary uses each customer's last sale date in loads processed before this one,
    kept in a small per-customer state table so no load rescans the history of lines.
    Returns rows written: a new key counts one, a change counts two (closed and opened).
    """
    keys = ["source_system", "customer_src_id"]
    # The load's customer values and the merged history are each used by several actions
    # (counts, the highest key, the write), so they are kept for the duration of the step.
    incoming = with_address_key(ctx, customer_values(ctx.typed), "customer").persist(StorageLevel.MEMORY_AND_DISK)
    history = _start(ctx, "core_customers")
    activity = ctx.before("customer_activity")
    closed, opened, n_changed = merge_scd2(history, incoming, activity, keys, CUSTOMER_TRACKED, "customer_id",
                                           ctx.load_date, {"address_id": F.col("address_id"),
                                                           "source_entity": source_entity()})
    state = None if opened is None and ctx.previous is not None else (
        closed if opened is None else closed.unionByName(opened))
    if state is not None:
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
    columns = {
        "start_dt": _lit_date(INITIAL_START), "end_dt": _lit_date(OPEN_END), "is_active": F.lit(True),
        "source_entity": source_entity(), "ta_insert_dt": _lit_date(ctx.load_date),
    }
    try:
        n_new = _insert_only(ctx, "core_customers", "customer_id", "customer_src_id", incoming, columns,
                             current=state)
    finally:
        incoming.unpersist()
        if state is not None:
            state.unpersist()
    # Last processed sale date per customer, for the boundaries of the next load.
    latest = ctx.typed.filter(F.col("customer_id").isNotNull()).groupBy(
        "source_system", F.col("customer_id").alias("customer_src_id")).agg(F.max("event_dt").alias("last_dt"))
    if activity is not None:
        latest = latest.unionByName(activity).groupBy(*keys).agg(F.max("last_dt").alias("last_dt"))
    ctx.publish("customer_activity", latest)
    return n_new + 2 * n_changed


def core_sales(ctx: LoadContext) -> int:
    """Appends this load's typed lines to the core fact with six resolved keys (-1 when unknown).

    Each key is the core member with the line's canonical source id in the same feed; the
    customer is the durable id of the customer's open version.
    """
    lookups = {}
    for table, key in (("core_products", "product_id"), ("core_stores", "store_id"),
                       ("core_employees", "employee_id"), ("core_promotions", "promotion_id"),
                       ("core_payment_methods", "payment_method_id")):
        lookups[f"_k_{key}"] = (ctx.after(table), {"source_system": "source_system", key: key.replace("_id", "_src_id")}, key)
    open_customers = ctx.after("core_customers").filter(F.col("is_active"))
    lookups["_k_customer_id"] = (open_customers, {"source_system": "source_system", "customer_id": "customer_src_id"},
                                 "customer_id")
    facts = resolve_parent_keys(ctx.typed, lookups)
    out = facts.select(
        "source_system", F.col("id").alias("source_row_id"), F.col("batch_id").cast("int"), "event_dt",
        month_start("event_dt").alias("event_month"), F.col("transaction_id").alias("sale_transaction_id"),
        F.col("quantity").alias("sale_quantity"), F.col("revenue").alias("sale_revenue"),
        F.col("regular_price").alias("sale_regular_price"), F.col("cost").alias("sale_cost"),
        F.col("profit").alias("sale_amount"),
        *[F.col(f"_k_{k}").alias(k) for k in
          ("product_id", "customer_id", "store_id", "employee_id", "promotion_id", "payment_method_id")],
        _lit_date(ctx.load_date).alias("ta_insert_dt"),
    )
    return ctx.wh.write_facts("core_sales", ctx.batch, out)
