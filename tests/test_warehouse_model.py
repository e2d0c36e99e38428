"""The Spark refresh against a brute-force model of the same load-by-load rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.feed_sql import TYPED_LINES_SQL
from tessera.plans.warehouse import RetailWarehouse
from tessera.schema import RETAIL_LOADS
from warehouse_model import Model


def _model(con):
    cur = con.execute(TYPED_LINES_SQL)
    cols = [d[0] for d in cur.description]
    lines = [dict(zip(cols, r)) for r in cur.fetchall()]
    m = Model()
    for batch, load_date in RETAIL_LOADS:
        m.load([r for r in lines if r["batch_id"] == batch], batch, load_date)
    return m


def _rows(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def built(request, spark, data_root, duck_views):
    folder = f"{data_root}/{request.param}"
    return RetailWarehouse(spark, folder), _model(duck_views(folder))


def test_insert_only_dimensions(built):
    w, m = built
    pm = w.table("core_payment_methods").filter("payment_method_id != -1")
    assert _rows(pm, "source_system", "payment_method_src_id", "payment_method", "ta_insert_dt") == {
        (k[0], k[1], v["payment_method"], v["ins"]) for k, v in m.payment.items()}
    cats = w.table("core_categories").filter("category_id != -1")
    assert _rows(cats, "source_system", "category_src_id", "category_name", "ta_insert_dt") == {
        (k[0], k[1], v["category_name"], v["ins"]) for k, v in m.categories.items()}
    prods = w.table("core_products").filter("product_id != -1").alias("p").join(
        w.table("core_categories").alias("c"), F.col("p.category_id") == F.col("c.category_id"), "left")
    got = _rows(prods, "p.source_system", "p.product_src_id", "p.product_name", "p.category_src_id",
                F.when(F.col("p.category_id") == -1, None).otherwise(F.col("c.category_src_id")), "p.ta_insert_dt")
    assert got == {(k[0], k[1], v["product_name"], v["category_src_id"], v["category"][1] if v["category"] else None,
                    v["ins"]) for k, v in m.products.items()}


def test_type1_promotions(built):
    w, m = built
    pr = w.table("core_promotions").filter("promotion_id != -1")
    assert _rows(pr, "source_system", "promotion_src_id", "promotion_name", "ta_insert_dt", "ta_update_dt") == {
        (k[0], k[1], v["promotion_name"], v["ins"], v["upd"]) for k, v in m.promotions.items()}


def test_cities_and_addresses(built):
    w, m = built
    assert _rows(w.table("city_crosswalk"), "source_system", "city_src_id", "city_name", "ta_insert_dt") == {
        (k[0], k[1], v["city_name"], v["ins"]) for k, v in m.crosswalk.items()}
    cities = w.table("core_cities").filter("city_id != -1")
    assert _rows(cities, "city_name", "ta_insert_dt") == {(k, v["ins"]) for k, v in m.cities.items()}
    addr = w.table("core_addresses").filter("address_id != -1")
    got = _rows(addr, "source_system", "address_role", "address_src_id", "street_address", "city_name",
                F.col("city_id") != -1, "ta_insert_dt")
    assert got == {(k[0], k[1], k[2], v["street_address"], v["city_name"], v["city"] is not None, v["ins"])
                   for k, v in m.addresses.items()}


def test_employees_and_stores(built):
    w, m = built
    emp = w.table("core_employees").filter("employee_id != -1")
    got = _rows(emp, "source_system", "employee_src_id", "first_name", "last_name", "birth_date", "gender", "email",
                "address_src_id", F.col("address_id") != -1, "ta_insert_dt")
    assert got == {(k[0], k[1], v["first_name"], v["last_name"], v["birth_date"], v["gender"], v["email"],
                    v["address_src_id"], v["address"] is not None, v["ins"]) for k, v in m.employees.items()}
    st = w.table("core_stores").filter("store_id != -1")
    got = _rows(st, "source_system", "store_src_id", "store_name", "address_src_id", F.col("address_id") != -1,
                "ta_insert_dt")
    assert got == {(k[0], k[1], v["store_name"], v["address_src_id"], v["address"] is not None, v["ins"])
                   for k, v in m.stores.items()}


def test_customer_history(built):
    w, m = built
    cust = w.table("core_customers").filter("customer_id != -1")
    got = _rows(cust, "source_system", "customer_src_id", "start_dt", "end_dt", "is_active", "first_name",
                "last_name", "birth_date", "gender", "email", "address_src_id", F.col("address_id") != -1,
                "ta_insert_dt")
    want = {(k[0], k[1], v["start_dt"], v["end_dt"], v["is_active"], v["first_name"], v["last_name"],
             v["birth_date"], v["gender"], v["email"], v["address_src_id"], v["address"] is not None, v["ins"])
            for k, vs in m.customers.items() for v in vs}
    assert got == want
    # One durable id per key, one open version per key.
    per_key = cust.groupBy("source_system", "customer_src_id").agg(
        F.countDistinct("customer_id").alias("ids"), F.sum(F.col("is_active").cast("int")).alias("open"))
    assert per_key.filter("ids != 1 or open != 1").count() == 0


def test_fact_keys_and_mart(built):
    w, m = built
    core = w.table("core_sales")
    assert core.count() == len(m.facts)
    prods = w.table("core_products").select("product_id", "source_system", "product_src_id")
    got = _rows(core.join(prods, ["product_id", "source_system"], "left"), "source_system", "source_row_id",
                "batch_id", "product_src_id")
    assert got == {(f["source_system"], f["source_row_id"], f["batch_id"],
                    f["product"][1] if f["product"] else None) for f in m.facts}
    mart = w.table("mart_sales")
    assert mart.count() == core.count()
    assert mart.agg(F.sum("sale_revenue")).first()[0] == core.agg(F.sum("sale_revenue")).first()[0]
    versions = w.table("mart_customers").filter("customer_surr_id != -1").count()
    assert versions == sum(len(v) for v in m.customers.values())
