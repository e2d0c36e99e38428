"""Small hand-made feed rows for behaviour tests.

Every name, address and e-mail here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schema import CARD_COLUMNS, CASH_COLUMNS

_CARD_DEFAULTS = {
    "product_id": "7", "store_id": "1", "date": "2017-03-10", "quantity": "2", "revenue": "20.00",
    "regular_price": "11.00", "cost": "4.00", "profit": "12.00", "product_name": "Test kettle",
    "category_id": "3", "category_name": "test kitchen", "promotion_id": "14", "promotion_name": "test deal",
    "store_name": "Test Corner", "store_address_id": "1", "store_city": "Leeds", "employee_id": "2",
    "employee_surname": "Tester", "employee_gender": "F", "employee_birth": "1980-02-03",
    "employee_email": "tester@example.com", "employee_address_id": "2", "employee_address": "2 Made-up Road",
    "employee_city_id": "105", "employee_city": "Leeds", "customer_id": "10", "customer_firstname": "Ann",
    "customer_surname": "Example", "customer_gender": "F", "customer_birth": "1990-05-06",
    "customer_email": "a@example.com", "customer_address_id": "10", "customer_address": "10 Sample Street",
    "customer_city_id": "105", "customer_city": "Leeds", "payment_method_id": "1", "payment_method": "Visa",
    "transaction_id": "10212017-03-10",
}

_CASH_DEFAULTS = {
    "product_id": "7", "store_id": "1", "day": "2017-03-10", "quantity": "1", "revenue": "10.00",
    "regular_price": "11.00", "cost": "4.00", "amount": "6.00", "product_name": "Test kettle",
    "category_id": "3", "category": "test kitchen", "promotion_id": "14", "promotion": "test deal",
    "store": "Cash Corner", "store_address_id": "1", "store_address": "1 Market Lane", "store_city_id": "5",
    "store_city": "Leeds", "employee_id": "2", "employee_firstname": "Bo", "employee_secondname": "Teller",
    "employee_birth": "1985-01-01", "employee_city_id": "5", "employee_city": "Leeds", "customer_id": "20",
    "customer_firstname": "Cy", "customer_surname": "Sample", "customer_gender": "M",
    "customer_birth": "1970-07-07", "customer_email": "c@example.com", "customer_address_id": "20",
    "customer_address": "20 Sample Street", "customer_city_id": "5", "customer_city": "Leeds",
    "payment_method_id": "4", "payment": "Cash", "transaction_id": "20212017-03-10",
}


def card(id: str, batch: int, **values) -> dict:
    return {**_CARD_DEFAULTS, "id": id, "batch_id": batch, **values}


def cash(id: str, batch: int, **values) -> dict:
    return {**_CASH_DEFAULTS, "id": id, "batch_id": batch, **values}


def frame(spark: SparkSession, rows: list[dict], feed: str) -> DataFrame:
    columns = CARD_COLUMNS if feed == "card" else CASH_COLUMNS
    schema = ", ".join(f"{c} string" for c in columns) + ", batch_id int"
    return spark.createDataFrame([tuple(r.get(c) for c in columns) + (r["batch_id"],) for r in rows], schema)


def deliveries(spark: SparkSession, card_rows: list[dict], cash_rows: list[dict]):
    from pyspark.sql import functions as F

    card_df, cash_df = frame(spark, card_rows, "card"), frame(spark, cash_rows, "cash")

    def load(batch: int):
        return {"card": card_df.filter(F.col("batch_id") == batch), "cash": cash_df.filter(F.col("batch_id") == batch)}
    return load
