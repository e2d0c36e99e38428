"""Fixed shapes of the sale feeds and the sentinels of the warehouse.

The two feeds arrive as all-text files whose columns are bound by position,
so their column lists are part of the interface and are stated here once.
"""

from __future__ import annotations

import datetime as _dt

# Card feed columns, in file order (39 text columns).
CARD_COLUMNS = [
    "id", "product_id", "store_id", "date", "quantity", "revenue", "regular_price", "cost", "profit",
    "product_name", "category_id", "category_name", "promotion_id", "promotion_name",
    "store_name", "store_address_id", "store_city",
    "employee_id", "employee_surname", "employee_gender", "employee_birth", "employee_email",
    "employee_address_id", "employee_address", "employee_city_id", "employee_city",
    "customer_id", "customer_firstname", "customer_surname", "customer_gender", "customer_birth",
    "customer_email", "customer_address_id", "customer_address", "customer_city_id", "customer_city",
    "payment_method_id", "payment_method", "transaction_id",
]

# Cash feed columns, in file order (38 text columns).
CASH_COLUMNS = [
    "id", "product_id", "store_id", "day", "quantity", "revenue", "regular_price", "cost", "amount",
    "product_name", "category_id", "category", "promotion_id", "promotion",
    "store", "store_address_id", "store_address", "store_city_id", "store_city",
    "employee_id", "employee_firstname", "employee_secondname", "employee_birth",
    "employee_city_id", "employee_city",
    "customer_id", "customer_firstname", "customer_surname", "customer_gender", "customer_birth",
    "customer_email", "customer_address_id", "customer_address", "customer_city_id", "customer_city",
    "payment_method_id", "payment", "transaction_id",
]

# Cash names that take the card name when the feeds are aligned.
CASH_TO_CARD = {
    "day": "date",
    "amount": "profit",
    "category": "category_name",
    "promotion": "promotion_name",
    "store": "store_name",
    "employee_secondname": "employee_surname",
    "payment": "payment_method",
}

# Columns only the cash feed has; they follow the card columns in the aligned shape.
CASH_ONLY = ["store_address", "store_city_id", "employee_firstname"]

# The aligned text columns (card names, then cash-only columns), without the id.
CONFORMED_TEXT = [c for c in CARD_COLUMNS if c != "id"] + CASH_ONLY

CARD_SYSTEM = "sa_card_sales"
CASH_SYSTEM = "sa_cash_sales"
CARD_ENTITY = "src_card_sales"
CASH_ENTITY = "src_cash_sales"

# Feed description: source system, source entity, file column list.
FEEDS = {
    "card": (CARD_SYSTEM, CARD_ENTITY, CARD_COLUMNS),
    "cash": (CASH_SYSTEM, CASH_ENTITY, CASH_COLUMNS),
}

# Id columns that are canonicalised when typed ('007' -> '7').
ID_COLUMNS = [
    "product_id", "store_id", "category_id", "promotion_id", "employee_id", "customer_id",
    "store_address_id", "employee_address_id", "customer_address_id",
    "store_city_id", "employee_city_id", "customer_city_id", "payment_method_id",
]

# Measures typed from text: quantity becomes an int, the rest money.
MONEY_COLUMNS = ["revenue", "regular_price", "cost", "profit"]
MEASURE_COLUMNS = ["quantity"] + MONEY_COLUMNS

# Sentinels shared by every layer.
UNKNOWN_KEY = -1
UNKNOWN_TEXT = "n. a."
LOW_DATE = _dt.date(1900, 1, 1)
OPEN_END = _dt.date(9999, 12, 31)
MANUAL_SOURCE = "MANUAL"

# Lineage tags of the core and mart layers.
CORE_SYSTEM = "bl_3nf"
CONTROL_SYSTEM = "bl_cl"
MART_SYSTEM = "bl_dm"

# First validity date of a new customer version.
INITIAL_START = _dt.date(2017, 1, 1)

# The retail schedule: load (batch) id and the date the load ran.
RETAIL_LOADS = [
    (1, _dt.date(2017, 7, 1)),
    (2, _dt.date(2018, 1, 1)),
    (3, _dt.date(2018, 7, 1)),
    (4, _dt.date(2019, 1, 3)),
]
