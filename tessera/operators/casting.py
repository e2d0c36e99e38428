"""Typing staged text and the row contract of the typed warehouse.

Every test is a built-in expression, so casting and the reasons for a rejection are
computed in one projection; accepted and rejected lines are two filters of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import strict_date
from tessera.functions.text import canonical_id, is_plain_number
from tessera.schema import CONFORMED_TEXT, ID_COLUMNS, MEASURE_COLUMNS, MONEY_COLUMNS

MONEY_TYPE = "decimal(18,2)"

TYPED_TEXT = [c for c in CONFORMED_TEXT if c not in MEASURE_COLUMNS and c != "date"]

TYPED_COLUMNS = (
    ["source_system", "id", "batch_id", "event_dt", "quantity"]
    + MONEY_COLUMNS
    + TYPED_TEXT
)


def _quantity(c: str) -> Column:
    """The whole number nearest to a plain number, half away from zero: its first decimal decides."""
    t = F.trim(F.col(c))
    whole = F.regexp_extract(t, r"^-?([0-9]+)", 1).try_cast("decimal(38,0)")
    up = F.when(F.regexp_extract(t, r"\.([0-9])", 1) >= "5", 1).otherwise(0)
    return F.when(is_plain_number(c), (whole + up) * F.when(t.startswith("-"), -1).otherwise(1)).try_cast("int")


def _money(c: str) -> Column:
    return F.trim(F.col(c)).try_cast(MONEY_TYPE)


def cast_reasons(staged: DataFrame) -> list[Column]:
    """Per staged line, one nullable 'column:cast' text per failing value."""
    reasons = [F.when(strict_date("date").isNull(), F.lit("date:cast"))]
    for c in MEASURE_COLUMNS:
        typed = _quantity(c) if c == "quantity" else _money(c)
        bad = F.col(c).isNotNull() & (~is_plain_number(c) | typed.isNull())
        reasons.append(F.when(bad, F.lit(f"{c}:cast")))
    return reasons


def _listed(reasons: list[Column]) -> Column:
    """The reasons that apply to a line, as a sorted array.

    Nearly all lines have none. They are told by one text, as Spark generates code for it;
    a function over an array's elements is interpreted, with every test in it."""
    text = F.concat_ws(",", *reasons)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.sort_array(F.split(text, ",")))


def with_cast_reasons(staged: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted list of cast failures, empty when the line can be typed."""
    return staged.withColumn("reasons", _listed(cast_reasons(staged)))


def typed_lines(checked: DataFrame) -> DataFrame:
    """The accepted lines of ``with_cast_reasons`` with canonical ids, dates, integer quantity and money."""
    cols = []
    for c in TYPED_COLUMNS:
        if c == "event_dt":
            cols.append(strict_date("date").alias("event_dt"))
        elif c == "quantity":
            cols.append(_quantity("quantity").alias("quantity"))
        elif c in MONEY_COLUMNS:
            cols.append(_money(c).alias(c))
        elif c in ID_COLUMNS:
            cols.append(canonical_id(c).alias(c))
        else:
            cols.append(F.col(c))
    return checked.filter(F.size("reasons") == 0).select(*cols)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The quarantined lines of ``with_cast_reasons``: staged text plus the failing columns."""
    return checked.filter(F.size("reasons") > 0)


def cast_staged_columns(staged: DataFrame) -> DataFrame:
    """Typed lines of staged text; lines whose text cannot be cast are left out."""
    return typed_lines(with_cast_reasons(staged))


# Length limits of the typed warehouse, in characters.
LENGTH_LIMITS = {
    "customer_firstname": 25, "customer_surname": 25, "employee_firstname": 25, "employee_surname": 25,
    "customer_city": 25, "employee_city": 25, "store_city": 25,
    "customer_gender": 5, "employee_gender": 5,
    "payment_method": 10,
    "customer_email": 50, "employee_email": 50,
    "customer_address": 50, "employee_address": 50, "store_address": 50,
    "product_name": 50, "category_name": 50, "promotion_name": 50, "store_name": 50,
    "product_id": 10, "store_id": 10, "category_id": 10, "promotion_id": 10, "employee_id": 10,
    "customer_id": 10, "store_address_id": 10, "employee_address_id": 10, "customer_address_id": 10,
    "store_city_id": 10, "employee_city_id": 10, "customer_city_id": 10, "payment_method_id": 10,
}


def row_contract_violations(staged: DataFrame) -> DataFrame:
    """Staged lines the typed warehouse would refuse, with every reason, sorted, as ``reasons``.

    Reasons are 'column:cast' for values that cannot be typed and 'column:length' for text
    longer than its column allows; nulls never violate a length.
    """
    checks = cast_reasons(staged) + [
        F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}:length")) for c, n in LENGTH_LIMITS.items()
    ]
    return staged.withColumn("reasons", _listed(checks)).filter(F.size("reasons") > 0)
