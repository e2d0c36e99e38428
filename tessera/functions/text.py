"""Text cleaning expressions for feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schema import UNKNOWN_TEXT

# A plain decimal number: optional minus, digits, optional point followed by digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value without leading and trailing blanks."""
    return F.trim(_col(c))


def canonical_id(c: str | Column) -> Column:
    """Canonical text of an id: trimmed, whole numbers without leading zeros, blank as null.

    '007' and '7' become the same member; text that is not a whole number is kept trimmed.
    """
    t = trimmed(c)
    # Few ids start with a zero, so most need no pattern.
    number = F.regexp_replace(t, r"^(-?)0+(?=[0-9]+$)", "$1")
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(t.startswith("0") | t.startswith("-0"), F.when(number == "-0", F.lit("0")).otherwise(number))
        .otherwise(t)
    )


def is_plain_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number ('12.50', '-3'), false otherwise."""
    return F.coalesce(trimmed(c).rlike(PLAIN_NUMBER), F.lit(False))


def or_unknown(c: str | Column) -> Column:
    """The value, or the text sentinel when it is null."""
    return F.coalesce(_col(c), F.lit(UNKNOWN_TEXT))


def numeric_order(c: str | Column) -> list[Column]:
    """Sort expressions that order id text as numbers first (2 before 10), then as text."""
    x = _col(c)
    return [F.when(x.rlike(r"^-?[0-9]+$"), 0).otherwise(1), x.try_cast("decimal(38,0)"), x]
