"""Column expressions: built-in Spark functions only, so they stay in generated code."""

from tessera.functions.text import (
    canonical_id,
    is_plain_number,
    numeric_order,
    or_unknown,
    trimmed,
)
from tessera.functions.dates import date_key, month_start, strict_date
from tessera.functions.ratios import safe_divide, sale_ratio_columns
from tessera.functions.bins import equal_width_bin

__all__ = [
    "canonical_id",
    "date_key",
    "equal_width_bin",
    "is_plain_number",
    "month_start",
    "numeric_order",
    "or_unknown",
    "safe_divide",
    "sale_ratio_columns",
    "strict_date",
    "trimmed",
]
