"""Per-line ratios of the sales fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column) -> Column:
    """num / den in double, null when the divisor is 0 or null or an operand is null."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def sale_ratio_columns(revenue: str, cost: str, profit: str) -> dict[str, Column]:
    """Margin (revenue / cost) / revenue, ROI profit / unit cost x 100, gross margin profit / revenue."""
    r, c, p = F.col(revenue), F.col(cost), F.col(profit)
    return {
        "margin": safe_divide(safe_divide(r, c), r),
        "roi": safe_divide(p, c) * F.lit(100.0),
        "gross_margin": safe_divide(p, r),
    }
