"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: str | Column) -> Column:
    """A trimmed yyyy-MM-dd text as a date; null when the text is not a real date ('2018-02-30')."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_key(c: str | Column) -> Column:
    """The integer yyyymmdd key of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: str | Column) -> Column:
    """The first day of the date's month."""
    d = F.col(c) if isinstance(c, str) else c
    return F.trunc(d, "month")
