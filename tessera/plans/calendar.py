"""The date dimension: twenty calendar attributes per day and holiday flags.

Weeks are ISO weeks ending on Sunday and the fiscal year starts in January, so fiscal day
numbers equal calendar ones. Days are generated with ``spark.range`` (one row per day,
split across tasks); the holiday list is a small fixed table joined by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_key


def build_calendar(spark: SparkSession, start: _dt.date, end: _dt.date, holidays: DataFrame | None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = F.col("date_date")
    base = spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_date"))
    if holidays is not None:
        flags = holidays.select(F.col("holiday_date").cast("date").alias("date_date"),
                                F.lit(True).alias("_holiday")).distinct()
        base = base.join(F.broadcast(flags), "date_date", "left")
    else:
        base = base.withColumn("_holiday", F.lit(None).cast("boolean"))
    return base.select(
        date_key(d).alias("date_id"),
        d,
        F.date_format(d, "d MMMM yyyy").alias("date_full_date_description"),
        F.date_format(d, "EEEE").alias("date_day_of_week"),
        F.dayofmonth(d).alias("date_day_number_in_calendar_month"),
        F.dayofyear(d).alias("date_day_number_in_calendar_year"),
        F.dayofmonth(d).alias("date_day_number_in_fiscal_month"),
        F.dayofyear(d).alias("date_day_number_in_fiscal_year"),
        F.last_day(d).alias("date_last_day_in_month"),
        F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int")).alias("date_week_ending_date"),
        F.weekofyear(d).alias("date_week_number"),
        F.date_format(d, "MMMM").alias("date_month_name"),
        F.month(d).alias("date_month_number"),
        F.date_format(d, "yyyy-MM").alias("date_year_month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("date_quarter"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("date_year_quarter"),
        F.year(d).alias("date_year"),
        F.when(F.month(d) <= 6, F.lit("H1")).otherwise(F.lit("H2")).alias("date_half_year"),
        F.coalesce(F.col("_holiday"), F.lit(False)).alias("date_is_holiday"),
        (F.weekday(d) >= 5).alias("date_is_weekend"),
    )
