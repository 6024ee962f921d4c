"""The business calendar (``dim_date``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import yyyymmdd

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2027-12-31"


def calendar_days(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Columns: date_id (yyyymmdd), date, day, month, month_name (full English),
    quarter (1-4), year, week, day_of_week (Sunday = 1) and day_name.

    ``week`` follows the relational convention of weeks starting on Monday,
    numbered 0 to 53, where week 1 is the first week with four or more days in
    the year: days before it are week 0 and the days of a final partial week
    that belongs to next year's first ISO week are week 53.  The table size is
    fixed by the date range, so joins may broadcast it.
    """
    dt.date.fromisoformat(start)
    dt.date.fromisoformat(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    d = F.col("date")
    iso_year = F.year(F.date_add(d, F.lit(3) - F.weekday(d)))
    week = (F.when(iso_year < F.year(d), F.lit(0))
            .when(iso_year > F.year(d), F.lit(53))
            .otherwise(F.weekofyear(d)))
    return days.select(
        yyyymmdd(d).alias("date_id"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        week.cast("int").alias("week"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def iso_calendar(sales: DataFrame, start: str = "2025-01-01", end: str = "2026-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``, widened to every dated row of ``sales``.

    ``week`` is the ISO 8601 week number, ``year`` stays the calendar year, and
    month, quarter and day names are spelled out.
    """
    span = sales.agg(F.least(F.min("date"), F.to_date(F.lit(start))).alias("_lo"),
                     F.greatest(F.max("date"), F.to_date(F.lit(end))).alias("_hi"))
    d = F.col("date")
    return span.select(F.explode(F.sequence("_lo", "_hi")).alias("date")).select(
        yyyymmdd(d).alias("date_id"), d, F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.concat(F.lit("Q"), F.quarter(d)).alias("quarter"),
        F.year(d).alias("year"), F.weekofyear(d).alias("week"), F.date_format(d, "EEEE").alias("day_of_week"))
