"""Sales that a star load refuses: mend the keys that can be mended for certain, tell why the others can't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import yyyymmdd

MENDED = "MENDED"


def _plain(key: Column) -> Column:
    return F.lower(F.regexp_replace(key, r"(?U)^\s+|\s+$", ""))


def _with_parent(sales: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """``sales`` with ``_had_<key>`` and the mended key.  One join serves both: a parent's ids are listed by plain form."""
    known = parents.filter(F.col(key).isNotNull()).groupBy(_plain(F.col(key)).alias("_plain")).agg(F.collect_set(key).alias("_ids"))
    had = F.coalesce(F.array_contains("_ids", F.col(key)), F.lit(False))
    mended = F.when(~F.col(f"_had_{key}") & (F.size("_ids") == 1), F.element_at("_ids", 1)).otherwise(F.col(key))
    return (sales.join(known, _plain(sales[key]) == known["_plain"], "left").withColumn(f"_had_{key}", had)
            .withColumn(f"_has_{key}", F.col(f"_had_{key}") | F.coalesce(F.size("_ids") == 1, F.lit(False)))
            .withColumn(key, mended).drop("_plain", "_ids"))


def mend_keys(cleaned: DataFrame, products: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cleaned sales with mended keys and an ``outcome``; null for a sale that needs no mending.

    A product or store id without a parent becomes the only id that equals it but
    for case and blanks at its ends; a date key becomes the day of the sale's date,
    if the calendar has it.  A key that had a parent never changes, and one that
    can't be mended stays.  ``outcome`` is ``MENDED``, or names the first key of
    product, store and date that still lacks a parent.
    """
    days = F.broadcast(calendar.select(F.col("date_id").alias("_day")))  # its size is fixed by the date range
    by_date = F.broadcast(calendar.select(F.col("date_id").alias("_of_date")))
    rows = _with_parent(_with_parent(cleaned, products, "product_id"), stores, "store_id")
    rows = (rows.join(days, F.col("date_id") == F.col("_day"), "left")
            .join(by_date, yyyymmdd("date") == F.col("_of_date"), "left")
            .withColumns({"_had_date_id": F.col("_day").isNotNull(),
                          "_has_date_id": F.coalesce("_day", "_of_date").isNotNull(),
                          "date_id": F.coalesce("_day", "_of_date", "date_id")}))
    keys = ("product_id", "store_id", "date_id")
    outcome = F.when(F.col("_had_product_id") & F.col("_had_store_id") & F.col("_had_date_id"), None)
    for key in keys:
        outcome = outcome.when(~F.col(f"_has_{key}"), key)
    return rows.withColumn("outcome", outcome.otherwise(MENDED)).select(*cleaned.columns, "outcome")
