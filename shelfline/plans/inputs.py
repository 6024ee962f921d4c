"""Shared derivations from the raw tables: cleaned facts, published sales, the calendar.

With ``stored``, a cleaned fact is the table that the last ``etl_run`` wrote, so
that jobs which run after it need not clean the exports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import cleaning, sales
from shelfline.operators.calendar import calendar_days
from shelfline.session import output_dir
from shelfline.sources.sinks import published
from shelfline.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def processed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The cleaned fact ``name`` as the last ``etl_run`` wrote it."""
    return published(spark, output_dir(spark, root, "processed_runs"), name)


def cleaned_sales(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    if stored:
        return processed(spark, root, "fact_sales")
    return cleaning.clean_sales(Tables(spark, root).store_sales)


def cleaned_stock_levels(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    if stored:
        return processed(spark, root, "fact_inventory")
    return cleaning.clean_stock_levels(Tables(spark, root).stock_levels)


def cleaned_purchase_orders(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    if stored:
        return processed(spark, root, "fact_purchase_orders")
    return cleaning.clean_purchase_orders(Tables(spark, root).purchase_orders)


def cleaned_shipments(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    if stored:
        return processed(spark, root, "fact_shipments")
    return cleaning.clean_shipments(Tables(spark, root).shipments)


def cleaned_lots(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    if stored:
        return processed(spark, root, "fact_inventory_aging")
    return cleaning.clean_lots(Tables(spark, root).inventory_lots)


def repaired_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.repair_purchase_orders(cleaned_purchase_orders(spark, root))


def valid_sales(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return cleaning.valid_sales(cleaned_sales(spark, root, stored), stored=stored)


def published_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.published_sales(cleaned_sales(spark, root), t.products, t.stores, calendar_days(spark))
