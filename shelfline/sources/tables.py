"""Access to the raw input tables of one data location.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MASTER_TABLES = ("products", "warehouses", "suppliers", "stores", "store_warehouse_map")
FACT_TABLES = ("store_sales", "stock_levels", "purchase_orders", "shipments", "inventory_lots")
DOCUMENT_TABLES = ("catalog_files", "series_responses")

# Columns that the five fact exports must have, with their types; others are ignored.
FACT_SCHEMAS = {
    "store_sales": "sale_id string, date string, date_id int, product_id string, store_id string, quantity_sold int, "
                   "unit_price double, discount double, sales_amount double, promotion_flag int, loaded_at timestamp",
    "stock_levels": "inventory_id string, date string, date_id int, product_id string, warehouse_id string, "
                    "opening_stock bigint, demand_units bigint, received_units bigint, sold_units bigint, "
                    "closing_stock bigint, damaged_units bigint, expired_units bigint, stockout_units bigint, "
                    "stockout_flag int",
    "purchase_orders": "po_id string, order_date string, date_id int, supplier_id string, product_id string, "
                       "warehouse_id string, ordered_quantity bigint, received_quantity bigint, unit_cost double, "
                       "order_status string, reorder_point double, safety_stock double, lead_time_days int, "
                       "expected_delivery_date string",
    "shipments": "shipment_id string, po_id string, supplier_id string, product_id string, warehouse_id string, "
                 "store_id string, shipment_date string, expected_delivery_date string, actual_delivery_date string, "
                 "ordered_quantity bigint, quantity_shipped bigint, damage_units bigint",
    "inventory_lots": "lot_id string, shipment_id string, po_id string, product_id string, warehouse_id string, "
                      "receipt_date string, expiry_date string, received_units bigint, remaining_units bigint, "
                      "unit_cost double, shelf_life_days int, analysis_date string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(root, name))


def read_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a fact export with its declared columns and types; a file that lacks one or has another type is an error."""
    df = read_table(spark, root, name)
    found = dict(df.dtypes)
    declared = dict(column.split(" ") for column in FACT_SCHEMAS[name].split(", "))
    wrong = [f"{c} is {found.get(c, 'missing')}, not {kind}" for c, kind in declared.items() if found.get(c) != kind]
    if wrong:
        raise ValueError(f"{table_path(root, name)}: {'; '.join(wrong)}")
    return df.select(*declared)


class Tables:
    """Lazy accessor for the input tables under ``root``: ``Tables(spark, root).store_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
