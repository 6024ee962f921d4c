"""Star-schema publishing: constraint checks, quarantine and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import cleaning, quality, star
from shelfline.operators.calendar import calendar_days
from shelfline.plans import inputs
from shelfline.session import materialize, output_dir
from shelfline.sources.sinks import publish
from shelfline.sources.tables import Tables

FACT_ORDER = ("fact_sales", "fact_inventory", "fact_purchase_orders", "fact_shipments", "fact_inventory_aging")


def _star_inputs(spark: SparkSession, root: str, stored: bool = False):
    t = Tables(spark, root)
    dims = {"dim_product": t.products, "dim_supplier": t.suppliers, "dim_warehouse": t.warehouses,
            "dim_store": t.stores, "dim_date": calendar_days(spark)}
    facts = {
        "fact_sales": inputs.cleaned_sales(spark, root, stored),
        "fact_inventory": cleaning.stock_measures(inputs.cleaned_stock_levels(spark, root, stored)),
        "fact_purchase_orders": inputs.cleaned_purchase_orders(spark, root, stored),
        "fact_shipments": inputs.cleaned_shipments(spark, root, stored),
        "fact_inventory_aging": inputs.cleaned_lots(spark, root, stored),
    }
    return dims, facts


def _rules(dims: dict, facts: dict, orders: DataFrame) -> dict:
    d = dims
    dim_rules = {
        "dim_product": star.TableRules("dim_product", "product_id", max_id_length=star.DIMENSION_ID_LENGTH),
        "dim_supplier": star.TableRules("dim_supplier", "supplier_id", max_id_length=star.DIMENSION_ID_LENGTH),
        "dim_warehouse": star.TableRules("dim_warehouse", "warehouse_id", max_id_length=star.DIMENSION_ID_LENGTH),
        "dim_store": star.TableRules("dim_store", "store_id", max_id_length=star.DIMENSION_ID_LENGTH),
        "dim_date": star.TableRules("dim_date", "date_id", unique=("date",)),
    }
    fact_rules = {
        "fact_sales": star.TableRules(
            "fact_sales", "sale_id", ("sale_id", "date_id", "product_id", "store_id"),
            (("date_id", d["dim_date"], "date_id"), ("product_id", d["dim_product"], "product_id"),
             ("store_id", d["dim_store"], "store_id")), star.LONG_ID_LENGTH),
        "fact_inventory": star.TableRules(
            "fact_inventory", "inventory_id", ("inventory_id", "date_id", "product_id", "warehouse_id"),
            (("date_id", d["dim_date"], "date_id"), ("product_id", d["dim_product"], "product_id"),
             ("warehouse_id", d["dim_warehouse"], "warehouse_id")), star.LEDGER_ID_LENGTH),
        "fact_purchase_orders": star.TableRules(
            "fact_purchase_orders", "po_id", ("po_id", "supplier_id", "product_id", "warehouse_id"),
            (("date_id", d["dim_date"], "date_id"), ("supplier_id", d["dim_supplier"], "supplier_id"),
             ("product_id", d["dim_product"], "product_id"), ("warehouse_id", d["dim_warehouse"], "warehouse_id")),
            star.LONG_ID_LENGTH),
        "fact_shipments": star.TableRules(
            "fact_shipments", "shipment_id", ("shipment_id", "warehouse_id", "store_id"),
            (("po_id", orders, "po_id"), ("warehouse_id", d["dim_warehouse"], "warehouse_id"),
             ("store_id", d["dim_store"], "store_id")), star.LONG_ID_LENGTH),
        "fact_inventory_aging": star.TableRules(
            "fact_inventory_aging", "lot_id", ("lot_id", "product_id", "warehouse_id"),
            (("product_id", d["dim_product"], "product_id"), ("warehouse_id", d["dim_warehouse"], "warehouse_id")),
            star.LEDGER_ID_LENGTH),
    }
    return dim_rules | fact_rules


def star_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the ten star tables, one row per table, constraint and column."""
    dims, facts = _star_inputs(spark, root)
    facts["fact_sales"] = cleaning.conform_sales(facts["fact_sales"])
    rules = _rules(dims, facts, facts["fact_purchase_orders"])
    tables = dims | facts
    return quality.union_all([star.constraint_counts(tables[name], r) for name, r in rules.items()])


def star_publish(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """Full refresh of the star: dimensions, then facts with rule-breaking rows quarantined.

    Orders are settled before shipments, which must reference a published order.
    An empty dimension, or no sales, inventory or orders to publish, fails the
    job before anything is written.  All tables change over in one step, so
    readers never see those of two runs (see ``sinks.publish``).
    """
    dims, facts = _star_inputs(spark, root, stored)
    empty = [name for name, df in dims.items() if df.isEmpty()]
    if empty:
        raise ValueError(f"refusing to publish: empty dimension(s) {', '.join(empty)}")
    dims = {name: star.conform_to(df, star.STAR_SCHEMAS[name]) for name, df in dims.items()}
    columns = {name: star.declared_columns(star.STAR_SCHEMAS[name]) for name in facts}
    columns["fact_sales"] = cleaning.conformed_columns(cleaning.SALES_FACT_SCHEMA)
    if not stored:  # they are read more than once
        facts = {name: materialize(df) for name, df in facts.items()}
    ready, quarantined = dict(dims), []
    for names in (("fact_sales", "fact_inventory", "fact_purchase_orders"), ("fact_shipments", "fact_inventory_aging")):
        rules = _rules(dims, facts, ready.get("fact_purchase_orders", facts["fact_purchase_orders"]))
        for name in names:
            ready[name], bad = star.quarantine_split(facts[name], rules[name], columns[name])
            quarantined.append(bad)
    for name in ("fact_sales", "fact_inventory", "fact_purchase_orders"):
        if ready[name].isEmpty():
            raise ValueError(f"refusing to publish: {name} would be empty")
    written = publish(ready | {"quarantine": quality.union_all(quarantined)}, output_dir(spark, root, "star_runs"))
    counts = []
    for name in ready:
        df = written[name]
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                           "row_count"))
    return quality.union_all(counts)
