"""The published star schema: declared tables, constraint checks and quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.cleaning import SALES_FACT_SCHEMA

DIMENSION_ID_LENGTH = 30
LONG_ID_LENGTH = 40
LEDGER_ID_LENGTH = 50

# Declared columns of the ten published tables (Spark DDL types).
STAR_SCHEMAS = {
    "dim_product": "product_id string, barcode string, product_name string, brand string, category string, "
                   "subcategory string, unit_size double, unit_of_measure string, shelf_life_days int, "
                   "unit_cost double, selling_price double, countries string, packaging string",
    "dim_supplier": "supplier_id string, supplier_name string, supplier_region string, supplier_type string, "
                    "supplier_rating double, contract_type string, performance_tier string",
    "dim_warehouse": "warehouse_id string, warehouse_name string, city string, state string, warehouse_type string, "
                     "capacity_units bigint, region string",
    "dim_store": "store_id string, store_name string, city string, state string, store_type string, region string",
    "dim_date": "date_id int, date date, day int, month int, month_name string, quarter int, year int, week int, "
                "day_of_week int, day_name string",
    "fact_sales": ", ".join(f"{name} {kind}" for name, kind in SALES_FACT_SCHEMA),
    "fact_inventory": "inventory_id string, date date, date_id int, product_id string, warehouse_id string, "
                      "opening_stock bigint, demand_units bigint, received_units bigint, sold_units bigint, "
                      "closing_stock bigint, damaged_units bigint, expired_units bigint, stockout_units bigint, "
                      "stockout_flag int, stockout_rate double, inventory_value double",
    "fact_purchase_orders": "po_id string, order_date date, date_id int, supplier_id string, product_id string, "
                            "warehouse_id string, ordered_quantity bigint, received_quantity bigint, unit_cost double, "
                            "order_status string, reorder_point double, safety_stock double, lead_time_days int, "
                            "expected_delivery_date date",
    "fact_shipments": "shipment_id string, po_id string, supplier_id string, product_id string, warehouse_id string, "
                      "store_id string, shipment_date date, expected_delivery_date date, actual_delivery_date date, "
                      "ordered_quantity bigint, quantity_shipped bigint, damage_units bigint, damage_rate double",
    "fact_inventory_aging": "lot_id string, shipment_id string, po_id string, product_id string, warehouse_id string, "
                            "receipt_date date, expiry_date date, received_units bigint, remaining_units bigint, "
                            "unit_cost double, shelf_life_days int, analysis_date date, inventory_value double",
}


@dataclass(frozen=True)
class TableRules:
    """What a relational load enforces on one table."""

    table_name: str
    key: str
    not_null: Sequence[str] = ()
    foreign_keys: Sequence[tuple[str, DataFrame, str]] = field(default=())
    max_id_length: int | None = None
    unique: Sequence[str] = ()


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _with_parent_flags(df: DataFrame, rules: TableRules) -> tuple[DataFrame, list[str]]:
    flags = []
    for i, (col, parent, pcol) in enumerate(rules.foreign_keys):
        flag = f"_has_parent{i}"
        keys = parent.select(F.col(pcol).alias(f"_pk{i}")).filter(F.col(f"_pk{i}").isNotNull()).distinct() \
            .withColumn(flag, F.lit(True))
        df = df.join(keys, df[col] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        flags.append(flag)
    return df, flags


def constraint_counts(df: DataFrame, rules: TableRules) -> DataFrame:
    """(table_name, constraint_type, column, violations) for one table in a single aggregate."""
    data, flags = _with_parent_flags(df, rules)
    t = rules.table_name
    checks: list[tuple[str, str, Column]] = [
        ("PRIMARY_KEY", rules.key, (F.count(F.lit(1)) - F.countDistinct(rules.key)).cast("bigint"))]
    checks += [("UNIQUE", c, (F.count(c) - F.countDistinct(c)).cast("bigint")) for c in rules.unique]
    checks += [("NOT_NULL", c, _count_if(F.col(c).isNull())) for c in rules.not_null]
    checks += [("FOREIGN_KEY", col, _count_if(F.col(col).isNotNull() & F.col(flag).isNull()))
               for (col, _, _), flag in zip(rules.foreign_keys, flags)]
    if rules.max_id_length is not None:
        checks.append(("LENGTH", rules.key, _count_if(F.length(rules.key) > rules.max_id_length)))
    one = data.agg(*[v.alias(f"_v{i}") for i, (_, _, v) in enumerate(checks)])
    rows = [F.struct(F.lit(t).alias("table_name"), F.lit(kind).alias("constraint_type"), F.lit(col).alias("column"),
                     F.col(f"_v{i}").alias("violations")) for i, (kind, col, _) in enumerate(checks)]
    return one.select(F.inline(F.array(*rows)))


def quarantine_split(df: DataFrame, rules: TableRules,
                     columns: Sequence[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split fact rows into (kept, quarantined with a reason) by the table's rules.

    Ids are unique once a fact is cleaned, so repeated ids are not looked for.
    Both parts have ``columns``, all of ``df`` by default.  These are made after
    the split, so each row is brought into shape once.
    """
    columns = columns or [F.col(c) for c in df.columns]
    data, flags = _with_parent_flags(df, rules)
    faults = [(F.col(rules.key).isNull(), f"NULL {rules.key}")]
    faults += [(F.col(c).isNull(), f"NULL {c}") for c in rules.not_null if c != rules.key]
    faults += [(F.col(col).isNotNull() & F.col(flag).isNull(), f"no parent for {col}")
               for (col, _, _), flag in zip(rules.foreign_keys, flags)]
    if rules.max_id_length is not None:
        faults.append((F.length(rules.key) > rules.max_id_length, f"{rules.key} too long"))
    faulty = reduce(or_, [fault for fault, _ in faults])
    kept = data.filter(~faulty).select(*columns)
    bad = data.filter(faulty).select(
        F.lit(rules.table_name).alias("table_name"),
        F.concat_ws("; ", *[F.when(fault, F.lit(reason)) for fault, reason in faults]).alias("reason"),
        F.to_json(F.struct(*columns)).alias("row"))
    return kept, bad


def declared_columns(ddl: str) -> list[Column]:
    """The declared columns in declared order and types."""
    fields = [part.strip().split(" ", 1) for part in ddl.split(", ")]
    return [F.col(name).cast(dtype).alias(name) for name, dtype in fields]


def conform_to(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in declared order and types."""
    return df.select(*declared_columns(ddl))
