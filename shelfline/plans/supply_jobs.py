"""Supplier, shipment, replenishment and purchasing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import network, replenishment, shipments
from shelfline.operators.cleaning import sequential_ids
from shelfline.plans import inputs
from shelfline.plans.inventory_jobs import derived_ledger
from shelfline.session import output_dir
from shelfline.sources.sinks import write_and_reload
from shelfline.sources.tables import Tables


# ----------------------------------------------------------------------------- network

def store_warehouse_assign(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.assign_by_region(t.stores, t.warehouses)


def supplier_tiers(spark: SparkSession, root: str) -> DataFrame:
    return network.tier_suppliers(Tables(spark, root).suppliers)


def sourcing_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.sourcing_shares(t.suppliers, t.warehouses)


def supplier_terms(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Planning terms per supplier; ``strict`` fails on an unknown performance tier."""
    return network.supplier_terms(Tables(spark, root).suppliers, strict)


# ----------------------------------------------------------------------------- shipments

def _matched(spark: SparkSession, root: str, stored: bool = False):
    t = Tables(spark, root)
    return shipments.match_orders(inputs.cleaned_shipments(spark, root, stored),
                                  inputs.cleaned_purchase_orders(spark, root, stored), t.suppliers, t.warehouses)


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    return shipments.shipping_lanes(_matched(spark, root)[0]).select(
        "shipment_id", "po_id", "supplier_id", "warehouse_id", "supplier_region", "warehouse_region", "lane",
        "shipping_cost")


def scored_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Every scored column plus the quantities and dates the summaries need."""
    return shipments.score_deliveries(shipments.shipping_lanes(_matched(spark, root)[0]))


def shipment_scoring(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """Scored shipments written as a table; skip counts per reason as a side output."""
    matched, skips = _matched(spark, root, stored)
    write_and_reload(skips, output_dir(spark, root, "derived/shipment_skips"))
    scored = shipments.score_deliveries(shipments.shipping_lanes(matched)).select(*shipments.SCORED_COLUMNS)
    return write_and_reload(scored, output_dir(spark, root, "derived/fact_shipments_scored"))


def shipment_summary(spark: SparkSession, root: str) -> DataFrame:
    return shipments.shipment_summary(scored_shipments(spark, root))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return shipments.supplier_scorecard(scored_shipments(spark, root))


def order_receipt_match(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase order against its deliveries and the stock lots booked for it."""
    return shipments.match_receipts(inputs.cleaned_purchase_orders(spark, root), inputs.cleaned_shipments(spark, root),
                                    inputs.cleaned_lots(spark, root))


# ----------------------------------------------------------------------------- purchasing

def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.purchase_summary(inputs.repaired_orders(spark, root))


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.value_counts(inputs.repaired_orders(spark, root), "order_status", "orders")


def top_suppliers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.value_counts(inputs.repaired_orders(spark, root), "supplier_id", "orders", top=10)


# ----------------------------------------------------------------------------- replenishment

def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.demand_profile(derived_ledger(spark, root))


def review_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.review_snapshots(derived_ledger(spark, root))


def _signals(spark: SparkSession, root: str, ledger: DataFrame) -> DataFrame:
    t = Tables(spark, root)
    return replenishment.reorder_signals(replenishment.review_snapshots(ledger),
                                         replenishment.demand_profile(ledger),
                                         network.warehouse_lead_times(t.suppliers, t.warehouses), t.warehouses)


def reorder_signals(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root, derived_ledger(spark, root))


def open_orders_cover(spark: SparkSession, root: str) -> DataFrame:
    """Reorder signals that count open purchase orders as stock, so that nothing is ordered twice."""
    t = Tables(spark, root)
    ledger = derived_ledger(spark, root)
    snapshots = replenishment.units_on_order(replenishment.review_snapshots(ledger), inputs.repaired_orders(spark, root),
                                             inputs.cleaned_shipments(spark, root))
    return replenishment.reorder_signals(snapshots, replenishment.demand_profile(ledger),
                                         network.warehouse_lead_times(t.suppliers, t.warehouses), t.warehouses)


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Moves of surplus stock to warehouses below their reorder point, with the value moved."""
    t = Tables(spark, root)
    gaps = replenishment.stock_gaps(derived_ledger(spark, root), network.warehouse_lead_times(t.suppliers, t.warehouses))
    return (replenishment.transfers(gaps).join(t.products.select("product_id", "unit_cost"), "product_id", "left")
            .withColumn("value", F.col("units") * F.col("unit_cost")).drop("unit_cost"))


def stockout_causes(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of lost sales: whether a late supplier, a late order or no order lay behind it, and what it cost."""
    causes = replenishment.stockout_causes(derived_ledger(spark, root), inputs.repaired_orders(spark, root),
                                           inputs.cleaned_shipments(spark, root))
    return causes.join(Tables(spark, root).products.select("product_id", "selling_price"), "product_id", "left").select(
        "product_id", "warehouse_id", "start_date", "end_date", "lost_units",
        (F.col("lost_units") * F.col("selling_price")).alias("lost_value"), "cause", "supplier_id")


def proposed_orders(spark: SparkSession, root: str, ledger: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    ledger = ledger if ledger is not None else derived_ledger(spark, root)
    preferred = network.sourcing_shares(t.suppliers, t.warehouses).filter("preferred")
    as_of = ledger.agg(F.max("date").alias("as_of"))
    plan = replenishment.purchase_plan(_signals(spark, root, ledger), t.products, preferred, as_of)
    numbered = sequential_ids(plan, [F.col("order_date"), F.col("product_id"), F.col("warehouse_id")], "PO", 8,
                              id_col="po_id")
    return numbered.select("po_id", "order_date", "supplier_id", "product_id", "warehouse_id", "ordered_quantity",
                           "unit_cost", "lead_time_days", "expected_delivery_date", "order_status",
                           "reorder_point", "safety_stock")


def replenishment_plan(spark: SparkSession, root: str, ledger: DataFrame | None = None) -> DataFrame:
    """The proposed purchase plan, written, with its purchase summary as a side output."""
    written = write_and_reload(proposed_orders(spark, root, ledger), output_dir(spark, root, "derived/purchase_plan"))
    summary = replenishment.purchase_summary(written.withColumn("received_quantity", F.lit(None).cast("bigint")))
    write_and_reload(summary, output_dir(spark, root, "derived/purchase_plan_summary"))
    return written
