"""Dashboard tables, demand analytics and approximate sales aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import dashboards, demand, inventory, lots, replenishment, sales, shipments
from shelfline.operators.calendar import calendar_days
from shelfline.plans import inputs
from shelfline.plans.aging_jobs import aged_lots
from shelfline.plans.inventory_jobs import derived_ledger, stock_grid, warehouse_demand
from shelfline.plans.supply_jobs import scored_shipments
from shelfline.session import materialize, output_dir
from shelfline.sources.sinks import write_and_reload
from shelfline.sources.tables import Tables


def executive_overview(spark: SparkSession, root: str) -> DataFrame:
    ledger = derived_ledger(spark, root)
    return dashboards.executive_overview(
        sales.sales_summary(inputs.published_sales(spark, root)),
        inventory.inventory_summary(ledger),
        replenishment.purchase_summary(inputs.repaired_orders(spark, root)),
        shipments.shipment_summary(scored_shipments(spark, root)),
        lots.aging_summary(aged_lots(spark, root, ledger)))


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.demand_trend(inputs.published_sales(spark, root), Tables(spark, root).stores,
                                   calendar_days(spark))


def warehouse_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboards.warehouse_health(derived_ledger(spark, root), t.products, t.warehouses)


def stockout_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.stockout_hotspots(derived_ledger(spark, root), n=5)


def cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboards.cost_breakdown(inputs.repaired_orders(spark, root), scored_shipments(spark, root),
                                     t.products, aged_lots(spark, root))


def lost_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.lost_sales_by_category(derived_ledger(spark, root), Tables(spark, root).products)


def sales_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stores, products and sales per month, merged from daily sketches that are written."""
    days = dashboards.daily_sketches(inputs.cleaned_sales(spark, root), {
        "stores": F.col("store_id"), "products": F.col("product_id"), "sales": F.col("sale_id")})
    return dashboards.monthly_distinct(write_and_reload(days, output_dir(spark, root, "derived/daily_sale_sketches")))


def distribution_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Stores, products and listings (a product in a store) that sold in the 28 days up to each day with sales."""
    sold = inputs.valid_sales(spark, root).dropna(subset=["product_id", "store_id"])
    listing = F.to_json(F.struct("store_id", "product_id"))  # no two pairs have the same text
    days = dashboards.daily_sketches(sold, {"stores": F.col("store_id"), "products": F.col("product_id"), "listings": listing})
    return dashboards.trailing_distinct(write_and_reload(days, output_dir(spark, root, "derived/daily_reach_sketches")))


def sales_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.sales_amount_quantiles_approx(inputs.published_sales(spark, root), Tables(spark, root).products)


def product_popularity(spark: SparkSession, root: str) -> DataFrame:
    return demand.product_popularity(inputs.valid_sales(spark, root), Tables(spark, root).products)


def expected_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    valid = inputs.valid_sales(spark, root)
    return demand.expected_demand(valid, demand.product_popularity(valid, t.products), t.products, t.stores)


def price_sales(spark: SparkSession, root: str) -> DataFrame:
    return demand.price_sales(inputs.cleaned_sales(spark, root), Tables(spark, root).products)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """28-day daily demand forecast per product and warehouse from the dense demand history."""
    daily = materialize(stock_grid(spark, root).select("product_id", "warehouse_id", "date", "demand_units"))
    # deliveries can run on after the last sale; those days say nothing about demand
    sold = daily.where("demand_units > 0").agg(F.max("date").alias("last_sale"))
    return demand.demand_forecast(daily.join(F.broadcast(sold), F.col("date") <= F.col("last_sale")).drop("last_sale"))


def forecast_accuracy(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Hold-out error of the demand forecast per product and warehouse, beside that of a plain mean."""
    t = Tables(spark, root)
    rows = (warehouse_demand(spark, root).join(t.products.select("product_id"), "product_id", "left_semi")
            .join(t.warehouses.select("warehouse_id"), "warehouse_id", "left_semi"))
    return demand.forecast_accuracy(rows, horizon)


def product_segments(spark: SparkSession, root: str) -> DataFrame:
    """Products by share of revenue and steadiness of sales, to decide which to stock closely."""
    return demand.product_segments(inputs.valid_sales(spark, root), Tables(spark, root).products)
