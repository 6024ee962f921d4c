"""The stock job and its parts: demand, receipts, grid, opening stock and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import inventory, quality
from shelfline.plans import inputs
from shelfline.session import materialize, output_dir
from shelfline.sources.sinks import publish, write_and_reload
from shelfline.sources.tables import Tables


def warehouse_demand(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return inventory.warehouse_demand(inputs.valid_sales(spark, root, stored), Tables(spark, root).store_warehouse_map)


def daily_receipts(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return inventory.daily_receipts(inputs.cleaned_shipments(spark, root, stored))


def grid_with_opening(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """The dense grid with opening stock.

    The sparse movements (sales and receipts summed per key and day, at most
    keys x days rows) are checkpointed once: the grid reads them three times
    (span, opening stock, daily values), and the checkpoint gives the
    optimizer their real size for the join strategy.
    """
    t = Tables(spark, root)
    moves = materialize(inventory.daily_movements(warehouse_demand(spark, root, stored),
                                                  daily_receipts(spark, root, stored)))
    return inventory.grid_with_opening(t.products, t.warehouses, moves)


def stock_grid(spark: SparkSession, root: str) -> DataFrame:
    return grid_with_opening(spark, root).drop("opening_stock")


def opening_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.opening_stock(inventory.grid_keys(t.products, t.warehouses), warehouse_demand(spark, root))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_ledger(grid_with_opening(spark, root))


def stock_ledger_shrink(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return inventory.stock_ledger_shrink(grid_with_opening(spark, root, stored), shrink_rate=0.002)


def derived_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of the stock job, materialised in the shared checkpoint folder.

    Jobs that consume the ledger (aging, replenishment, dashboards) read it
    several times; the checkpoint computes the roll-forward once and cuts the
    lineage back to the raw sales.
    """
    return materialize(stock_ledger_shrink(spark, root))


def inventory_build(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """Ledger with shrinkage, audited, written and summarised; a breach fails the job before the old table goes."""
    ledger = materialize(stock_ledger_shrink(spark, root, stored)) if stored else derived_ledger(spark, root)
    quality.assert_ledger_clean(quality.audit_ledger(ledger))
    written = write_and_reload(ledger, output_dir(spark, root, "derived/fact_inventory"))
    write_and_reload(inventory.inventory_summary(written), output_dir(spark, root, "derived/inventory_summary"))
    return written


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger that the last ``inventory_build`` wrote."""
    return spark.read.parquet(output_dir(spark, root, "derived/fact_inventory"))


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_summary(derived_ledger(spark, root))


def inventory_update(spark: SparkSession, root: str, cutoff: str = "2026-12-01") -> DataFrame:
    """Bring the ledger closed before the day ``cutoff`` up to date, and return every row that changed.

    The closed ledger comes from sales loaded and deliveries made before that
    day.  Later arrivals, late sales among them, are rolled in from each key's last
    closed balance; the updated ledger is published in one step.
    """
    t = Tables(spark, root)
    loaded, day = F.lit(f"{cutoff}T00:00:00Z").cast("timestamp"), F.lit(cutoff).cast("date")
    sales, shipments = inputs.valid_sales(spark, root), inputs.cleaned_shipments(spark, root)
    moves = lambda seen, delivered: materialize(inventory.daily_movements(
        inventory.warehouse_demand(sales.filter(seen), t.store_warehouse_map), inventory.daily_receipts(shipments.filter(delivered))))
    before = moves(F.col("loaded_at") < loaded, F.col("actual_delivery_date") < day)
    after = moves(F.col("loaded_at") >= loaded, F.col("actual_delivery_date") >= day)
    stored = materialize(inventory.stock_ledger_shrink(inventory.grid_with_opening(t.products, t.warehouses, before)))
    changes = materialize(inventory.ledger_changes(stored, after))
    key = [*inventory.KEY, "date"]
    updated = stored.join(changes.select(*key), key, "left_anti").unionByName(changes.drop("previous_closing"))
    publish({"fact_inventory": updated}, output_dir(spark, root, "ledger_runs"))
    return changes
