"""The daily stock ledger per product and warehouse.

Demand comes from valid sales routed to each store's warehouse, receipts from
delivered shipments.  Both are aggregated to (day, product, warehouse) before
anything is joined, so the fact tables are shuffled once each, already reduced.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["product_id", "warehouse_id"]
LEDGER_COLUMNS = ["product_id", "warehouse_id", "date", "opening_stock", "demand_units", "received_units",
                  "damaged_units", "expired_units", "sold_units", "stockout_units", "stockout_flag",
                  "closing_stock"]
LEDGER_SCHEMA = ("product_id string, warehouse_id string, date date, opening_stock bigint, demand_units bigint, "
                 "received_units bigint, damaged_units bigint, expired_units bigint, sold_units bigint, "
                 "stockout_units bigint, stockout_flag int, closing_stock bigint")


def warehouse_demand(valid_sales: DataFrame, store_map: DataFrame) -> DataFrame:
    """Units sold per day, product and serving warehouse; unmapped stores drop out."""
    return (valid_sales.filter(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .join(store_map.select("store_id", "warehouse_id"), "store_id")
            .groupBy("date", "product_id", "warehouse_id")
            .agg(F.sum("quantity_sold").cast("bigint").alias("demand_units")))


def daily_receipts(shipments: DataFrame) -> DataFrame:
    """Units delivered per actual delivery day, product and warehouse (damage deducted)."""
    delivered = F.greatest(F.col("quantity_shipped") - F.coalesce(F.col("damage_units"), F.lit(0)), F.lit(0))
    return (shipments.dropna(subset=["quantity_shipped", "actual_delivery_date", "product_id", "warehouse_id"])
            .groupBy(F.col("actual_delivery_date").alias("date"), "product_id", "warehouse_id")
            .agg(F.sum(delivered).cast("bigint").alias("received_units")))


def daily_movements(demand: DataFrame, receipts: DataFrame) -> DataFrame:
    """Demand and receipts merged into one sparse table per key and day, with a sales-day flag."""
    moves = (demand.select(*KEY, "date", F.col("demand_units").alias("_d"), F.lit(0).cast("bigint").alias("_r"),
                           F.lit(1).alias("_sale_day"))
             .unionByName(receipts.select(*KEY, "date", F.lit(0).cast("bigint").alias("_d"),
                                          F.col("received_units").alias("_r"), F.lit(0).alias("_sale_day"))))
    return (moves.filter(F.col("date").isNotNull())
            .groupBy(*KEY, "date").agg(F.sum("_d").alias("demand_units"), F.sum("_r").alias("received_units"),
                                       F.max("_sale_day").alias("_sale_day")))


def grid_with_opening(products: DataFrame, warehouses: DataFrame, moves: DataFrame,
                      cover_days: int = 15, floor_units: int = 10, partitions: int | None = None) -> DataFrame:
    """The dense grid with each key's opening stock, from ``daily_movements``.

    Keys (with their opening stock) are partitioned by key and expanded to one
    row per day of the span; the sparse movements, already summed per key and
    day, are then joined on.  Adaptive execution broadcasts the movements when
    their measured size allows, which leaves the grid clustered by key for the
    ledger that follows; otherwise it falls back to a shuffle join.
    """
    spark = products.sparkSession
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    sale_days = moves.filter(F.col("_sale_day") == 1).groupBy(*KEY).agg(F.avg("demand_units").alias("_mean"))
    mean = F.coalesce(F.col("_mean"), F.lit(float(floor_units)))
    opening = F.floor(F.greatest(F.lit(float(floor_units)), mean * cover_days)).cast("bigint")
    keys = (grid_keys(products, warehouses).join(sale_days, KEY, "left")
            .select(*KEY, opening.alias("opening_stock")).repartition(parts, *KEY))
    span = moves.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = keys.crossJoin(F.broadcast(span)).select(*KEY, "opening_stock",
                                                      F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return (days.join(moves.drop("_sale_day"), [*KEY, "date"], "left")
            .select(*KEY, "date", F.coalesce("demand_units", F.lit(0)).cast("bigint").alias("demand_units"),
                    F.coalesce("received_units", F.lit(0)).cast("bigint").alias("received_units"),
                    "opening_stock"))


def stock_grid(products: DataFrame, warehouses: DataFrame, demand: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every product x warehouse x day from the first to the last movement day, gaps as 0.

    The grid is by definition the product of the two dimension tables and the
    day span; its size is fixed by the dimensions and the calendar, not by the
    number of sales.  Movements of keys outside the grid are left out.
    """
    return grid_with_opening(products, warehouses, daily_movements(demand, receipts)).drop("opening_stock")


def grid_keys(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every product paired with every warehouse: the two dimension tables' product."""
    return (products.select("product_id").distinct()
            .crossJoin(warehouses.select("warehouse_id").distinct()))


def opening_stock(keys: DataFrame, demand: DataFrame, cover_days: int = 15, floor_units: int = 10) -> DataFrame:
    """floor(max(10, mean x cover_days)) per key; the mean is over days with sales, 10 without."""
    mean = demand.groupBy(*KEY).agg(F.avg("demand_units").alias("_mean"))
    value = F.floor(F.greatest(F.lit(float(floor_units)),
                               F.coalesce(F.col("_mean"), F.lit(float(floor_units))) * cover_days))
    return keys.join(mean, KEY, "left").select(*KEY, value.cast("bigint").alias("opening_stock"))


def stock_ledger(grid: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Lost-sales roll-forward without write-offs, as window functions.

    closing_t = max(closing_(t-1) + received_t - demand_t, 0) is Lindley's
    recursion, whose closed form is P_t - min(0, min_{s<=t} P_s) with
    P_t = opening + running sum of (received - demand).  The window per key is
    bounded by the number of days in the grid.  Without ``opening`` the grid
    must carry an ``opening_stock`` column (see ``grid_with_opening``).
    """
    w = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("received_units") - F.col("demand_units")
    rows = grid if opening is None else grid.join(opening, KEY)
    rolled = (rows
              .withColumn("_p", F.col("opening_stock") + F.sum(x).over(w))
              .withColumn("closing_stock", (F.col("_p") - F.least(F.lit(0), F.min("_p").over(w))).cast("bigint")))
    prev = F.lag("closing_stock").over(Window.partitionBy(*KEY).orderBy("date"))
    out = rolled.withColumn("opening_stock", F.coalesce(prev, F.col("opening_stock")).cast("bigint"))
    available = F.col("opening_stock") + F.col("received_units")
    out = out.withColumns({
        "damaged_units": F.lit(0).cast("bigint"),
        "expired_units": F.lit(0).cast("bigint"),
        "sold_units": F.least(F.col("demand_units"), available).cast("bigint"),
    })
    out = out.withColumn("stockout_units", (F.col("demand_units") - F.col("sold_units")).cast("bigint"))
    out = out.withColumn("stockout_flag", F.when(F.col("stockout_units") > 0, 1).otherwise(0))
    return out.select(*LEDGER_COLUMNS)


def _roll_with_shrink(shrink_rate: float):
    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        n = len(pdf)
        demand = pdf["demand_units"].tolist()
        received = pdf["received_units"].tolist()
        opening, damaged, sold, closing = [0] * n, [0] * n, [0] * n, [0] * n
        balance = int(pdf["opening_stock"].iloc[0]) if n else 0
        for i in range(n):
            opening[i] = balance
            # round() on a float rounds half to even.
            dmg = min(round(balance * shrink_rate), balance)
            available = balance + received[i] - dmg
            if available < 0:
                available = 0
            s = demand[i] if demand[i] < available else available
            damaged[i] = dmg
            sold[i] = s
            balance = available - s
            closing[i] = balance
        demand_arr = np.asarray(demand, dtype=np.int64)
        stockout = demand_arr - np.asarray(sold, dtype=np.int64)
        return pd.DataFrame({
            "product_id": pdf["product_id"].to_numpy(), "warehouse_id": pdf["warehouse_id"].to_numpy(),
            "date": pdf["date"].to_numpy(), "opening_stock": np.asarray(opening, np.int64),
            "demand_units": demand_arr, "received_units": np.asarray(received, np.int64),
            "damaged_units": np.asarray(damaged, np.int64), "expired_units": np.zeros(n, np.int64),
            "sold_units": np.asarray(sold, np.int64), "stockout_units": stockout,
            "stockout_flag": (stockout > 0).astype(np.int32), "closing_stock": np.asarray(closing, np.int64)})
    return roll


def stock_ledger_shrink(grid: DataFrame, opening: DataFrame | None = None, shrink_rate: float = 0.002) -> DataFrame:
    """Roll-forward where damaged = min(round_half_even(opening x rate), opening) each day.

    Damage depends on the previous day's rounded balance, so there is no closed
    form; each key's days are folded in order by a grouped pandas function.  A
    group is one product and warehouse, so its size is bounded by the number of
    days in the grid whatever the volume of sales.
    """
    if opening is None:
        # A grid from grid_with_opening is already clustered by key.
        rows = grid
    else:
        spark = grid.sparkSession
        # The fold costs Python time per row, not bytes: keep every core busy rather
        # than letting adaptive execution coalesce this small shuffle by size.
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        rows = grid.join(opening, KEY).repartition(parts, *KEY)
    return rows.groupBy(*KEY).applyInPandas(_roll_with_shrink(shrink_rate), LEDGER_SCHEMA)


def ledger_changes(stored: DataFrame, moves: DataFrame, shrink_rate: float = 0.002) -> DataFrame:
    """Ledger rows that change or appear when ``moves`` (see ``daily_movements``) come in after ``stored`` was built.

    Every key is rolled forward from its last closed balance before its first
    changed day: keys without late movements only through the new days, others
    from their earliest late one.  Movements before the ledger's first day move
    that day back; keys then start there with the opening stock they had.
    ``previous_closing`` is the stored closing stock, NULL for a new row.
    """
    day = lambda n: F.lit(n).cast("date")
    old = stored.agg(F.min("date"), F.max("date")).first()
    new = moves.agg(F.min("date"), F.max("date")).first()
    if new[0] is None:
        return stored.limit(0).withColumn("previous_closing", F.col("closing_stock"))
    first, last = old
    low, high = min(first, new[0]), max(last, new[1])
    changed = moves.groupBy(*KEY).agg(F.min("date").alias("_changed"))
    # all keys have the same days
    starts = (stored.filter(F.col("date") == day(last)).select(*KEY).join(changed, KEY, "left")
              .withColumn("_start", day(low) if low < first else F.least(
                  "_changed", F.date_add(day(last), 1) if high > last else F.lit(None).cast("date")))
              .filter(F.col("_start").isNotNull()).select(*KEY, "_start"))
    kept = stored.join(starts, KEY).filter(F.col("date") >= F.greatest(F.date_sub("_start", 1), day(first)))
    opening = kept.groupBy(*KEY, "_start").agg(F.min_by(
        F.when(F.col("date") < F.col("_start"), F.col("closing_stock")).otherwise(F.col("opening_stock")), "date").alias("opening_stock"))
    days = opening.select(*KEY, "opening_stock", F.explode(F.sequence("_start", day(high))).alias("date"))
    before = stored.select(*KEY, "date", *[F.col(c).alias(f"_{c}") for c in LEDGER_COLUMNS[3:]])
    units = lambda c: (F.coalesce(f"_{c}", F.lit(0)) + F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
    grid = days.join(before, [*KEY, "date"], "left").join(moves.drop("_sale_day"), [*KEY, "date"], "left").select(
        *KEY, "date", "opening_stock", units("demand_units"), units("received_units"))
    rolled = grid.groupBy(*KEY).applyInPandas(_roll_with_shrink(shrink_rate), LEDGER_SCHEMA).join(before, [*KEY, "date"], "left")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEDGER_COLUMNS[3:]])
    return rolled.filter(~same).select(*LEDGER_COLUMNS, F.col("_closing_stock").alias("previous_closing"))


def inventory_summary(ledger: DataFrame, by=()) -> DataFrame:
    """Sums of the ledger measures and stockout_rate = stockout / max(demand, 1)."""
    cols = ["demand_units", "sold_units", "received_units", "closing_stock", "stockout_units", "expired_units",
            "damaged_units"]
    aggs = [F.sum(c).cast("bigint").alias(c) for c in cols]
    summed = ledger.groupBy(*by).agg(*aggs) if by else ledger.agg(*aggs)
    return summed.withColumn("stockout_rate", F.col("stockout_units").cast("double")
                             / F.greatest(F.col("demand_units"), F.lit(1)))
