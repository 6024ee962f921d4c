"""Worked examples and brute-force checks of the business rules, on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfline.operators import catalog, cleaning, inventory, network
from shelfline.operators.calendar import calendar_days

D = dt.date


def day(n):
    return D(2025, 1, 1) + dt.timedelta(days=n - 1)


def ledger_inputs(spark, rows, opening):
    grid = spark.createDataFrame([("P1", "W1", day(i + 1), d, r) for i, (d, r) in enumerate(rows)],
                                 "product_id string, warehouse_id string, date date, demand_units bigint, "
                                 "received_units bigint")
    op = spark.createDataFrame([("P1", "W1", opening)], "product_id string, warehouse_id string, opening_stock bigint")
    return grid, op


def test_shrink_ledger_worked_example(spark):
    grid, op = ledger_inputs(spark, [(300, 0), (500, 0), (0, 250), (100, 0)], 750)
    got = [(r.opening_stock, r.damaged_units, r.sold_units, r.stockout_units, r.closing_stock)
           for r in inventory.stock_ledger_shrink(grid, op).orderBy("date").collect()]
    assert got == [(750, 2, 300, 0, 448), (448, 1, 447, 53, 0), (0, 0, 0, 0, 250), (250, 0, 100, 0, 150)]


def test_lost_sales_ledger_example(spark):
    grid, op = ledger_inputs(spark, [(500, 0)], 448)
    r = inventory.stock_ledger(grid, op).first()
    assert (r.sold_units, r.stockout_units, r.closing_stock, r.stockout_flag) == (448, 52, 0, 1)


def loop_ledger(opening, rows, rate=0.0):
    out, bal = [], opening
    for d, r in rows:
        dmg = min(round(bal * rate), bal)
        avail = max(bal + r - dmg, 0)
        sold = min(d, avail)
        out.append((bal, dmg, sold, d - sold, avail - sold))
        bal = avail - sold
    return out


def lot_frames(spark):
    lots_df = spark.createDataFrame(
        [("SH1", "P1", "W1", day(1), 100), ("SH2", "P1", "W1", day(5), 50), ("SH3", "P1", "W1", day(9), 80),
         ("SH4", "P2", "W1", day(3), 10)],
        "shipment_id string, product_id string, warehouse_id string, receipt_date date, received_units bigint")
    ledger = spark.createDataFrame(
        [("P1", "W1", day(i), {2: 120, 6: 10}.get(i, 0)) for i in range(1, 11)],
        "product_id string, warehouse_id string, date date, sold_units bigint")
    return lots_df, ledger


def test_pack_size_and_classify(spark):
    texts = ["400 g", "400g", "1,5 L", "6 x 33 cl", "1,000 g", "kg", None, "500 ml"]
    df = spark.createDataFrame([(t,) for t in texts], "quantity string")
    size, unit = catalog.pack_size(F.col("quantity"))
    got = [(r.s, r.u) for r in df.select(size.alias("s"), unit.alias("u")).collect()]
    assert got == [(400.0, "g"), (400.0, "unit"), (1.5, "L"), (6.0, "cl"), (1.0, "g"), (None, "unit"),
                   (None, "unit"), (500.0, "ml")]
    cats = spark.createDataFrame([("Snacks, Beverages",), ("Steak",), ("Dishwashing soap",), ("Cheese",), (None,)],
                                 "c string")
    assert [r.k for r in cats.select(catalog.classify(F.col("c")).alias("k")).collect()] == \
        ["Food & Beverages", "Food & Beverages", "Personal Care", None, None]


def test_calendar_weeks(spark):
    cal = calendar_days(spark)
    assert cal.count() == 1461
    weeks = {r.date: (r.week, r.day_of_week, r.month_name, r.date_id)
             for r in cal.filter(F.col("date").isin(D(2024, 12, 30), D(2027, 1, 1))).collect()}
    assert weeks[D(2024, 12, 30)] == (53, 2, "December", 20241230)
    assert weeks[D(2027, 1, 1)][0] == 0


def test_supplier_tier_quotas(spark):
    sup = spark.createDataFrame([(f"S{i:02d}", 5.0 - i / 10) for i in range(20)], "supplier_id string, "
                                                                                  "supplier_rating double")
    counts = {r.tier: r["count"] for r in network.tier_suppliers(sup).groupBy("tier").count().collect()}
    assert counts == {"Excellent": 4, "Good": 6, "Average": 7, "Poor": 3}


def test_purchase_order_repair_examples(spark):
    rows = [("A", 100, 120, "Received"), ("B", 100, None, "Received"), ("C", 100, 40, "Pending"),
            ("D", 105, 0, "Received"), ("E", 0, 5, "Received")]
    df = spark.createDataFrame(rows, "po_id string, ordered_quantity bigint, received_quantity bigint, "
                                     "order_status string")
    df = df.withColumns({"unit_cost": F.lit(1.0), "reorder_point": F.lit(0.0), "safety_stock": F.lit(0.0),
                         "order_date": F.lit(day(1)), "date_id": F.lit(1)})
    got = {r.po_id: r.received_quantity for r in cleaning.repair_purchase_orders(df).collect()}
    assert got == {"A": 100, "B": 90, "C": 0, "D": 94}


def test_sequential_ids_are_gap_free(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(f"s{i}", rnd.choice([None, day(rnd.randint(1, 9))])) for i in range(500)],
                               "sale_id string, date date")
    out = cleaning.sequential_ids(df, [F.col("date").isNull(), F.col("date"), F.col("sale_id")], "S", 9, "new_id")
    rows = out.collect()
    nums = sorted(int(r.new_id[1:]) for r in rows)
    assert nums == list(range(1, 501))
    ordered = sorted(rows, key=lambda r: int(r.new_id[1:]))
    keys = [(r.date is None, r.date or D(1, 1, 1), r.sale_id) for r in ordered]
    assert keys == sorted(keys)
    assert cleaning.sequential_ids(df.limit(1), [F.col("sale_id")], "S", 2, "n").first().n == "S01"


def test_first_per_key_prefers_earliest_then_nulls_first(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("a", 1, None), ("b", 5, "q")],
                               "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in cleaning.first_per_key(df, "k", [F.col("t"), F.col("v")]).collect()}
    assert got == {"a": (1, None), "b": (5, "q")}


def test_store_assignment_is_stable_and_regional(spark):
    stores = spark.createDataFrame([("ST1", "North"), ("ST2", "East"), ("ST3", None), ("ST4", " north")],
                                   "store_id string, region string")
    whs = spark.createDataFrame([("W1", "North"), ("W2", "North"), ("W3", "South")],
                                "warehouse_id string, region string")
    got = {r.store_id: (r.warehouse_id, r.pool_region) for r in network.assign_by_region(stores, whs).collect()}
    import hashlib
    h = int(hashlib.md5(b"ST1").hexdigest()[:8], 16)
    assert got["ST1"] == (["W1", "W2"][h % 2], "North")
    for s in ("ST2", "ST3", "ST4"):
        hs = int(hashlib.md5(s.encode()).hexdigest()[:8], 16)
        assert got[s] == (["W1", "W2", "W3"][hs % 3], None)


def test_first_per_key_deals_rows_out_before_it_sorts_them(spark):
    rows = spark.range(0, 2000, 1, 1).select(F.lit("hot").alias("k"), F.col("id").cast("string").alias("v"))
    first = cleaning.first_per_key(rows, "k", ["v"])
    assert [tuple(r) for r in first.collect()] == [("hot", "0")]
    plan = first._jdf.queryExecution().sparkPlan().toString().splitlines()
    lowest_sum = max(k for k, line in enumerate(plan) if "Aggregate" in line)
    assert any("RepartitionByExpression" in line or "Exchange" in line for line in plan[lowest_sum:])
