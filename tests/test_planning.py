"""Order cover, receipt matching, transfers, expiry outlook, restatement and ledger updates on small rows built here."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfline.operators import cleaning, inventory
from shelfline.operators.calendar import iso_calendar
from shelfline.sources import sinks

START = dt.date(2025, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


LOTS = "shipment_id string, product_id string, warehouse_id string, receipt_date date, expiry_date date, " \
       "remaining_units bigint, unit_cost double, analysis_date date"
PROFILE = "product_id string, warehouse_id string, avg_daily_demand double"


def _sale(sale_id, date, units, amount, loaded, store="S"):
    return (sale_id, date, 0, "P", store, units, 1.0, 0.0, amount, 0, dt.datetime(2025, 6, loaded, 12))


SALES = "sale_id string, date string, date_id int, product_id string, store_id string, quantity_sold int, unit_price double, " \
        "discount double, sales_amount double, promotion_flag int, loaded_at timestamp"


def test_restatement_moves_months(spark):
    rows = [_sale("same", "2025-01-05", 2, 20.0, 1), _sale("same", "2025-01-05", 2, 20.0, 1), _sale("same", "2025-01-05", 2, 20.0, 9),
            _sale("moved", "2025-01-31", 1, 10.0, 1), _sale("moved", "2025-02-01", 1, 10.0, 2),
            _sale("more", "2025-02-03", 1, 5.0, 1), _sale("more", "2025-02-03", 4, None, 3), _sale("undated", "n/a", None, 7.0, 1)]
    restated = cleaning.restated_sales(spark.createDataFrame(rows, SALES))
    assert {r.sale_id: (r.quantity_sold, r.corrected) for r in restated.collect()} == {
        "same": (2, False), "moved": (1, True), "more": (4, True), "undated": (None, False)}
    got = {r.month: tuple(r[1:]) for r in cleaning.restatement_by_month(restated).select(
        "month", "first_revenue", "last_revenue", "first_units", "last_units", "corrected_sales").collect()}
    assert got == {dt.date(2025, 1, 1): (30.0, 20.0, 3, 2, 0), dt.date(2025, 2, 1): (5.0, 10.0, 1, 5, 2), None: (7.0, 7.0, 0, 0, 0)}


MOVES = "product_id string, warehouse_id string, date date, demand_units bigint, received_units bigint, _sale_day int"


@pytest.mark.parametrize("first_new, last_new", [(-3, 5), (5, 45), (31, 40), (10, 20)])
def test_updated_ledger_equals_a_rebuild(spark, first_new, last_new):
    rng = random.Random(first_new)
    keys = [("P", "A"), ("P", "B"), ("Q", "A"), ("Q", "B")]
    products = spark.createDataFrame([("P",), ("Q",)], "product_id string")
    warehouses = spark.createDataFrame([("A",), ("B",)], "warehouse_id string")
    some = lambda a, b, among: {(*rng.choice(among), day(rng.randint(a, b))): (rng.randint(0, 60), rng.choice([0, 0, 90])) for _ in range(40)}
    frame = lambda rows: spark.createDataFrame([(*k, *v, 1) for k, v in rows.items()], MOVES)
    old = some(0, 30, keys) | {("P", "A", day(0)): (1, 0), ("P", "A", day(30)): (1, 0)}
    new = some(first_new, last_new, keys[:2])
    stored = inventory.stock_ledger_shrink(inventory.grid_with_opening(products, warehouses, frame(old)), shrink_rate=0.05).cache()
    changes = inventory.ledger_changes(stored, frame(new), 0.05)
    got = {(r.product_id, r.warehouse_id, r.date): tuple(r)[3:-1] for r in [*stored.withColumn("p", F.lit(0)).collect(), *changes.collect()]}

    both = {k: tuple(map(sum, zip(old.get(k, (0, 0)), new.get(k, (0, 0))))) for k in old | new}
    opening = stored.filter(F.col("date") == F.lit(day(0))).select("product_id", "warehouse_id", "opening_stock")
    grid = inventory.grid_with_opening(products, warehouses, frame(both)).drop("opening_stock")
    want = {(r.product_id, r.warehouse_id, r.date): tuple(r)[3:] for r in inventory.stock_ledger_shrink(grid, opening, 0.05).collect()}
    assert got == want
    before = {(r.product_id, r.warehouse_id, r.date): r.closing_stock for r in stored.collect()}
    assert all(r.previous_closing == before.get((r.product_id, r.warehouse_id, r.date)) for r in changes.collect())


def test_ledger_without_new_movements_stays(spark):
    row = [("P", "A", START, 5, 1, 0, 0, 0, 1, 0, 0, 4)]
    stored = spark.createDataFrame(row, inventory.LEDGER_SCHEMA)
    assert inventory.ledger_changes(stored, spark.createDataFrame([], MOVES)).count() == 0


def test_publication_changes_in_one_step(spark, tmp_path):
    base = str(tmp_path / "tables")
    sinks.publish({"a": spark.range(1), "b": spark.range(2)}, base)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        sinks.publish({"a": spark.range(5), "b": broken}, base)
    assert [sinks.published(spark, base, t).count() for t in "ab"] == [1, 2]
    sinks.publish({"a": spark.range(5), "b": spark.range(6)}, base)
    assert [sinks.published(spark, base, t).count() for t in "ab"] == [5, 6]


def test_iso_calendar(spark):
    sold = spark.createDataFrame([(None,), (dt.date(2024, 12, 30),), (dt.date(2025, 5, 1),)], "date date")
    rows = {r.date: r for r in iso_calendar(sold).collect()}
    assert len(rows) == 732 and min(rows) == dt.date(2024, 12, 30) and max(rows) == dt.date(2026, 12, 31)
    r = rows[dt.date(2025, 12, 29)]
    assert (r.date_id, r.week, r.year, r.month_name, r.quarter, r.day_of_week) == (20251229, 1, 2025, "December", "Q4", "Monday")
