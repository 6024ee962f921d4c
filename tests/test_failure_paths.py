"""Failures leave earlier results alone, and empty or oddly laid out inputs give defined results."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfline.operators import cleaning
from shelfline.operators.demand import forecast_accuracy
from shelfline.plans import inventory_jobs, star_jobs
from shelfline.session import output_dir
from shelfline.sources import tables

SALES = ("sale_id string, date string, product_id string, store_id string, date_id int, quantity_sold int, "
         "promotion_flag int, unit_price double, discount double, sales_amount double, loaded_at timestamp")


def _sale(sale_id, day, loaded, amount=10.0):
    return sale_id, day, "P1", "S1", None, 1, 0, amount, 0.0, amount, dt.datetime.fromisoformat(loaded)


def test_inputs_of_the_same_name_keep_separate_outputs(spark):
    assert output_dir(spark, "/data/us/current", "x") != output_dir(spark, "/data/eu/current", "x")
    assert output_dir(spark, "/data/us/current/", "x") == output_dir(spark, "/data/us/current", "x")


def test_no_valid_sales_is_an_error(spark):
    sales = cleaning.clean_sales(spark.createDataFrame([_sale("A", "2025-01-01", "2025-01-01T10:00", -1.0)], SALES))
    with pytest.raises(ValueError, match="no valid sales"):
        cleaning.valid_sales(sales)


def test_a_failed_audit_leaves_the_published_ledger(spark, tmp_path, monkeypatch):
    path = output_dir(spark, str(tmp_path), "derived/fact_inventory")
    spark.range(3).write.mode("overwrite").parquet(path)
    broken = spark.createDataFrame([(5, 0, 1, 0, 0, 9, 1, 0)], "opening_stock int, received_units int, sold_units int, "
                                   "damaged_units int, expired_units int, closing_stock int, demand_units int, stockout_units int")
    monkeypatch.setattr(inventory_jobs, "stock_ledger_shrink", lambda spark, root: broken)
    with pytest.raises(ValueError, match="closing_mismatch"):
        inventory_jobs.inventory_build(spark, str(tmp_path))
    assert spark.read.parquet(path).count() == 3


def test_forecast_of_a_steady_demand_is_exact(spark):
    start = dt.date(2025, 1, 6)
    rows = spark.createDataFrame([("P1", "W1", start + dt.timedelta(days=k), 3) for k in range(84)],
                                 "product_id string, warehouse_id string, date date, demand_units int")
    row = forecast_accuracy(rows).first()
    assert (row.actual_units, round(row.forecast_units, 6), round(row.mae, 6), row.plain_mae) == (84, 84.0, 0.0, 0.0)


def test_exports_must_have_their_declared_types(spark, tmp_path, data_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/store_sales.parquet").withColumn("unit_price", F.lit("free")).drop("store_id").write.parquet(
        str(tmp_path / "store_sales.parquet"))
    with pytest.raises(ValueError, match="store_id is missing, not string; unit_price is string, not double"):
        tables.read_fact(spark, str(tmp_path), "store_sales")


def test_star_is_not_published_without_sales_or_suppliers(spark, data_dir, tmp_path):
    for empty in ("store_sales", "suppliers"):
        root = tmp_path / empty
        root.mkdir()
        for path in Path(data_dir, "sf0.001").glob("*.parquet"):
            (root / path.name).symlink_to(path)
        (root / f"{empty}.parquet").unlink()
        spark.read.parquet(f"{data_dir}/sf0.001/{empty}.parquet").limit(0).write.parquet(str(root / f"{empty}.parquet"))
        with pytest.raises(ValueError, match="refusing to publish"):
            star_jobs.star_publish(spark, str(root))
