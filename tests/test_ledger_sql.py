import pytest
from helpers import duck, duck_difference, rows_of, same_rows

from shelfline.plans import dashboard_jobs, inventory_jobs, supply_jobs
from shelfline.plans import operations_sql as sql

LARGE = [(inventory_jobs.stock_grid, sql.STOCK_GRID_SQL), (inventory_jobs.stock_ledger, sql.STOCK_LEDGER_SQL)]
SMALL = [(inventory_jobs.opening_stock, sql.OPENING_STOCK_SQL), (supply_jobs.demand_profile, sql.DEMAND_PROFILE_SQL)]


@pytest.mark.parametrize("job,query", LARGE, ids=[j.__name__ for j, _ in LARGE])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_large_outputs_match_reference_sql(spark, data_dir, tmp_path, scale, job, query):
    root = f"{data_dir}/{scale}"
    out = str(tmp_path / "got")
    job(spark, root).write.mode("overwrite").parquet(out)
    assert duck_difference(root, query, out) == (0, 0)


@pytest.mark.parametrize("job,query", SMALL, ids=[j.__name__ for j, _ in SMALL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_small_outputs_match_reference_sql(spark, data_dir, scale, job, query):
    root = f"{data_dir}/{scale}"
    same_rows(rows_of(job(spark, root)), duck(root, query), rel=1e-9, abs_tol=1e-9)


def test_shrink_ledger_matches_recursive_sql(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "ledger")
    inventory_jobs.stock_ledger_shrink(spark, root).write.mode("overwrite").parquet(out)
    assert duck_difference(root, sql.STOCK_LEDGER_SHRINK_SQL, out) == (0, 0)


DERIVED = [(inventory_jobs.inventory_summary, sql.INVENTORY_SUMMARY_SQL),
           (dashboard_jobs.stockout_hotspots, sql.STOCKOUT_HOTSPOTS_SQL),
           (dashboard_jobs.lost_sales_by_category, sql.LOST_SALES_BY_CATEGORY_SQL),
           (dashboard_jobs.warehouse_health, sql.WAREHOUSE_HEALTH_SQL),
           (supply_jobs.review_snapshots, sql.REVIEW_SNAPSHOTS_SQL)]


@pytest.mark.parametrize("job,query", DERIVED, ids=[j.__name__ for j, _ in DERIVED])
def test_ledger_reports_match_reference_sql(spark, data_dir, job, query):
    root = f"{data_dir}/odd"
    same_rows(rows_of(job(spark, root)), duck(root, query), rel=1e-9, abs_tol=1e-6)


COMBINED = [(dashboard_jobs.executive_overview, sql.EXECUTIVE_OVERVIEW_SQL),
            (dashboard_jobs.cost_breakdown, sql.COST_BREAKDOWN_SQL)]


@pytest.mark.parametrize("job,query", COMBINED, ids=[j.__name__ for j, _ in COMBINED])
def test_combined_dashboards_match_reference_sql(spark, data_dir, job, query):
    root = f"{data_dir}/odd"
    same_rows(rows_of(job(spark, root)), duck(root, query), rel=1e-9, abs_tol=1e-6)


def test_replenishment_plan_matches_reference_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    same_rows(rows_of(supply_jobs.replenishment_plan(spark, root)), duck(root, sql.REPLENISHMENT_PLAN_SQL),
              rel=1e-9, abs_tol=1e-6)
