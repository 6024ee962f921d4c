"""Job-level laws: restart safety, round trips, rerun idempotence and approximation bounds."""

import datetime as dt
import math

from pyspark.sql import functions as F
from shelfline.plans import catalog_jobs, dashboard_jobs, inputs
from shelfline.plans import pipelines, star_jobs
from shelfline.sources.tables import Tables


def _feed_files(spark, root, folder, parts=3):
    """Split store_sales into ``parts`` Parquet files in loaded_at order, as a feed would deliver them."""
    sales = Tables(spark, root).store_sales
    ranked = sales.withColumn("_t", F.unix_micros("loaded_at"))
    bounds = ranked.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [-math.inf, *bounds, math.inf]
    paths = []
    for i in range(parts):
        chunk = ranked.filter((F.col("_t") > edges[i]) & (F.col("_t") <= edges[i + 1])).drop("_t")
        path = f"{folder}/part{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src, feed):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(feed)


def test_catalog_increment_is_rerunnable(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.shelfline.output.dir")
    spark.conf.set("spark.shelfline.output.dir", str(tmp_path))
    try:
        some = catalog_jobs.catalog_increment(spark, root, limit=3).collect()
        rest = catalog_jobs.catalog_increment(spark, root).collect()
        assert len(some) == 3 and rest and catalog_jobs.catalog_increment(spark, root).count() == 0
    finally:
        spark.conf.set("spark.shelfline.output.dir", before)
    codes = [r.code for r in some + rest]
    assert len(codes) == len(set(codes))
    stored = {r.barcode for r in Tables(spark, root).products.collect()}
    assert not stored & set(codes)
    assert all(c == c.strip() and c for c in codes)


def test_approximate_aggregates_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.month: r for r in dashboard_jobs.sales_distinct_approx(spark, root).collect()}
    cleaned = inputs.cleaned_sales(spark, root).filter(F.col("date").isNotNull())
    exact = (cleaned.groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.countDistinct("store_id").alias("stores"), F.countDistinct("product_id").alias("products"),
                  F.countDistinct("sale_id").alias("sales")).collect())
    for e in exact:
        for c in ("stores", "products", "sales"):
            assert abs(approx[e.month][c] - e[c]) <= 0.05 * e[c]
    reach = {r.date: r for r in dashboard_jobs.distribution_reach_approx(spark, root).collect()}
    sold = {}
    for r in inputs.valid_sales(spark, root).dropna(subset=["date", "product_id", "store_id"]).collect():
        sold.setdefault(r.date, set()).add((r.store_id, r.product_id))
    assert reach.keys() == sold.keys()
    for day in sorted(sold)[::50]:
        pairs = set().union(*(sold.get(day - dt.timedelta(days=k), set()) for k in range(28)))
        for got, want in zip(reach[day][1:], ({s for s, _ in pairs}, {p for _, p in pairs}, pairs)):
            assert abs(got - len(want)) <= max(1, 0.05 * len(want))
    q = dashboard_jobs.sales_amount_quantiles_approx(spark, root).collect()
    pub = inputs.published_sales(spark, root).join(Tables(spark, root).products.select("product_id", "category"),
                                                  "product_id")
    for r in q:
        amounts = sorted(x.sales_amount for x in pub.filter(F.col("category").eqNullSafe(r.category))
                         .filter(F.col("sales_amount").isNotNull()).select("sales_amount").collect())
        n = len(amounts)
        assert r.n == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, math.floor((qq - 0.01) * n))
            hi = min(n, math.ceil((qq + 0.01) * n))
            assert amounts[lo - 1] <= v <= amounts[hi - 1]


def test_star_publish_and_refresh(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.row_count for r in star_jobs.star_publish(spark, root).collect()}
    assert len(counts) == 10 and counts["dim_date"] == 1461
    checks = star_jobs.star_constraint_check(spark, root)
    fact_sales_bad = checks.filter("table_name = 'fact_sales' AND constraint_type IN ('NOT_NULL', 'FOREIGN_KEY')") \
        .agg(F.sum("violations")).first()[0]
    assert counts["fact_sales"] + fact_sales_bad >= inputs.cleaned_sales(spark, root).count()
    assert counts["fact_sales"] <= inputs.cleaned_sales(spark, root).count()
    status = {r.stage: r.status for r in pipelines.daily_refresh(spark, root).collect()}
    assert set(status.values()) == {"OK"} and len(status) == 8


def test_refresh_stops_after_a_failure(spark, data_dir):
    def boom(spark, root):
        raise RuntimeError("stage failed")

    def ok(spark, root):
        return spark.range(3)

    rows = pipelines.daily_refresh(spark, f"{data_dir}/sf0.001", stages=[("a", ok), ("b", boom), ("c", ok)])
    assert [(r.stage, r.status, r.rows) for r in rows.collect()] == [("a", "OK", 3), ("b", "FAILED", None),
                                                                     ("c", "SKIPPED", None)]
