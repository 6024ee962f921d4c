"""End-to-end jobs: the nightly ETL and the scheduled refresh of every job in order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import cleaning, quality
from shelfline.session import output_dir
from shelfline.sources.sinks import publish
from shelfline.sources.tables import FACT_TABLES, read_fact

log = logging.getLogger(__name__)


def etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Clean the five raw facts, write the processed tables with derived measures, and report on their quality.

    The inputs must have their declared types (see ``read_fact``).  The quality
    suite reads the tables just written, so nothing is cleaned twice, and sees
    them without their derived columns.  A FAIL in the report never stops the run.
    All outputs change over in one step.
    """
    raw = {name: read_fact(spark, root, name) for name in FACT_TABLES}
    cleaned = {
        "fact_sales": ("store_sales", cleaning.clean_sales, ["revenue", "gross_sales"]),
        "fact_inventory": ("stock_levels", lambda df: cleaning.stock_measures(cleaning.clean_stock_levels(df)),
                           ["stockout_rate", "inventory_value"]),
        "fact_purchase_orders": ("purchase_orders", cleaning.clean_purchase_orders, []),
        "fact_shipments": ("shipments", cleaning.clean_shipments, ["damage_rate"]),
        "fact_inventory_aging": ("inventory_lots", cleaning.clean_lots, ["inventory_value"]),
    }
    written = publish({name: clean(raw[source]) for name, (source, clean, _) in cleaned.items()},
                      output_dir(spark, root, "processed_runs"),
                      lambda tables: {"quality_report": quality.quality_report(
                          *[tables[name].drop(*derived) for name, (_, _, derived) in cleaned.items()])})
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    return quality.union_all([
        count(raw[source], "rows_in").crossJoin(count(written[name], "rows_out"))
        .select(F.lit(name).alias("table_name"), "rows_in", "rows_out") for name, (source, _, _) in cleaned.items()])


def refresh_stages():
    """The scheduled stages in dependency order, each a (spark, root) job.

    The first stage cleans the facts and the stock job builds the ledger; the
    stages after them read the tables they wrote.  A stage that runs without the
    first one cleans the exports itself.
    """
    from shelfline.plans import aging_jobs, catalog_jobs, inventory_jobs, star_jobs, supply_jobs

    processed = set()

    def etl(spark: SparkSession, root: str) -> DataFrame:
        report = etl_run(spark, root)
        processed.add(root)
        return report

    on_facts = lambda job: lambda spark, root, *ledger: job(spark, root, *ledger, stored=root in processed)
    on_ledger = lambda job: lambda spark, root: job(spark, root, inventory_jobs.stored_ledger(spark, root))
    return [("etl_run", etl), ("catalog_build", catalog_jobs.catalog_build),
            ("series_ingest", catalog_jobs.series_ingest), ("inventory_build", on_facts(inventory_jobs.inventory_build)),
            ("shipment_scoring", on_facts(supply_jobs.shipment_scoring)),
            ("aging_build", on_ledger(on_facts(aging_jobs.aging_build))),
            ("replenishment_plan", on_ledger(supply_jobs.replenishment_plan)),
            ("star_publish", on_facts(star_jobs.star_publish))]


def daily_refresh(spark: SparkSession, root: str, stages=None) -> DataFrame:
    """Run every stage in order; on a failure the later stages are skipped.

    Each stage overwrites its own outputs whole, so a rerun after a stop or a
    failure ends with the same outputs as one clean run.  Returns one row per
    stage with status OK, FAILED or SKIPPED and the row count of its result.
    """
    results = []
    failed = False
    for name, job in (stages or refresh_stages()):
        if failed:
            results.append((name, "SKIPPED", None))
            continue
        try:
            results.append((name, "OK", job(spark, root).count()))
        except Exception:
            log.exception("stage %s failed", name)
            failed = True
            results.append((name, "FAILED", None))
    return spark.createDataFrame(results, "stage string, status string, rows bigint")
