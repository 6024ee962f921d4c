"""Catalog and series ingestion jobs over saved documents."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import catalog
from shelfline.operators.replenishment import value_counts
from shelfline.session import output_dir
from shelfline.sources import documents
from shelfline.sources.sinks import write_and_reload, write_table
from shelfline.sources.tables import Tables


def product_json_read(spark: SparkSession, root: str) -> DataFrame:
    files = documents.product_files(Tables(spark, root).catalog_files)
    return documents.parse_product_files(files)[0]


def product_classify(spark: SparkSession, root: str) -> DataFrame:
    return catalog.classify_products(product_json_read(spark, root), default=None)


def pack_size_extract(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extract_pack_size(product_json_read(spark, root))


def catalog_master(spark: SparkSession, root: str) -> DataFrame:
    return catalog.build_product_master(product_json_read(spark, root), Tables(spark, root).products)


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Validated product master, written; skipped-file and per-category counts as side outputs."""
    t = Tables(spark, root)
    rows, skipped = documents.parse_product_files(documents.product_files(t.catalog_files))
    written = write_and_reload(catalog.build_product_master(rows, t.products),
                               output_dir(spark, root, "catalog/dim_product"))
    write_and_reload(skipped, output_dir(spark, root, "catalog/skipped_files"))
    write_and_reload(value_counts(written, "category", "products"), output_dir(spark, root, "catalog/by_category"))
    return written


def products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(catalog_master(spark, root), "category", "products")


def catalog_increment(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Append the search-page products that the stored catalog lacks, and return these new entries.

    The stored codes are the product master's barcodes plus earlier additions,
    so a rerun after a stop appends only what is still missing.  ``limit`` keeps
    the first that many new codes.
    """
    t = Tables(spark, root)
    store = output_dir(spark, root, "catalog/additions_by_run")
    entries = documents.search_page_entries(t.catalog_files)
    stored = t.products.select(F.col("barcode").alias("code"))
    existing = _read_if_present(spark, store)
    if existing is not None:
        stored = stored.unionByName(existing.select("code"))
    fresh = catalog.new_catalog_entries(entries, stored, limit)
    return write_and_reload(fresh, f"{store}/run={uuid.uuid4().hex}")


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as stopped:
        if stopped.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # a first run that was stopped left no file


def series_ingest(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> DataFrame:
    """Flattened series, named by ``names`` where it has their id; written per series (one folder each) and combined."""
    obs = documents.series_observations(Tables(spark, root).series_responses, names=names)
    combined = write_and_reload(obs, output_dir(spark, root, "series/combined"))
    write_table(combined, output_dir(spark, root, "series/by_series"), partition_by=("series_id",))
    return combined
