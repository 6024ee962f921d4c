"""Writers: whole-table overwrite in Parquet or header CSV, and JDBC export."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``.

    Spark's overwrite commit writes the new files to a staging folder and moves
    them into place when the job commits, so a rerun after a failure rewrites
    the whole table and never leaves rows of two runs mixed.  CSV gets a header
    and ``yyyy-MM-dd`` dates.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    else:
        writer.format(fmt).save(path)


def write_and_reload(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    write_table(df, path, **kwargs)
    fmt = kwargs.get("fmt", "parquet")
    reader = df.sparkSession.read
    if fmt == "csv":
        return reader.schema(df.schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    return reader.format(fmt).load(path)


CURRENT = "CURRENT"  # names the folder of the last complete publication


def publish(tables: Mapping[str, DataFrame], base: str,
            derive: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]] | None = None) -> dict[str, DataFrame]:
    """Replace all ``tables`` below ``base`` at once and return them as written.

    They go to a new folder, and only when all are complete does the pointer
    file move to it, in one rename.  A stop before that leaves readers with the
    tables of the run before, so they never see two runs mixed.  Earlier folders
    stay for readers that are still using them.  ``derive`` makes further tables
    of the same publication from those just written.
    """
    spark = next(iter(tables.values())).sparkSession
    run = f"run-{uuid.uuid4().hex}"
    written: dict[str, DataFrame] = {}

    def write(some: Mapping[str, DataFrame]) -> None:
        for name, df in some.items():
            df.write.parquet(f"{base}/{run}/{name}")
            written[name] = spark.read.parquet(f"{base}/{run}/{name}")

    write(tables)
    if derive is not None:
        write(derive(dict(written)))
    _point(spark, base, run)
    return written


def published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the last complete publication below ``base``."""
    run = spark.read.text(f"{base}/{CURRENT}").first()["value"]
    return spark.read.parquet(f"{base}/{run}/{name}")


def _point(spark: SparkSession, base: str, run: str) -> None:
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    draft, target = hadoop.Path(f"{base}/{run}/{CURRENT}"), hadoop.Path(f"{base}/{CURRENT}")
    out = draft.getFileSystem(conf).create(draft, True)
    try:
        out.write(bytearray(run.encode()))
    finally:
        out.close()
    kind = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    files = hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf)
    files.rename(draft, target, options)


def write_by_month(df: DataFrame, path: str, day: str = "date") -> None:
    """Write partitioned by year and month of ``day`` (NULL days in their own partition)."""
    parts: dict[str, Column] = {"year": F.year(day), "month": F.month(day)}
    write_table(df.withColumns(parts), path, partition_by=("year", "month"))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Bulk-insert ``df`` into a relational table through JDBC in batches of ``batch_size``."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode=mode, properties=props)
