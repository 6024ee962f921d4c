"""Intermediate tables in the cluster's shared folder, and distributed helpers built on them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import materialize, shared_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_listeners: list[list[DataFrame]] = []


def written(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The table outlives lost executors and cuts the lineage.  Spark removes its
    folder when the session's file system closes.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    for listener in _listeners:
        listener.append(table)
    return table


@contextmanager
def collected() -> Iterator[list[DataFrame]]:
    """List the tables that ``written`` makes meanwhile, so that they can be discarded once they have served."""
    made: list[DataFrame] = []
    _listeners.append(made)
    try:
        yield made
    finally:
        _listeners[:] = [x for x in _listeners if x is not made]


def discard(table: DataFrame) -> None:
    """Delete the folder of a table that ``written`` returned and that nothing reads any more."""
    path = _folders.pop(table, None)
    if path is not None:
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``edges`` (columns ``a`` and ``b``, long).

    Each round lets an id and its current root take the smallest root among
    their neighbours, then halves the paths, so the number of rounds grows with
    the logarithm of a chain's length.  Returns ``id`` and ``component``.
    """
    links = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    roots = materialize(links.groupBy(F.col("a").alias("id")).agg(
        F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        # what the neighbours' roots offer to an id, and to the root that it has now
        offers = (links.join(roots.select(F.col("id").alias("b"), F.col("component").alias("offer")), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("offer").alias("offer")))
        taken = roots.join(offers, "id").select("id", "component", F.least("component", "offer").alias("best"))
        for_roots = taken.groupBy(F.col("component").alias("root")).agg(F.min("best").alias("root_best"))
        hooked = taken.join(for_roots, F.col("component") == F.col("root")).select(
            "id", F.col("component").alias("before"), F.least("best", "root_best").alias("component"))
        jumps = hooked.select(F.col("id").alias("component"), F.col("component").alias("further"))
        stepped = materialize(hooked.join(jumps, "component", "left").select(
            "id", "before", F.least("component", F.coalesce("further", "component")).alias("component")))
        changed = stepped.where("component <> before").limit(1).count()
        roots = stepped.select("id", "component")
        if not changed:
            return roots
