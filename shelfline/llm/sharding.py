"""Sharding of a corpus by K-d tree partitioning over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.session import materialize

DIGIT = 12
DIGITS = 4


def _coordinate(value: Column, dtype: str) -> Column:
    """Place a metadata value on a line from 0 to 1: logarithm of a number, first letters of a text."""
    if dtype in ("string",):
        code = F.conv(F.rpad(F.hex(F.substring(value, 1, 6)), 12, "0"), 16, 10).cast("double")
        return F.coalesce(code / 2.0 ** 48, F.lit(0.0))
    size = F.log1p(F.abs(value.cast("double"))) / 64
    return F.coalesce(F.least(F.when(value < 0, -size).otherwise(size) / 2 + 0.5, F.lit(1.0)), F.lit(0.0))


def _splits(points: DataFrame, axes: dict[int, int], shares: dict[int, float]) -> dict[int, int]:
    """Weighted quantile ``shares[node]`` of every node along its axis, digit by digit from the highest.

    Each digit takes one distributed histogram; only the digit found for each
    node reaches the driver.
    """
    nodes = sorted(axes)
    size = max(nodes) + 1
    on_axis = F.get(F.col("keys"), F.get(F.lit([axes.get(n, 0) for n in range(size)]), F.col("node").cast("int")))
    live = points.where(F.col("node").isin(nodes)).select("node", "weight", on_axis.alias("k"))
    prefix, below = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0.0)
    goal: dict[int, float] = {}
    for digit in reversed(range(DIGITS)):
        shift = digit * DIGIT
        near = live if digit == DIGITS - 1 else live.where(
            F.shiftright("k", shift + DIGIT) == F.get(F.lit([prefix.get(n, 0) for n in range(size)]),
                                                     F.col("node").cast("int")))
        counts = near.groupBy("node", F.shiftright("k", shift).alias("cell")).agg(F.sum("weight").alias("w"))
        running = counts.selectExpr(
            "node", "cell", "w", "sum(w) over (partition by node order by cell) as upto",
            "sum(w) over (partition by node) as whole")
        if digit == DIGITS - 1:
            goal_now = F.col("whole") * F.get(F.lit([shares.get(n, 0.5) for n in range(size)]), F.col("node").cast("int"))
        else:
            goal_now = F.get(F.lit([goal.get(n, 0.0) - below.get(n, 0.0) for n in range(size)]), F.col("node").cast("int"))
        found = (running.withColumn("goal", goal_now).where((F.col("upto") >= F.col("goal") - 1e-6))
                 .groupBy("node").agg(F.min_by(F.struct("cell", "w", "upto", "goal"), "cell").alias("x")))
        for row in found.collect():
            node, x = row["node"], row["x"]
            goal.setdefault(node, x["goal"])
            prefix[node] = x["cell"]
            below[node] += x["upto"] - x["w"]
    return prefix


def shard_by_size(docs: DataFrame, key: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("lang", "source"),
                  shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Give every document a shard of nearly equal bytes whose documents resemble each other.

    The corpus is split recursively at the weighted median (by bytes) along the
    metadata dimension on which the part is widest, until each part is one shard
    of about ``target_bytes``, or ``shards`` of them when given.  Text size is a
    dimension of its own.  Documents of equal text stay in one shard unless they
    alone would fill more than half of it; ties are ordered by a hash.

    Returns ``key``, ``size`` (UTF-8 bytes plus 1; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's documents
    from 0 without gaps.  Null metadata sorts first, repeated rows are documents
    of their own, and an empty table gives an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = dict(docs.dtypes)
    rows = written(docs.select(
        F.col(key).alias("id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
        *[_coordinate(F.col(m), kinds[m]).alias(f"m{i}") for i, m in enumerate(metadata)]))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    target = max(1, total / shards)

    same = ["size", "text_crc32"]
    spread = F.xxhash64("id", "size", "text_crc32")
    texts = rows.groupBy(*same).agg(F.sum("size").alias("weight"), *[F.min(f"m{i}").alias(f"m{i}") for i in range(len(metadata))])
    # at most two such texts for each shard, so that they can be broadcast
    large = materialize(texts.where((F.col("weight") > target / 2) & (F.col("weight") > F.col("size"))).select(*same))
    alone = rows.join(F.broadcast(large), same, "left_semi") if large.count() else rows.limit(0)
    single = alone.select(*same, F.col("size").alias("weight"), *[f"m{i}" for i in range(len(metadata))], spread.alias("tie"))
    groups = texts.join(F.broadcast(large), same, "left_anti").withColumn("tie", F.xxhash64(*same))
    dims = [F.log1p(F.col("size").cast("double")) / 32, *[F.col(f"m{i}") for i in range(len(metadata))]]
    # large groups come first on every axis, so that medians fall among small ones
    light = F.when(F.col("weight") > target / 100, 0).otherwise(1)
    low = F.pmod(F.col("tie"), F.lit(1 << 27))
    cells = [(light * F.lit(1 << 47) + F.floor(F.least(d, F.lit(0.999999)) * (1 << 20)) * (1 << 27) + low).cast("long") for d in dims]
    points = materialize(single.unionByName(groups).select(
        *same, "tie", "weight", F.array(*dims).alias("dims"), F.array(*cells).alias("keys"), F.lit(0).cast("long").alias("node")))

    pending = {0: (0, shards)}
    leaves: dict[int, int] = {}
    while pending:
        leaves |= {node: first for node, (first, n) in pending.items() if n == 1}
        inner = {node: span for node, span in pending.items() if span[1] > 1}
        if not inner:
            break
        width = points.groupBy("node").agg(*[
            (F.max(F.get("dims", F.lit(i))) - F.min(F.get("dims", F.lit(i)))).alias(f"w{i}") for i in range(len(dims))])
        axes = {r["node"]: max(range(len(dims)), key=lambda i: r[f"w{i}"]) for r in width.collect() if r["node"] in inner}
        if not axes:
            break
        at = _splits(points, axes, {n: (inner[n][1] // 2) / inner[n][1] for n in axes})
        size = max(pending) + 1
        pick = lambda values: F.get(F.lit([values.get(n, 0) for n in range(size)]), F.col("node").cast("int"))
        after = F.get("keys", pick(axes)) > pick(at)
        points = points.withColumn("node", F.when(pick(dict.fromkeys(axes, 1)) == 1, 2 * F.col("node") + 1 + after.cast("long"))
                                   .otherwise(F.col("node")))
        pending = {k: v for k, v in pending.items() if k not in inner} | {
            2 * n + 1 + side: (first + side * (count // 2), count // 2 if side == 0 else count - count // 2)
            for n, (first, count) in inner.items() for side in (0, 1)}
    shard = F.get(F.lit([leaves.get(n, 0) for n in range(max(leaves, default=0) + 1)]), F.col("node").cast("int"))
    placed = materialize(points.select(*same, "tie", shard.cast("int").alias("shard")))
    by_text = placed.join(F.broadcast(large), same, "left_anti").drop("tie")
    by_row = placed.join(F.broadcast(large), same, "left_semi").dropDuplicates([*same, "tie"])
    kept = rows.select("id", "size", "text_crc32")
    sharded = kept.join(by_text, same).unionByName(
        kept.withColumn("tie", spread).join(by_row, [*same, "tie"]).drop("tie"))
    return _with_slots(sharded).withColumnRenamed("id", key)


def _with_slots(sharded: DataFrame, width: int = 1 << 10) -> DataFrame:
    """Number the rows of each shard from 0: within small cells first, then shifted by the cells before."""
    celled = materialize(sharded.withColumn("cell", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(width))))
    starts = celled.groupBy("shard", "cell").count().selectExpr(
        "shard", "cell", "sum(count) over (partition by shard order by cell) - count as start")
    inside = celled.selectExpr("*", "row_number() over (partition by shard, cell order by id, text_crc32) - 1 as place")
    return inside.join(starts, ["shard", "cell"]).select(
        "id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return shard_by_size(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
