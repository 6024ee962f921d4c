"""Removal of lines that many documents share, against levelled runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A to Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class LineRuns:
    """Runs of line hashes, each with one row per line: documents that hold it, and the one that keeps it.

    ``add`` takes a batch of newer-to-older documents: lines that no run knows
    are kept by the batch's largest id, known ones only add to the count.  Once
    ``fanout`` runs stand on a level they are compacted into one on the next,
    so a batch is compared with few runs however many batches came before.
    """

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def add(self, batch: DataFrame, key: str) -> None:
        lines = batch.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max(key).alias("newest"))
        fresh = reduce(lambda left, run: left.join(run, HASH, "left_anti"), self._runs(), lines)
        if self._runs():
            lines = lines.select(*HASH, "n_docs", F.lit(None).cast(lines.schema["newest"].dataType).alias("keeper"))
            fresh = fresh.select(*HASH, F.lit(0).cast("long").alias("n_docs"), F.col("newest").alias("keeper"))
            run = self._merged([lines, fresh])
        else:
            run = lines.withColumnRenamed("newest", "keeper")
        self.levels[0].append(materialize(run.sortWithinPartitions(*HASH)))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(materialize(self._merged(level).sortWithinPartitions(*HASH)))
                self.levels[depth] = []

    def lines(self) -> DataFrame:
        """All runs merged: ``h1``, ``h2``, ``n_docs`` and ``keeper``."""
        return self._merged(self._runs())


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_chars: int = 40, min_docs: int = 5, batches: int = 4, counts: bool = True) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except in the largest id that holds them.

    ``docs`` comes back with ``text`` rebuilt from the lines that stay, plus, with
    ``counts``, ``n_lines`` (before dropping) and ``n_dropped``, which replace
    columns of these names.  Other columns stay as they are.  Lines are equal when their
    ``line_key`` is; keys under ``min_chars`` code points never count.  A null
    text is one empty line and stays null.  Rows that repeat an id count as one
    document and lose the same lines; a null id is older than any other.  An
    empty table gives an empty one.
    """
    columns = [c for c in docs.columns if not counts or c not in ("n_lines", "n_dropped")]
    found = (docs.select(F.col(key).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"))
             .where(F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars)  # as long as the key, and cheaper
             .select("id", "pos", F.xxhash64(line_key(F.col("line"))).alias("h1"),
                     F.xxhash64(F.lit(7), line_key(F.col("line"))).alias("h2")))
    edges = docs.select(F.percentile_approx(key, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    part = sum((F.when(F.col("id") > F.lit(e), 0).otherwise(1) for e in edges), F.lit(0))
    held = written(found.groupBy(*HASH, "id").agg(F.collect_set("pos").alias("places"))
                   .withColumn("part", part), partition_by="part")
    runs = LineRuns()
    for k in range(len(edges) + 1):
        runs.add(held.where(F.col("part") == k), "id")
    shared = materialize(runs.lines().where(F.col("n_docs") >= min_docs).select(*HASH, "keeper"))
    dropped = (held.join(shared, HASH).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("_id")).agg(F.flatten(F.collect_list("places")).alias("_places")))
    lines = F.split(F.coalesce(F.col("body"), F.lit("")), "\n")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_places")),
        lambda i: F.get(F.col("_lines"), i))
    # apart from the text, a row travels in one struct, so that no name can clash with those used here
    row = F.struct(F.col(key).alias("key"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns) if c != text])
    joined = (docs.select(row.alias("row"), F.col(text).alias("body"))
              .join(dropped, F.col("row.key").eqNullSafe(F.col("_id")), "left")
              .withColumn("_lines", F.when(F.col("_places").isNotNull(), lines))
              .withColumn("_kept", kept))
    n_lines = F.size(lines).cast("long")
    n_dropped = F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long")
    return joined.select(
        *[F.coalesce(F.array_join("_kept", "\n"), F.col("body")).alias(text) if c == text else F.col("row")[f"c{k}"].alias(c)
          for k, c in enumerate(columns)],
        *([n_lines.alias("n_lines"), n_dropped.alias("n_dropped")] if counts else []))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many lines it had and lost, and the digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
