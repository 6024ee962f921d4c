"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents that the one before kept, after these have been
written and read again.  Null, repeated and clashingly named columns pass through
unchanged; what a stage does with null texts and ids is said at the operator that
it calls.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontaminate import drop_leaks
from shelfline.llm.line_dedup import drop_shared_lines
from shelfline.llm.overlap_join import keep_one_of_each
from shelfline.llm.packing import pack_documents
from shelfline.llm.quality_rules import keep_good
from shelfline.llm.tables import collected, discard, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_last = threading.local()  # holds the tables that the latest stage made for its own use


def _following(previous: bool) -> Callable[[Stage], Stage]:
    """Keep the disk in bounds: with ``previous``, what the stage before made for itself is deleted first.

    That stage's result has been written by then, so nothing reads those tables any more.
    """
    def wrap(stage: Stage) -> Stage:
        @wraps(stage)
        def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            for table in getattr(_last, "tables", []) if previous else []:
                discard(table)
            with collected() as _last.tables:
                return stage(spark, docs, sf_dir)
        return run
    return wrap


@_following(previous=False)
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


@_following(previous=True)
def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


@_following(previous=True)
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


@_following(previous=True)
def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_following(previous=True)
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, placed in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("lines", lines), ("near_copies", near_copies), ("benchmark", benchmark), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        before, docs = docs, written(stage(spark, docs, sf_dir))
        discard(before)
    return STAGES[-1][1](spark, docs, sf_dir)
