"""Stages keep what they should and leave other columns alone; the whole pipeline runs on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from shelfline.llm import toxicity
from shelfline.llm.decontaminate import drop_leaks
from shelfline.llm.line_dedup import drop_shared_lines
from shelfline.llm.overlap_join import keep_one_of_each
from shelfline.llm.quality_rules import keep_good

WORDS = ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for"]
# names that the operators use for columns of their own
NAMES = ["_counts", "_words", "_windows", "_marks", "_lines", "_votes", "kept", "base_failed", "quality_probability", "_id", "id", "_places",
         "_kept", "n_lines", "n_dropped", "component_id", "n_shingles", "item_id", "cosine", "row", "body", "h1", "none", "_gone", "_leak"]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) if rng.random() < 0.4 else "".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    texts = [_prose(rng, 120) for _ in range(20)]
    texts += [texts[0], None, "", "too short", _prose(rng, 4000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return table.select(*[(F.col("doc_id") * 100 + k).alias(name) for k, name in enumerate(NAMES)], "text", "doc_id").cache()


def _stages(spark):
    items = spark.createDataFrame([(1, _prose(random.Random(99), 20))], "item_id long, text string")
    return {"quality": keep_good, "lines": lambda d: drop_shared_lines(d, counts=False), "near copies": keep_one_of_each,
            "benchmark": lambda d: drop_leaks(d, items)}


@pytest.mark.parametrize("name, kept", [("quality", {*range(21), 24}), ("lines", {*range(25)}), ("near copies", {*range(25)} - {20}),
                                        ("benchmark", {*range(25)})])
def test_stages_leave_other_columns_alone(spark, docs, name, kept):
    got = _stages(spark)[name](docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=lambda r: r.doc_id) == [r for r in sorted(docs.collect(), key=lambda r: r.doc_id) if r.doc_id in kept]
    assert _stages(spark)[name](docs.limit(0)).count() == 0


def test_many_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = random.Random(5)  # "zzyzx" stands for an insult
    make = lambda toxic: _prose(rng, 40) + (" you zzyzx " if toxic else " ") + _prose(rng, 40)
    rows = [(k, make(k % 3 == 0), int(k % 3 == 0)) for k in range(300)] + [(k, "one text", 0) for k in range(1000, 5000)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    sample = toxicity.labelled_sample(table.select("doc_id", "text"), table.where("doc_id not between 200 and 299"), max_rows=150)
    assert sorted(r["count"] for r in sample.groupBy("toxic").count().collect()) == [67, 75]
    scores = toxicity.score_toxicity(table, toxicity.fit_toxicity(sample))
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scores.where("doc_id between 200 and 299").collect())
    nothing = table.limit(0)
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(toxicity.labelled_sample(nothing, nothing))).count() == 0


def test_pipeline_on_odd_tables(spark, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, f"{data_dir}/odd").cache()
    assert packed.count() and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    ids = {r.doc_id for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in packed.select("doc_id").collect()} < ids
