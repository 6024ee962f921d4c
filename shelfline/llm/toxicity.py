"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, slices
from shelfline.session import materialize

SIZES = (4, 5, 6)
BUCKETS = 1 << 20
BLOCK = 1 << 14
FLAG_AT = 0.7


def _present(texts: Texts, n: int, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and n-gram (bucket, or index into the sorted hashes ``wanted``)."""
    h = texts.grams(n, lower=True)
    ok = np.flatnonzero(texts.inside(n))
    if wanted is None:
        key = (h[ok] & np.uint64(BUCKETS - 1)).astype(np.int64)
    else:
        if not len(wanted):
            return ok[:0], ok[:0]
        near = np.zeros(BUCKETS, bool)
        near[(wanted & np.uint64(BUCKETS - 1)).astype(np.int64)] = True
        ok = ok[near[(h[ok] & np.uint64(BUCKETS - 1)).astype(np.int64)]]
        at = np.minimum(np.searchsorted(wanted, h[ok]), len(wanted) - 1)
        hit = wanted[at] == h[ok]
        ok, key = ok[hit], at[hit]
    pairs = np.unique(texts.owners(ok) * np.int64(BUCKETS) + key)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the chosen n-grams (by sorted hash, per size) and the intercept."""

    grams: dict[int, np.ndarray]
    weights: dict[int, np.ndarray]
    intercept: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        odds = np.full(len(texts.ends) - 1, self.intercept)
        for n in SIZES:
            rows, grams = _present(texts, n, self.grams[n])
            odds += np.bincount(rows, self.weights[n][grams], len(odds))
        return 1 / (1 + np.exp(-odds))


def _counts(labelled: DataFrame) -> pd.DataFrame:
    """Toxic and other texts that hold an n-gram of each bucket, summed over all tasks in blocks of buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(SIZES), 2, BUCKETS), np.int32)
        for batch in slices(batches, "text"):
            texts, toxic = Texts(batch.column("text")), batch.column("toxic").to_numpy(zero_copy_only=False)
            for k, n in enumerate(SIZES):
                rows, buckets = _present(texts, n, None)
                for label in (0, 1):
                    held[k, label] += np.bincount(buckets[toxic[rows] == label], minlength=BUCKETS).astype(np.int32)
        if held.any():
            for k, n in enumerate(SIZES):
                for block in range(BUCKETS // BLOCK):
                    part = held[k, :, block * BLOCK:(block + 1) * BLOCK]
                    yield pa.record_batch({"n": pa.array([n], pa.int32()), "block": pa.array([block], pa.int32()),
                                           "counts": [part.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in rows["counts"]).reshape(2, BLOCK)
        seen = np.flatnonzero(total[1] >= 3)
        return pd.DataFrame({"n": rows["n"].iloc[0], "bucket": seen + rows["block"].iloc[0] * BLOCK,
                             "others": total[0][seen], "toxic": total[1][seen]})

    return (labelled.mapInArrow(count, "n int, block int, counts binary").groupBy("n", "block")
            .applyInPandas(add, "n int, bucket long, others long, toxic long"))


def _strength(toxic, others, n_toxic, n_others):
    """How many standard errors the share of toxic texts with an n-gram lies from that of the others."""
    p, q, both = toxic / n_toxic, others / n_others, (toxic + others) / (n_toxic + n_others)
    return F.abs(p - q) / F.sqrt(both * (1 - both) * (1 / F.lit(n_toxic) + 1 / F.lit(n_others)) + 1e-12)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                    max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_rows`` labelled documents: distinct texts, half of them for each label.

    Texts are chosen by their hash, so that many copies of one count once and
    only the chosen ones are moved.
    """
    digest = F.xxhash64(text).alias("digest")
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
    texts = (docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), digest).join(known, "id")
             .groupBy("toxic", "digest").agg(F.min("id").alias("id")))
    one, other = (texts.where(F.col("toxic") == y).orderBy("digest").limit(max_rows // 2) for y in (0, 1))
    chosen = materialize(one.union(other))
    rows = docs.select(F.col(key).alias("id"), digest, F.col(text).alias("text"))
    return rows.join(F.broadcast(chosen), ["id", "digest"]).select("text", "toxic")  # at most max_rows short rows


def fit_toxicity(labelled: DataFrame, features: int = 600) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a sample of bounded size (see ``labelled_sample``).

    The n-grams whose presence tells toxic texts from others most clearly are
    the features.  Each is scaled by its naive Bayes log-count ratio before the
    logistic regression.  Rows without a text or label are left out; without
    both labels, as in an empty table, the model answers with their share.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = known.repartition(
        max(2, int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        n_toxic, n_others = sizes.get(1, 0), sizes.get(0, 0)
        empty = {n: np.zeros(0, np.uint64) for n in SIZES}
        share = (n_toxic + 0.5) / (n_toxic + n_others + 1)
        if not n_toxic or not n_others:
            return ToxicityModel(empty, {n: np.zeros(0) for n in SIZES}, float(np.log(share / (1 - share))))
        strength = _strength(F.col("toxic"), F.col("others"), n_toxic, n_others)
        chosen = _counts(sample).orderBy(strength.desc(), "n", "bucket").limit(features).toPandas()
        buckets = {n: np.sort(chosen["bucket"][chosen["n"] == n].to_numpy(np.int64)) for n in SIZES}

        def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # the n-grams themselves, since several may share a bucket
            for batch in slices(batches, "text"):
                texts, toxic = Texts(batch.column("text")), batch.column("toxic").to_numpy(zero_copy_only=False)
                for n in SIZES:
                    wanted = np.zeros(BUCKETS, bool)
                    wanted[buckets[n]] = True
                    h, ok = texts.grams(n, lower=True), np.flatnonzero(texts.inside(n))
                    ok = ok[wanted[(h[ok] & np.uint64(BUCKETS - 1)).astype(np.int64)]]
                    pairs = pd.DataFrame({"row": texts.owners(ok), "gram": h[ok].view(np.int64)}).drop_duplicates()
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({
                        "n": np.int32(n), "gram": pairs["gram"], "toxic": toxic[pairs["row"]].astype(np.int64)}),
                        preserve_index=False)

        grams = (sample.mapInArrow(exact, "n int, gram long, toxic long").groupBy("n", "gram")
                 .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others")).where("toxic >= 3")
                 .orderBy(strength.desc(), "n", "gram").limit(features).toPandas())
        found, ratios = {}, {}
        for n in SIZES:
            own = grams[grams["n"] == n]
            codes = own["gram"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(codes)
            p, q = (own["toxic"].to_numpy()[order] + 1) / (n_toxic + 2), (own["others"].to_numpy()[order] + 1) / (n_others + 2)
            found[n], ratios[n] = codes[order], np.log(p / q)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                texts, x, at = Texts(batch.column("text")), None, 0
                x = np.zeros((batch.num_rows, sum(map(len, found.values()))), bool)
                for n in SIZES:
                    r, g = _present(texts, n, found[n])
                    x[r, at + g] = True
                    at += len(found[n])
                yield pa.record_batch({"toxic": batch.column("toxic").cast(pa.int32()),
                                       "held": pa.array([b.tobytes() for b in np.packbits(x, axis=1)])})

        seen = sample.mapInArrow(rows, "toxic int, held binary").groupBy("toxic", "held").count().toPandas()
    finally:
        sample.unpersist()
    scale = np.concatenate([ratios[n] for n in SIZES])
    x = np.array([np.unpackbits(np.frombuffer(b, np.uint8), count=len(scale)) for b in seen["held"]]) * scale
    w, b = _logistic(x, seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    cuts = np.cumsum([len(found[n]) for n in SIZES])[:-1]
    return ToxicityModel(found, dict(zip(SIZES, np.split(w * scale, cuts))), b)


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by Newton's method; the intercept isn't penalised."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - y)) + ridge * w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row, from its whole text; a null text is empty.

    Repeated rows and null keys are scored like any other, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most `features` n-grams

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"key": batch.column("key"),
                                   "score": shared.value.probabilities(Texts(batch.column("text")))})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {dict(rows.dtypes)['key']}, score double").withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(labelled_sample(docs, labels.where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAG_AT).cast("int").alias("predicted"))
