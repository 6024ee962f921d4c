"""Frequent phrases and collocations: a sample proposes phrases, a full pass counts them and their border."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.hashing import _BASE, Texts, mixed, slices
from shelfline.llm.tables import discard, written

SAMPLE = 10  # one document in so many is sampled
MOST_BITS = 27
BATCH_BYTES = 1 << 19
_STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _STOPS | np.isin(np.arange(256), list(b" \t"))
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", b"abcdefghijklmnopqrstuvwxyz ")


class KeySet:
    """A set of phrase keys in at most 2**27 bits: it may hold a few keys more than were given, never fewer."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(keys: np.ndarray, size: int) -> list[np.ndarray]:
        """Where the bits of ``keys`` lie among ``size`` words of 64 bits."""
        return [(keys * np.uint64(odd) >> np.uint64(20)) & np.uint64(size * 64 - 1)
                for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

    def has(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), bool)
        for place in self.places(keys, len(self.bits)):
            held &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """The set of all values of the column ``key``; tasks send words of bits, not keys."""
        size = 1 << min(MOST_BITS - 6, max(4, math.ceil(math.log2(keys.count() + 1)) - 2))

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = np.unique(np.concatenate(cls.places(batch.column("key").to_numpy().view(np.uint64), size)))
                word, first = np.unique(place >> np.uint64(6), return_index=True)
                bits = np.uint64(1) << (place & np.uint64(63))
                bits = np.bitwise_or.reduceat(bits, first) if len(first) else bits
                yield pa.record_batch({"word": word.astype(np.int64), "bits": bits.view(np.int64)})

        found = keys.select("key").mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(size, np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits)


class Words:
    """The words of a batch of texts, and the keys of the phrases that start at each of them."""

    def __init__(self, batch: pa.RecordBatch):
        self.texts, groups = Texts(batch.column("text")), Texts(batch.column("lang"))
        self.langs = batch.column("lang")
        self.lang_keys = groups.spans(groups.ends[:-1], groups.ends[1:])
        self.starts, self.stops, self.first = self.texts.words(_BETWEEN)
        self.owner = self.texts.owners(self.starts)
        self.codes = self.texts.spans(self.starts, self.stops, lower=True)
        # equal for two words of one text without a stop between them
        self.piece = np.r_[0, np.cumsum(_STOPS[self.texts.data])][self.starts] + self.owner

    def phrases(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to ``most`` words: the key of the phrase from each word on, and whether it stays in one piece."""
        keys = mixed(self.codes * np.uint64(_BASE) + self.lang_keys[self.owner])
        yield 1, keys, np.ones(len(keys), bool)
        for n in range(2, most + 1):
            keys = mixed(keys[:-1] * np.uint64(_BASE) + self.codes[n - 1:]) if len(keys) else keys
            yield n, keys, self.piece[:len(keys)] == self.piece[len(self.piece) - len(keys):]

    def labels(self, texts: np.ndarray, phrases: list[str]) -> pa.Array:
        """Each phrase after the language of its text and a tab, which no phrase holds."""
        return pc.binary_join_element_wise(self.langs.take(pa.array(texts)).cast(pa.string()), pa.array(phrases, pa.string()), "\t")

    def spelled(self, at: np.ndarray, n: int) -> list[str]:
        """The phrases of ``n`` words from the words ``at`` on, in lower case with single blanks."""
        data = self.texts.data.tobytes().translate(_PLAIN)
        out = [data[a:b] for a, b in zip(self.starts[at].tolist(), self.stops[at + n - 1].tolist())]
        return [(b" ".join(p.split(b" ")) if b"  " not in p else b" ".join(w for w in p.split(b" ") if w)).decode() for p in out]


def _summed(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows with ``n`` summed over equal other columns, as far as about ``most`` rows at a time allow."""
    def total(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        names = held[0].schema.names
        table = pa.Table.from_batches(held).group_by([c for c in names if c != "n"], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns([c.removesuffix("_sum") for c in table.column_names]).select(names).combine_chunks().to_batches(max_chunksize=1 << 16)

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > most:
            held = total(held)
            rows = sum(map(len, held))
            if rows > most // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from total(held)


def _totals(counts: DataFrame) -> DataFrame:
    """Sums of ``n`` per key; tasks have summed their own rows, so these go straight to where their key belongs."""
    return counts.repartition("key").groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _sampled(docs: DataFrame, words: KeySet | None, most: int) -> DataFrame:
    """Keys and counts of single words or, once these are known, of the phrases made of ``words`` only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found = []
            run_of, ok = Words(batch), None
            for n, keys, whole in run_of.phrases(1 if words is None else most):
                if words is not None:
                    if n == 1:
                        single = ok = words.has(keys)
                        continue
                    ok = ok[:-1] & single[n - 1:]
                    whole = whole & ok
                found.append(keys[whole])
            codes, distinct = pd.factorize(np.concatenate(found) if found else np.zeros(0, np.uint64))
            yield pa.record_batch({"key": distinct.view(np.int64), "n": np.bincount(codes, minlength=len(distinct)).astype(np.int64)})

    return _totals(docs.mapInArrow(lambda batches: _summed(run(batches)), "key long, n long"))


def _counted(docs: DataFrame, proposed: KeySet, missed: KeySet | None, most: int) -> DataFrame:
    """Exact counts over ``docs``, in a full pass or, with ``missed``, in an expansion pass.

    The full pass counts each phrase whose shorter parts are all proposed: with
    its text if it is proposed itself and otherwise, on the border, by its key
    alone.  It also gives each language's number of words, as the count of the
    empty phrase.  The expansion pass counts what the full pass did not name and
    what holds a missed phrase, all with their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposed.bits, None if missed is None else missed.bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lost = (None if bits is None else KeySet(bits) for bits in shared.value)
        for batch in slices(batches, "text", BATCH_BYTES):
            words = Words(batch)
            rows = []
            if lost is None:
                of_lang = pd.DataFrame({"key": words.lang_keys, "at": np.arange(len(batch)), "n": np.diff(words.first)}).groupby(
                    "key").agg({"at": "first", "n": "sum"})
                rows.append((np.zeros(len(of_lang), np.uint64), words.labels(of_lang["at"].to_numpy(), [""] * len(of_lang)),
                             of_lang["n"].to_numpy()))
            held = opened = None
            for n, key, whole in words.phrases(most):
                ready = np.flatnonzero(whole if n == 1 else whole & held[:-1] & held[1:])  # both phrases that lack an end word are held
                held = np.zeros(len(key), bool)
                held[ready] = known.has(key[ready])
                if lost is None:
                    chosen = [(True, np.flatnonzero(held)), (False, ready[~held[ready]])]
                else:
                    opened = lost.has(key) if n == 1 else lost.has(key) | opened[:-1] | opened[1:]
                    chosen = [(True, np.flatnonzero(opened & whole & ~held))]
                for named, at in chosen:
                    codes, distinct = pd.factorize(key[at])
                    if named:
                        some = np.zeros(len(distinct), np.int64)
                        some[codes] = at
                        labels = words.labels(words.owner[some], words.spelled(some, n))
                    else:
                        labels = pa.nulls(len(distinct), pa.string())
                    rows.append((distinct, labels, np.bincount(codes, minlength=len(distinct))))
            key, label, count = zip(*rows)
            yield pa.record_batch({"key": np.concatenate(key).view(np.int64), "label": pa.concat_arrays(label),
                                   "n": np.concatenate(count).astype(np.int64)})

    return _totals(docs.mapInArrow(lambda batches: _summed(run(batches)), "key long, label string, n long"))


def frequent_phrases(docs: DataFrame, key: str, text: str, lang: str, least: int = 100, most_words: int = 5) -> DataFrame:
    """All phrases of 1 to ``most_words`` words found at least ``least`` times in a language, with exact counts.

    Columns ``lang``, ``phrase`` and ``n``; the empty phrase counts a language's
    words.  One document in ten proposes phrases that reach a lowered threshold
    there.  A pass over all documents counts these and their border, the phrases
    that are not proposed though all their parts are.  A frequent phrase that was
    not counted must hold a frequent one of the border, so if there are any, a
    second pass counts all phrases that hold them, which closes the search.  Only
    bit sets of bounded size go to the tasks, and the result does not depend on
    the sample.

    Words are parted by blanks and tabs, pieces of text by ``.,;:!?`` and line
    ends; phrases stay within a piece.  A null text has no words, a null language
    is ``und``.  Repeated rows count again; an empty table gives an empty one.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.pmod(F.xxhash64(key), F.lit(SAMPLE)).alias("_part"))
    sample = written(rows.where("_part = 0").select("text", "lang"))
    rows = rows.select("text", "lang")
    expected = least / SAMPLE
    lowered = max(1, math.floor(expected - 2 * math.sqrt(expected)))
    words = written(_sampled(sample, None, 1).where(F.col("n") >= lowered))
    longer = written(_sampled(sample, KeySet.of(words), most_words).where(F.col("n") >= lowered))
    proposed = KeySet.of(words.select("key").union(longer.select("key")))
    for used in (sample, words, longer):
        discard(used)
    enough = (F.col("n") >= least) | F.endswith("label", F.lit("\t"))
    counts = written(_counted(rows, proposed, None, most_words).where(enough))
    found, missed = counts.where("label is not null"), counts.where("label is null")
    if not missed.isEmpty():
        found = found.union(_counted(rows, proposed, KeySet.of(missed), most_words).where(enough))
    phrase = F.substring_index("label", "\t", -1)
    return found.select(F.expr("left(label, length(label) - length(substring_index(label, '\t', -1)) - 1)").alias("lang"),
                        phrase.alias("phrase"), "n")


def _part(first: str, count: str) -> Column:
    return F.expr(f"array_join(slice(words, {first}, {count}), ' ')")


def collocations(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least: int = 100,
                 most_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to ``most_words`` words is as strong as its weakest cut into two
    parts: ``score`` is 1000 times the phrase's count ``a`` times all words ``n``,
    divided by the parts' counts ``l`` and ``r`` and rounded down.  Phrases that
    only occur inside one longer frequent phrase are left out.  Ties go to the
    more frequent phrase, then to the first in byte order.  ``rank`` starts at 1.
    See ``frequent_phrases`` for how texts are read and for odd rows.
    """
    found = written(frequent_phrases(docs, key, text, lang, least, most_words))
    sizes = found.where("phrase = ''").select("lang", F.col("n").alias("n"))
    phrases = found.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"))
    counts = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))

    longer = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    inner = longer.where(F.size("words") > 2).select("lang", "a", F.explode(
        F.array(_part("1", "size(words) - 1"), _part("2", "size(words) - 1"))).alias("phrase"))
    closed = longer.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = closed.select("lang", "phrase", "a", "words", F.expr("explode(sequence(1, size(words) - 1))").alias("k")).select(
        "lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "size(words) - k").alias("right"))
    wide = "cast({} as decimal(19, 0))"
    score = f"{wide.format('a * 1000')} * {wide.format('n')} div ({wide.format('l')} * {wide.format('r')})"
    scored = (cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
              .join(sizes, "lang").withColumn("score", F.expr(score))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang"))
