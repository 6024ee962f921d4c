"""Removal of passages that are nearly alike in several documents, by MinHash banding."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, mixed
from shelfline.llm.overlap_join import alike_pairs, byte_counts, connected
from shelfline.llm.repeated_text import SharedSeeds, _parts, blocks_of, shared_seeds
from shelfline.llm.tables import written

REACH = 6
ROWS = 2  # with one, a common turn of phrase brings thousands of different paragraphs together
NONE = np.uint64((1 << 64) - 1)


def bands_needed(similarity: float, recall: float) -> int:
    """Bands of ``ROWS`` MinHashes each that find a pair of this similarity at least this often."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** ROWS))


def _paragraphs(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word starts and stops, and the first word of every paragraph, with the end of the last.

    A paragraph starts at a word whose hash is the smallest of its neighbourhood,
    so a passage is cut alike wherever it stands in a document's lines.  Where a
    short phrase repeats, its pieces of under ``width`` words form one paragraph;
    a single such piece belongs to the paragraph before it.
    """
    starts, stops, first = texts.words()
    words = texts.spans(starts, stops, lower=True)
    cut = np.zeros(len(words), bool)
    if len(words) > 2 * REACH:
        around = np.lib.stride_tricks.sliding_window_view(words, 2 * REACH + 1).min(axis=1)
        cut[REACH:-REACH] = words[REACH:-REACH] == around
    for back in range(-REACH, REACH):
        edge = first + back
        cut[edge[(edge >= 0) & (edge < len(words))]] = False
    heads = first[:-1][np.diff(first) > 0]
    begins = np.union1d(np.flatnonzero(cut), heads)
    short = np.diff(np.r_[begins, len(words)]) < width
    begins = begins[~(short & np.r_[False, short[:-1]]) | np.isin(begins, heads)]
    short = np.diff(np.r_[begins, len(words)]) < width
    begins = begins[~short | np.isin(begins, heads)]
    return words, starts, stops, np.r_[begins, len(words)]


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on."""
    size = max(0, len(words) - width + 1)
    value = np.zeros(size, np.uint64)
    for k in range(width):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[k:k + size]
    return value


def _keys(words: np.ndarray, begins: np.ndarray, width: int, bands: int) -> np.ndarray:
    """One key per band and paragraph; ``NONE`` where a paragraph has fewer than ``width`` words."""
    if len(begins) < 2:
        return np.zeros((bands, 0), np.uint64)
    runs = np.full(len(words), NONE)
    value = _runs(words, width)
    runs[:len(value)] = value
    whole = np.ones(len(words), bool)
    for back in range(1, width):
        edge = begins[1:] - back
        whole[edge[edge >= 0]] = False
    keys = []
    for band in range(bands):
        key = np.full(len(begins) - 1, band, np.uint64)
        for row in range(ROWS):
            spread = mixed(runs + np.uint64((band * ROWS + row) * 2 + 1))
            least = np.minimum.reduceat(np.where(whole, spread, NONE), begins[:-1])
            key = mixed(key * np.uint64(3) + least)
        keys.append(np.where(least == NONE, NONE, key))
    return np.array(keys)


def _sets(words: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of paragraphs of at least ``width`` words in a row, and where each one's begin."""
    sizes = end - begin - width + 1
    owner = np.repeat(np.arange(len(begin)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = mixed(_runs(words, width)[begin[owner] + within])
    order = np.lexsort((found, owner))
    found = found[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][:len(found)]
    return found[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(begin)))]


PASSAGES = "id long, start long, stop long, name long, n long, words long, keys array<long>, held binary"
SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("name", pa.int64()),
                    ("n", pa.int64()), ("words", pa.int64()), ("keys", pa.list_(pa.int64())), ("held", pa.binary())])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                      recall: float = 0.95, min_words: int = 12, block_bytes: int = 8 << 20) -> DataFrame:
    """Passages that stand in several documents, and which of them are to go.

    Texts are cut into paragraphs of about 13 words at places that depend on the
    words only.  Paragraphs that share a MinHash are compared exactly; those with
    at least ``percent`` percent of their distinct ``width``-word shingles in
    common form classes.  Paragraphs that follow each other count as one passage,
    and passages under ``min_words`` words are left alone as turns of phrase.  One row per paragraph of a class that spans documents:
    ``key``, ``start`` and ``stop`` (UTF-8 bytes), ``class_id`` (the smallest
    document id of the class) and ``removed`` (false in that document).

    Null or short texts have no paragraphs; rows with a null id are left out;
    rows of the same id count as one document; an empty table gives an empty one.
    """
    rows, n = blocks_of(docs.where(F.col(key).isNotNull()), key, text, block_bytes)
    bands = bands_needed(percent / 100, recall)

    def sample(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, starts, _, begins = _paragraphs(texts, width)
        keys = _keys(words, begins, width, bands)
        at = np.tile(starts[begins[:-1]], bands)
        ok = keys.ravel() != NONE
        return at[ok], keys.ravel()[ok]

    def select(table: pa.Table, known: pa.Table) -> pa.Table:
        wanted, out = SharedSeeds(known, n), []
        for texts, ids in _parts(table) if known.num_rows and table.num_rows else ():
            words, starts, stops, begins = _paragraphs(texts, width)
            keys = _keys(words, begins, width, bands)
            hit = np.flatnonzero((wanted.hold(keys.ravel()).reshape(keys.shape) & (keys != NONE)).any(axis=0))
            if not len(hit):
                continue
            begin, end = begins[hit], begins[hit + 1]
            own, first = _sets(words, begin, end, width)
            sizes = np.diff(first)
            name = mixed(np.add.reduceat(own * (own >> np.uint64(7)), first[:-1]) + sizes.astype(np.uint64))
            text = texts.owners(starts[begin])
            out.append(pa.table([
                pa.array(ids[text], pa.int64()), starts[begin] - texts.ends[text], stops[end - 1] - texts.ends[text],
                name.view(np.int64), sizes, end - begin,
                pa.ListArray.from_arrays(np.arange(len(hit) + 1, dtype=np.int32) * bands, keys[:, hit].T.ravel().view(np.int64)),
                pa.array([own[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], SCHEMA.names).cast(SCHEMA))
        return pa.concat_tables(out) if out else SCHEMA.empty_table()

    by_block = rows.groupBy("block")
    seeds = shared_seeds(by_block, n, sample)
    passages = written(by_block.cogroup(seeds.groupBy("block")).applyInArrow(select, PASSAGES))
    texts = written(passages.groupBy(F.col("name").alias("id")).agg(
        F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("held").alias("held")))
    lists = texts.select(F.explode("keys").alias("shingle"), "id", "n", F.lit(0).alias("place"))
    held = texts.select("id", "held")
    roots = connected(lists, held.withColumnRenamed("held", "marks"), byte_counts,
                      lambda pairs: alike_pairs(pairs, held, percent), percent)
    classed = passages.join(roots.withColumnRenamed("id", "name"), "name", "left").select(
        "id", "start", "stop", "words", F.coalesce("component", "name").alias("class"))
    spread = classed.groupBy("class").agg(F.min("id").alias("class_id"), F.max("id").alias("last")).where("class_id < last")
    repeated = classed.join(spread.select("class", "class_id"), "class")
    along = Window.partitionBy("id").orderBy("start", "stop")
    apart = F.coalesce(F.col("start") > F.lag("stop").over(along) + 2, F.lit(True)).cast("long")
    runs = repeated.withColumn("apart", apart).withColumn("run", F.sum("apart").over(along))
    long_enough = F.sum("words").over(Window.partitionBy("id", "run")) >= min_words
    return runs.withColumn("passage", long_enough).where("passage").select(
        F.col("id").alias(key), "start", "stop", "class_id", (F.col("id") != F.col("class_id")).alias("removed"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents have nearly alike."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
