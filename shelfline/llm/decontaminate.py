"""Search for benchmark passages in a corpus by their cosine in latent semantic space.

The space is that of the leading singular vectors of all the corpus's passages
and of the benchmark's items.  Every stretch of every text is placed in it, and
those near an item are compared with it word by word.  Both vectors are measured
within the space, so a copy stays near its item however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, slices

WINDOW, STEP = 32, 8
TOGETHER = 1024  # steps placed in latent space at a time
NO_WORD = -2
DENSE = 8192  # words up to which a task sums pairs of words, which is faster but takes their square in memory
BARE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def plain_words(text: str) -> list[str]:
    """Words in lower case without ASCII marks at their ends."""
    return [w for w in (x.strip(BARE).lower() for x in re.split(r"[\x20\x09-\x0D]+", text)) if w]


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict = {}
    for k, w in enumerate(a):
        places[w] = places.get(w, 0) | (1 << k)
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


class Vocabulary:
    """Sorted hashes of the benchmark's words; looks up all words of a batch at once."""

    _MARKS = np.isin(np.arange(256), list(BARE.encode()))

    def __init__(self, words: list[str]):
        texts = Texts(pa.array(words, pa.string()))
        codes = texts.spans(texts.ends[:-1], texts.ends[1:], lower=True)
        order = np.argsort(codes)
        self.codes, self.place = codes[order], {words[i]: k for k, i in enumerate(order)}

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of every word (-1: not in the benchmark, ``NO_WORD``: only marks), and where each text's words begin."""
        texts = Texts(pc.utf8_lower(column))
        starts, stops, first = texts.words()
        for ends, step in ((stops, -1), (starts, 1)):
            left = np.arange(len(starts))
            while len(left):
                at = ends[left] - (step < 0)
                left = left[(stops[left] - starts[left] > 1) & self._MARKS[texts.data[at]]]
                ends[left] += step
        h = texts.spans(starts, stops, lower=True)
        at = np.minimum(np.searchsorted(self.codes, h), len(self.codes) - 1)
        words = np.where(self.codes[at] == h, at, -1)
        words[(stops - starts == 1) & self._MARKS[texts.data[starts]]] = NO_WORD
        return words, first


def _document_counts(rows: DataFrame, known: Vocabulary) -> tuple[np.ndarray, int]:
    """Documents that hold each word, and all documents; each task sends one vector."""
    size = len(known.codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 1, np.int64)
        for batch in slices(batches, "text"):
            words, first = known.find(batch.column("text"))
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            ok = words >= 0
            held[:-1] += np.bincount(np.unique(owner[ok] * size + words[ok]) % size, minlength=size)
            held[-1] += batch.num_rows
        yield pa.record_batch({"word": np.arange(size + 1), "docs": held})

    total = np.zeros(size + 1, np.int64)
    for r in rows.mapInArrow(count, "word long, docs long").groupBy("word").sum("docs").collect():
        total[r[0]] = r[1]
    return total[:-1], int(total[-1])


def latent_basis(rows: DataFrame, known: Vocabulary, idf: np.ndarray, rank: int,
                 owns: Sequence[np.ndarray] = ()) -> np.ndarray:
    """Leading singular vectors of the TF-IDF rows of all passages, by a randomised SVD.

    Tasks multiply their own passages with a random matrix; the products, whose
    size depends on the benchmark's words only, are summed by blocks of words.
    The items, given by their words in ``owns``, weigh as much as all passages,
    so that the space keeps them apart.
    """
    size = len(idf)
    guess = np.random.default_rng(7).standard_normal((size, min(size, rank + 10))).astype(np.float32)
    paired = size <= DENSE

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(guess)
        pairs = np.zeros(size * size if paired else 0, np.float32)  # of words in one passage, the lower first
        for batch in slices(batches, "text", 1 << 18):
            words, first = known.find(batch.column("text"))
            within = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
            passage = np.cumsum(within % WINDOW == 0)
            ok = words >= 0
            if not ok.any():
                continue
            cells, times = np.unique(passage[ok] * size + words[ok], return_counts=True)
            owner, word = np.unique(cells // size, return_inverse=True)[1], cells % size
            value = times * idf[word]
            value = (value / np.maximum(np.sqrt(np.bincount(owner, value ** 2)), 1e-6)[owner]).astype(np.float32)
            if paired:
                for step in range(min(WINDOW, len(word))):
                    left = np.flatnonzero(owner[step:] == owner[:len(owner) - step])
                    np.add.at(pairs, word[left] * size + word[left + step], value[left] * value[left + step])
                continue
            value = value[:, None]
            along = np.add.reduceat(guess[word] * value, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))
            order = np.argsort(word, kind="stable")
            begins = np.flatnonzero(np.r_[True, np.diff(word[order]) > 0])
            product[word[order][begins]] += np.add.reduceat(along[owner[order]] * value[order], begins)
        if paired:
            table = pairs.reshape(size, size)
            product = table @ guess + table.T @ guess - table.diagonal()[:, None] * guess
        for k in range(0, size if product.any() else 0, 512):
            yield pa.record_batch({"block": pa.array([k], pa.int64()), "part": [product[k:k + 512].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32) for x in table["part"].to_pylist())
        return pa.table({"block": table["block"][:1], "part": [total.tobytes()]})

    kind = "block long, part binary"
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    product = np.zeros_like(guess)
    for r in rows.coalesce(tasks).mapInArrow(multiply, kind).groupBy("block").applyInArrow(add, kind).collect():
        product[r["block"]:r["block"] + 512] = np.frombuffer(r["part"], np.float32).reshape(-1, guess.shape[1])
    own = np.zeros_like(guess)
    for words in owns:
        word, times = np.unique(words, return_counts=True)
        value = (times * idf[word])[:, None]
        own[word] += value * (value * guess[word]).sum(axis=0) / max((value ** 2).sum(), 1e-6)
    product += own * (np.linalg.norm(product) / max(np.linalg.norm(own), 1e-6) or 1)
    return np.linalg.svd(product, full_matrices=False)[0][:, :rank]


def _near_places(words: np.ndarray, table: np.ndarray, items: np.ndarray, sizes: np.ndarray,
                 near: float) -> Iterator[tuple[int, int, int]]:
    """Item, first and last word from which a stretch has a latent cosine of at least ``near`` with the item.

    ``table`` has the latent vector of each word, ``items`` those of the items, of
    length 1.  A stretch has one and a half times the item's words.
    """
    reaches = (3 * sizes // 2 + 2 * STEP - 2) // STEP
    steps = -(-len(words) // STEP)
    for begin in range(0, steps, TOGETHER):
        count = min(TOGETHER, steps - begin)
        padded = np.full((count + reaches.max()) * STEP, -1)
        part = words[begin * STEP:begin * STEP + len(padded)]
        padded[:len(part)] = part
        sums = np.zeros((len(padded) // STEP + 1, table.shape[1]), np.float32)
        for at in range(STEP):
            sums[1:] += table[padded[at::STEP]]
        np.cumsum(sums, axis=0, out=sums)
        products = items @ sums.T
        for reach in np.unique(reaches).tolist():
            some = np.flatnonzero(reaches == reach)
            along = sums[reach:reach + count] - sums[:count]
            least = near * np.sqrt(np.einsum("ij,ij->i", along, along)) + 1e-6
            held = np.zeros((len(some), count + 2), np.int8)
            held[:, 1:-1] = products[some, reach:reach + count] - products[some, :count] >= least
            item, edge = np.nonzero(np.diff(held, axis=1))
            for j, a, b in zip(some[item[::2]].tolist(), edge[::2].tolist(), edge[1::2].tolist()):
                yield j, (begin + a) * STEP, min((begin + b) * STEP, len(words))


def _holds(words: list[int], part: list[int]) -> bool:
    return any(words[k:k + len(part)] == part for k in range(len(words) - len(part) + 1))


FOUND = "id long, item long, cosine double, common double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               rank: int = 256, near: float = 0.3, alike: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase: ``key``, ``item_id``, ``cosine`` and ``common``.

    A passage is a candidate when its cosine with an item, in a latent space of
    ``rank`` dimensions, is at least ``near``.  It leaks when at least ``alike`` of the item's words follow in the
    same order within a stretch of one and a half times the item's length, or
    slightly fewer if the item's last words, where the answer stands, are there
    as written.  ``common`` is that share, and ``cosine`` that of the stretch.
    ``benchmark`` is held whole by every task, so it has to be small beside the corpus.

    Null texts hold nothing; items of fewer than 8 words are skipped, since such
    a phrase proves no leak; equal items report their smallest id; repeated rows
    report alike; null document ids stay null.  Empty tables give an empty result.
    """
    chosen = benchmark.where(F.col(text).isNotNull()).groupBy(text).agg(F.min(item).alias("item")).orderBy("item").collect()
    items = [(r["item"], plain_words(r[text])) for r in chosen]
    items = [(k, w) for k, w in items if len(w) >= 8]
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = dict(id=key, item=item)
    if not items:
        empty = docs.sparkSession.createDataFrame([], FOUND)
        return empty.withColumnsRenamed(names)
    known = Vocabulary(sorted({w for _, words in items for w in words}))
    counts, n = _document_counts(rows, known)
    idf = (np.log((n + 1) / (counts + 1)) + 1 / 16).astype(np.float32)  # words of every document count a little too
    owns = [np.array([known.place[w] for w in words]) for _, words in items]
    table = np.zeros((len(idf) + 2, min(rank, len(idf))), np.float32)  # the last two rows are for other words
    table[:-2] = idf[:, None] * latent_basis(rows, known, idf, rank, owns)
    latent = np.array([table[own].sum(axis=0) for own in owns])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    shared = docs.sparkSession.sparkContext.broadcast((known, table, latent, [k for k, _ in items], owns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table, latent, ids, owns = shared.value
        sizes = np.array([len(own) for own in owns])
        seen = np.zeros(len(table), bool)
        for batch in slices(batches, "text"):
            words, first = known.find(batch.column("text"))
            found: dict[tuple[int, int], tuple[float, int]] = {}
            for j, a, b in _near_places(words, table, latent, sizes, near):
                own = owns[j]
                length = 3 * len(own) // 2
                seen[words[a:b + length]] = True
                enough = seen[own].mean() >= alike - 0.1 - 1e-9
                seen[words[a:b + length]] = False
                if not enough:
                    continue
                item = own.tolist()
                row = int(np.searchsorted(first, a, side="right")) - 1
                while row < len(first) - 1 and first[row] < b:
                    low, high = int(first[row]), int(first[row + 1])
                    for start in range(max(a, low), min(b, high), max(1, len(own) // 4)):
                        share = common_words(item, words[start:min(start + length, high)].tolist()) / len(own)
                        if share < alike - 0.1 - 1e-9 or share <= found.get((row, j), (0.0, 0))[0]:
                            continue
                        around = words[max(low, start - len(own)):min(start + length + len(own), high)]
                        if share >= alike or _holds(around[around != NO_WORD].tolist(), item[-4:]):
                            found[row, j] = share, start
                    row += 1
            if found:
                cosines = []
                for (row, j), (_, start) in found.items():
                    along = table[words[start:min(start + 3 * len(owns[j]) // 2, first[row + 1])]].sum(axis=0)
                    cosines.append(float(along @ latent[j] / max(np.linalg.norm(along), 1e-6)))
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array([row for row, _ in found])),
                    "item": pa.array([ids[j] for _, j in found], pa.int64()),
                    "cosine": pa.array(cosines), "common": pa.array([share for share, _ in found.values()])})

    return rows.mapInArrow(search, FOUND).withColumnsRenamed(names)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    found = find_leaks(docs, benchmark, key, text).select(key).distinct()
    return docs.join(found, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
