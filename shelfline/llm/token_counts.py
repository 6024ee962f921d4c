"""Token counts of whole texts: batches of distinct pieces are encoded, and only their lengths are kept."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, slices

BATCH_BYTES = 1 << 18
MOST_PIECES = 600_000
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_GRAPHIC = (np.arange(256) > 32) & (np.arange(256) < 127)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks ASCII blanks that follow a character which is surely none.

    Byte-level tokenizers never join such a character with the blank after it.
    Some blanks lie outside ASCII, so of the longer characters only those of two
    bytes from U+00C0 on and those of three bytes from U+4000 on count.
    """
    padded = np.r_[np.zeros(3, np.uint8), data]
    third, second, last = padded[:-3], padded[1:-2], padded[2:-1]
    tail = (last >= 0x80) & (last < 0xC0)
    two = tail & (second >= 0xC3) & (second < 0xE0)
    three = tail & (second >= 0x80) & (second < 0xC0) & (third >= 0xE4) & (third < 0xF0)
    return _BLANK[data] & (_GRAPHIC[last] | two | three)


class TokenCounter:
    """Counts tokens piece by piece and remembers the counts of pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[int, int] = {}

    def _encoded_lengths(self, pieces: list[str], sizes: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece; a call of the library takes about ``BATCH_BYTES``."""
        batch = (np.cumsum(sizes) - sizes) // BATCH_BYTES
        edges = np.r_[0, np.flatnonzero(np.diff(batch)) + 1, len(pieces)]
        return np.array([len(e.ids) for a, b in zip(edges[:-1], edges[1:])
                         for e in self.tokenizer.encode_batch_fast(pieces[a:b], add_special_tokens=False)], np.int64)

    def count(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each text."""
        if not len(texts.data):
            return np.zeros(len(texts.ends) - 1, np.int64)
        begins = safe_cuts(texts.data)
        begins[texts.ends[:-1][np.diff(texts.ends) > 0]] = True
        starts = np.flatnonzero(begins)
        stops = np.r_[starts[1:], len(texts.data)]
        codes, distinct = pd.factorize(texts.spans(starts, stops))
        if len(self.known) > MOST_PIECES:
            self.known = {}
        lengths = np.array([self.known.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(lengths < 0)
        if len(new):
            at = np.zeros(len(distinct), np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            a, b, data = starts[at[new]], stops[at[new]], texts.data.tobytes()
            lengths[new] = self._encoded_lengths([data[i:j].decode() for i, j in zip(a.tolist(), b.tolist())], b - a)
            self.known.update(zip(distinct[new].tolist(), lengths[new].tolist()))
        sums = np.r_[0, np.cumsum(lengths[codes])]
        first = np.searchsorted(starts, texts.ends)
        return sums[first[1:]] - sums[first[:-1]]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens that ``tokenizer`` makes of every whole text: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library that
    every executor can open.  No tokens are added around a text; the strings of
    special tokens inside a text count as the library reads them.  Texts are cut
    before blanks, where no token can cross, and each distinct piece is encoded
    once, so a very long text needs no more memory in the library than a short
    one unless it has no blanks at all.

    Null and empty texts have no tokens.  Repeated rows and null keys get a row
    each, an empty table gives an empty one, and other columns are left out.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in slices(batches, "text", 1 << 21):
            texts = Texts(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": np.diff(texts.ends), "n_tokens": counter.count(texts)})

    return rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long").withColumnRenamed("id", key)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and token count of all documents, and whether they exceed a context of 512 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
