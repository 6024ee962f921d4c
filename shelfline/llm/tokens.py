"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, slices

MOST_WORDS = 400_000
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), list(b".,;:!?$%&*#)"))


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    Right for tokenizers that drop white space and never merge across it: there
    the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(MOST_WORDS * 2 + 1, np.int64)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        n, used = len(self.known), int(self.starts[len(self.known)])
        ends = used + np.cumsum([len(e) for e in encoded])
        if n + len(words) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(n + len(words), np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(ends[-1]), np.uint32)])
        self.ids[used:ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(ends[-1]) - used)
        self.starts[n + 1:n + 1 + len(words)] = ends
        self.known.update(zip(codes.tolist(), range(n, n + len(words))))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin."""
        starts, stops, _ = texts.words()
        cuts = np.flatnonzero(_LETTER[texts.data[:-1]] & _MARK[texts.data[1:]]) + 1
        cuts = cuts[texts.ends[texts.owners(cuts)] < cuts]  # not where a text begins
        starts, stops = np.sort(np.r_[starts, cuts]), np.sort(np.r_[stops, cuts])
        first = np.searchsorted(starts, texts.ends)
        codes, distinct = pd.factorize(texts.spans(starts, stops, lower=True))
        if len(self.known) > MOST_WORDS:
            self._forget()
        known = self.known
        place = np.array([known.get(c, -1) for c in distinct.tolist()], np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            at = np.zeros(len(distinct), np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            data, at, before = texts.data.tobytes(), at[new], len(known)
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            place[new] = np.arange(before, len(known))
        place = place[codes]
        begin, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        ends = np.r_[0, np.cumsum(size)]
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], size)
        return self.ids[np.repeat(begin, size) + within], ends[first]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, most: int, end_id: int = 0) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``most`` ids of which only the last may be shorter.

    Returns ``id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  ``tokenizer`` is a file that every executor can open.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches, "text"):
            ids, first = encoder.encode(Texts(batch.column("text")))
            out = []
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                whole = np.append(ids[a:b], end_id).astype("<u4")
                out += [(k, n, s, min(most, len(whole) - s), whole[s:s + most].tobytes())
                        for n, s in enumerate(range(0, len(whole), most))]
            row, piece, start, length, data = zip(*out)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids": pa.array(data, pa.binary())})

    return rows.mapInArrow(cut, f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids binary")
