"""Vectorised hashing of substrings and words over the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


class Texts:
    """A run of texts as one byte array: ``data``, and ``ends`` with the start of each text and the end of the last."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        buffers = column.buffers()
        ends = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(buffers[2] or b"", np.uint8)[ends[0]:ends[-1]]
        self.ends = ends - ends[0]
        self._sums: np.ndarray | None = None

    @classmethod
    def of(cls, data: np.ndarray, ends: np.ndarray) -> Texts:
        texts = cls.__new__(cls)
        texts.data, texts.ends, texts._sums = data, ends, None
        return texts

    def prefix_sums(self, lower: bool = False) -> np.ndarray:
        if self._sums is None:
            power, _ = _tables(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_LOWER_CODES if lower else _CODES)[self.data] * power[:-1], out=self._sums[1:])
        return self._sums

    def spans(self, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of the bytes from each start to its stop."""
        sums = self.prefix_sums(lower)
        inverse = _tables(len(self.data) + 1)[1]
        return mixed((sums[stops] - sums[starts]) * inverse[starts])

    def grams(self, n: int, lower: bool = False) -> np.ndarray:
        """Hash of the ``n`` bytes that start at each position; the last ones may reach into the next text."""
        size = max(0, len(self.data) - n + 1)
        sums = self.prefix_sums(lower)
        inverse = _tables(len(self.data) + 1)[1]
        return mixed((sums[n:n + size] - sums[:size]) * inverse[:size])

    def inside(self, n: int) -> np.ndarray:
        """Whether the ``n`` bytes from each start of ``grams(n)`` lie in one text."""
        size = max(0, len(self.data) - n + 1)
        ok = np.ones(size + n, bool)
        for back in range(1, n):
            last = self.ends[1:] - back
            ok[last[last >= self.ends[:-1]]] = False
        if len(self.data) < n:
            return ok[:0]
        return ok[:size]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each position."""
        return np.searchsorted(self.ends, positions, side="right") - 1

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and stops of all words, and where each text's words begin.

        ``between`` tells for each byte whether it parts words; by default ASCII blanks do.
        """
        blank = np.ones(len(self.data) + 2, bool)
        blank[1:-1] = between[self.data]
        starts = blank[:-1] & ~blank[1:]
        stops = ~blank[:-1] & blank[1:]
        edges = self.ends[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        touching = edges[~blank[edges] & ~blank[edges + 1]]  # a word may not run from one text into the next
        starts[touching] = True
        stops[touching] = True
        starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
        return starts, stops, np.searchsorted(starts, self.ends)


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``n`` neighbouring words in each text, sorted; and where each text's hashes begin.

    A text of fewer words has one, of all its words; a text without words has none.
    """
    size = max(0, len(words) - n + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(_BASE) + words[k:k + size]
    runs = mixed(runs)
    found, counts = [], np.zeros(len(first), np.int64)
    for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b - a >= n:
            own = np.sort(runs[a:b - n + 1])
            own = own[np.r_[True, own[1:] != own[:-1]]]
        elif b > a:
            h = int(b - a)
            for w in words[a:b].tolist():
                h = (h * _BASE + w) & _MASK
            own = mixed(np.array([h], np.uint64))
        else:
            continue
        found.append(own)
        counts[k + 1] = len(own)
    return np.concatenate(found) if found else runs[:0], np.cumsum(counts)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        at = 0
        while at < len(column):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
