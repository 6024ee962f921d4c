"""Removal of byte strings that already occur in an earlier document, by fingerprints of sampled seeds.

Sorting every suffix of a corpus by its first 50 bytes would move 50 times its
size.  No suffixes are sorted here: each string of ``length`` bytes belongs to
the seed with the smallest hash inside it, so equal strings belong to equal seeds
at the same distance.  Seeds are grouped by hash in Spark's disk-backed shuffle;
those of one document end there.  For the rest, the text around the seed goes on
to a second step, which groups the strings by hash and finds for each the
smallest document that has it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from shelfline.llm.hashing import Texts, slices

SEED = 24
LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(32)
NO_ID = (1 << 63) - 1


def _sampled(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share their smallest seed: first start, last start, hash of the seed."""
    seeds = texts.grams(SEED)
    inside = np.flatnonzero(texts.inside(length))
    if not len(inside):
        return inside, inside, seeds[:0]
    least = (seeds & ~LOW) | np.arange(len(seeds), dtype=np.uint64)
    width, have = length - SEED + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least[inside] & LOW).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(inside) > 1)])
    return inside[new], inside[np.r_[new[1:] - 1, len(inside) - 1]], seeds[at[new]]


def _parts(table: pa.Table) -> Iterator[tuple[Texts, np.ndarray]]:
    for batch in slices(table.to_batches(), "text"):
        yield Texts(batch.column("text")), batch.column("id").to_numpy(zero_copy_only=False)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, and where each group of equal ones begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])


def _pieces(data: bytes, sizes: np.ndarray, picked: np.ndarray) -> bytes:
    ends = np.cumsum(sizes)
    return b"".join(data[e - s:e] for e, s in zip(ends[picked].tolist(), sizes[picked].tolist()))


SEEDS = "block long, bucket long, seeds binary, many binary"
REPEATED = "block long, bucket long, seeds binary"
UNITS = "block long, bucket long, unit binary, doc binary, alone binary, size binary, bytes binary"
FIRSTS = "block long, unit binary, low binary, high binary, doc binary"


def _split(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order, first = _groups(buckets)
    for part in np.split(order, first[1:]) if len(order) else []:
        yield int(buckets[part[0]]), part


def shared_seeds(by_block: GroupedData, n: int, sample: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each block of documents (``id``, ``text``), its seeds that are in several documents of the corpus.

    ``sample`` gives positions and hashes of a batch's seeds.  Every block reports
    a seed once, in 4 bytes, to one of ``n`` buckets.  A rare clash of hashes
    lets a seed through that only one document has.
    """
    def report(table: pa.Table) -> pa.Table:
        held, owners = [], []
        for texts, ids in _parts(table):
            starts, h = sample(texts)
            held.append(h)
            owners.append(ids[texts.owners(starts)])
        h, ids = np.concatenate(held), np.concatenate(owners)
        order, first = _groups(h)
        ids = ids[order]
        many = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first) if len(first) else first
        h, block = h[order][first], table["block"][0].as_py()
        return _table([(block, b, (h[p] >> HIGH).astype(np.uint32).tobytes(), many[p].astype(np.uint8).tobytes())
                       for b, p in _split((h & LOW) % np.uint64(n))], ("block", "bucket", "seeds", "many"))

    def repeated(table: pa.Table) -> pa.Table:
        seeds = [np.frombuffer(x, np.uint32) for x in table["seeds"].to_pylist()]
        many = np.concatenate([np.frombuffer(x, np.uint8) for x in table["many"].to_pylist()])
        order, first = _groups(np.concatenate(seeds))
        sizes = np.diff(np.r_[first, len(order)])
        hit = np.zeros(len(order), bool)
        hit[order] = np.repeat((sizes > 1) | (np.maximum.reduceat(many[order], first) > 0), sizes)
        parts = np.split(hit, np.cumsum([len(s) for s in seeds])[:-1])
        return _table([(k, b, s[p].tobytes()) for k, b, s, p in zip(
            table["block"].to_pylist(), table["bucket"].to_pylist(), seeds, parts) if p.any()], ("block", "bucket", "seeds"))

    return by_block.applyInArrow(report, SEEDS).groupBy("bucket").applyInArrow(repeated, REPEATED)


class SharedSeeds:
    """The seeds that ``shared_seeds`` returned for one block."""

    def __init__(self, known: pa.Table, n: int):
        self.n = np.uint64(n)
        self.codes = np.sort(np.concatenate([np.zeros(0, np.uint64), *[
            (np.uint64(b) << HIGH) | np.frombuffer(s, np.uint32)
            for b, s in zip(known["bucket"].to_pylist(), known["seeds"].to_pylist())]]))

    def hold(self, h: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.zeros(len(h), bool)
        code = (((h & LOW) % self.n) << HIGH) | (h >> HIGH)
        return self.codes[np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)] == code


def blocks_of(docs: DataFrame, key: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """``id``, ``text`` and ``block`` of all rows, spread by a hash over blocks of about ``block_bytes``; and how many."""
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(2, math.ceil(total / block_bytes))
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.pmod(F.xxhash64(key, F.substring(text, 1, 32)), F.lit(n)).alias("block")), n


def drop_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document of smaller id.

    Texts are taken as UTF-8 bytes; strings overlap, are judged on the input and
    never cross documents.  Returns ``key``, ``n_bytes``, ``spans`` (removed
    runs, ``start`` and ``stop``) and ``kept`` (the bytes that stay).

    Documents are spread over blocks of about ``block_bytes`` by a hash, and each
    block reports a string once however many of its documents hold it.  A null
    text is empty; null ids come after all others; rows of the same id don't
    affect each other; an empty table gives an empty one.
    """
    rows, n = blocks_of(docs, key, text, block_bytes)
    bucket = lambda h: (h & LOW) % np.uint64(n)

    def widen(table: pa.Table, known: pa.Table) -> pa.Table:
        """The text around each repeated seed, once per block, with the smallest document that has it."""
        if not table.num_rows or not known.num_rows:
            return _table([], ("block", "bucket", "unit", "doc", "alone", "size", "bytes"))
        block = table["block"][0].as_py()
        wanted = SharedSeeds(known, n)
        found = []
        for texts, ids in _parts(table):
            starts, last, h = _sampled(texts, length)
            ok = wanted.hold(h)
            starts, stops, h = starts[ok], last[ok] + length, h[ok]
            size = stops - starts
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            found.append((h, texts.spans(starts, stops), ids[texts.owners(starts)], size,
                          texts.data[np.repeat(starts, size) + within].tobytes()))
        h, unit, doc, size = (np.concatenate([f[k] for f in found]) for k in range(4))
        data = b"".join(f[4] for f in found)
        order, first = _groups(unit)
        if not len(order):
            return _table([], ("block", "bucket", "unit", "doc", "alone", "size", "bytes"))
        low, high = np.minimum.reduceat(doc[order], first), np.maximum.reduceat(doc[order], first)
        one = order[first]
        out = [(block, b, unit[one[p]].tobytes(), low[p].tobytes(), (low[p] == high[p]).astype(np.uint8).tobytes(),
                size[one[p]].astype(np.int32).tobytes(), _pieces(data, size, one[p])) for b, p in _split(bucket(h[one]))]
        return _table(out, ("block", "bucket", "unit", "doc", "alone", "size", "bytes"))

    def firsts(table: pa.Table) -> pa.Table:
        """For each text around a seed, runs of strings and the smallest document that has them."""
        whole = lambda c, kind: np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()])
        unit, doc, alone, size = whole("unit", np.uint64), whole("doc", np.int64), whole("alone", np.uint8), whole("size", np.int32)
        counts = [len(x) // 8 for x in table["unit"].to_pylist()]
        block = np.repeat(table["block"].to_numpy(), counts)
        texts = Texts.of(np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8), np.r_[0, np.cumsum(size, dtype=np.int64)])
        at = np.flatnonzero(texts.inside(length))
        owner = texts.owners(at)
        order, first = _groups(texts.grams(length)[at])
        least = np.empty(len(at), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(doc[owner][order], first), np.diff(np.r_[first, len(order)]))
        run = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])])
        stop = np.r_[run[1:] - 1, len(at) - 1]
        who = owner[run]
        told = (least[run] < doc[who]) | (alone[who] == 0)
        run, stop, who = run[told], stop[told], who[told]
        order, first = _groups(block[who])
        out = []
        for p in np.split(order, first[1:]) if len(order) else []:
            out.append((int(block[who[p[0]]]), unit[who[p]].tobytes(), (at[run[p]] - texts.ends[who[p]]).astype(np.int32).tobytes(),
                        (at[stop[p]] - texts.ends[who[p]]).astype(np.int32).tobytes(), least[run[p]].tobytes()))
        return _table(out, ("block", "unit", "low", "high", "doc"))

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        whole = lambda c, kind: np.concatenate([np.zeros(0, kind), *[np.frombuffer(x, kind) for x in known[c].to_pylist()]])
        unit, low, high, doc = whole("unit", np.uint64), whole("low", np.int32), whole("high", np.int32), whole("doc", np.int64)
        order, first = _groups(unit)
        low, high, doc, names = low[order], high[order], doc[order], unit[order][first]
        sizes = np.diff(np.r_[first, len(order)])
        out = []
        for texts, ids in _parts(table):
            cover = np.zeros(len(texts.data) + 1, np.int64)
            starts, last, _ = _sampled(texts, length)
            if len(names) and len(starts):
                code = texts.spans(starts, last + length)
                place = np.minimum(np.searchsorted(names, code), len(names) - 1)
                ok = np.flatnonzero(names[place] == code)
                place, n_runs = place[ok], sizes[place[ok]]
                entry = np.repeat(first[place], n_runs) + np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
                begin = np.repeat(starts[ok], n_runs)
                earlier = doc[entry] < ids[texts.owners(begin)]
                np.add.at(cover, (begin + low[entry])[earlier], 1)
                np.add.at(cover, (begin + high[entry] + length)[earlier], -1)
            gone = np.cumsum(cover)[:-1] > 0
            for k, (a, b) in enumerate(zip(texts.ends[:-1], texts.ends[1:])):
                own = gone[a:b]
                edge = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
                out.append((int(ids[k]), int(b - a), [{"start": int(x), "stop": int(y)} for x, y in edge.reshape(-1, 2)],
                            texts.data[a:b][~own].tobytes()))
        return pa.Table.from_pylist([dict(zip(KEPT.names, r)) for r in out], KEPT)

    by_block = rows.groupBy("block")
    seeds = shared_seeds(by_block, n, lambda texts: _sampled(texts, length)[::2])
    units = by_block.cogroup(seeds.groupBy("block")).applyInArrow(widen, UNITS)
    known = units.groupBy("bucket").applyInArrow(firsts, FIRSTS)
    out = by_block.cogroup(known.groupBy("block")).applyInArrow(
        remove, "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    return out.select(F.nullif("id", F.lit(NO_ID)).alias(key), "n_bytes", "spans", "kept")


KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = [pa.int64() if n in ("block", "bucket") else pa.binary() for n in names]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return drop_repeated_text(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
