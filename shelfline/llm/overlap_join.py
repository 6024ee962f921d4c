"""Similarity join of documents on word shingles, exact for a Jaccard threshold.

A prefix filter finds the candidates: two documents that are alike enough share
at least one of their rarest shingles, so only the short lists of those are
joined.  The whole sets of the candidates are then compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import Texts, shingles, slices
from shelfline.llm.tables import components, written
from shelfline.session import materialize

CELLS = 1 << 20
BLOCK = 1 << 14
BESIDE = 1024  # sets in a block of a list


def shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of the batch's texts, and where each text's begin."""
    texts = Texts(batch.column("text"))
    starts, stops, first = texts.words()
    return shingles(texts.spans(starts, stops, lower=True), first, width)


def shingle_frequencies(rows: DataFrame, width: int) -> np.ndarray:
    """Documents per cell of shingle hashes: a sketch of fixed size, summed over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "text"):
            found, _ = shingle_sets(batch, width)
            held += np.bincount((found & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        for block in range(CELLS // BLOCK if held.any() else 0):
            yield pa.record_batch({"block": pa.array([block], pa.int32()),
                                   "counts": [held[block * BLOCK:(block + 1) * BLOCK].astype(np.uint32).tobytes()]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in part["counts"])
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [np.minimum(total, 2 ** 31 - 1).astype(np.int32).tobytes()]})

    total = np.zeros(CELLS, np.int32)
    schema = "block int, counts binary"
    for row in rows.mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema).collect():
        total[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], np.int32)
    return total


def near_ids(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose id is in ``wanted``, and some others: a bitmap of 4 MB, whatever the input, spares their shuffle."""
    def cell(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << 25)) + 1

    bits = wanted.groupBy(F.bitmap_bucket_number(cell("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell("id"))).alias("bits"))
    at = F.bitmap_bit_position(cell("id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(place % 8 as int)) & 1 = 1")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(cell("id"))).join(F.broadcast(bits), "bucket")
            .withColumns({"byte": byte, "place": at}).where(is_set).select(*rows.columns))


def sets_of(rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id`` and sorted shingle hashes (``held``) of the texts in ``rows`` whose id is in ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = shingle_sets(batch, width)
            yield pa.record_batch({"id": batch.column("id"), "held": pa.array(
                [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    return written(near_ids(rows, wanted).join(wanted, "id", "left_semi").dropDuplicates(["id"]).select("id", "text")
                   .mapInArrow(sets, "id long, held binary"))


def _beside(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    return pairs


def possible_pairs(pairs: DataFrame, bins: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sets are too different by their ``bins``, the counts of hashes by last byte.

    The smaller count of each bin bounds what two sets can share, in a fraction
    of the sets' size.  Empty bins exclude nothing.
    """
    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
            most = int(np.minimum(x, y).sum()) if len(x) and len(y) else None
            out.append(most is None or 100 * most >= percent * (int(x.sum()) + int(y.sum()) - most))
        return pd.Series(out)

    return _beside(pairs, bins, "bins").where(possible("bins_a", "bins_b")).select("a", "b")


def alike_pairs(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets have at least ``percent`` of their union in common."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) else 0
            out.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out)

    return _beside(pairs, held, "held").where(alike("held_a", "held_b")).select("a", "b")


def byte_counts(held: pa.Array) -> np.ndarray:
    """One row per set of hashes (``held``, 8 bytes each): how many end in each byte value, 255 for more."""
    held = held.cast(pa.large_binary())
    ends = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
    last = np.frombuffer(held.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]:8]
    row = np.repeat(np.arange(len(held)), np.diff(ends) // 8)
    return np.minimum(np.bincount(row * 256 + last, minlength=256 * len(held)), 255).astype(np.uint8).reshape(-1, 256)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The sorted rows of ``batches`` in tables that part no group of equal ``keys``, and where the groups begin and end."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.r_[0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1]
        if len(cuts) > 1:
            yield table.slice(0, cuts[-1]), cuts
        rest = table.slice(cuts[-1]).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.array([0, len(table)])


def meeting_pairs(placed: DataFrame, marks: DataFrame, counts: Callable[[pa.Array], np.ndarray], percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in one list and different components (``root``) that may be alike enough.

    A list is dealt into blocks, and a task compares two blocks at a time by
    their sets' ``counts``, so neither a long list nor its pairs ever stand in one
    place: only pairs that pass leave the task.
    """
    parts = F.ceil(F.col("size") / BESIDE).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = placed.join(marks, "id").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "id", "n", "place", "root", "marks")
    keys = ["shingle", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _whole_groups(batches, keys):
            own, low, high, n, place, root, ids = (
                table.column(k).to_numpy() for k in ("own", "low", "high", "n", "place", "root", "id"))
            rest = n - place  # what comes before the first common shingle is in one set only
            held = counts(table.column("marks").combine_chunks())
            full = held.max(axis=1) == 255
            for start, stop in zip(cuts[:-1], cuts[1:]):
                x = start + np.flatnonzero(own[start:stop] == low[start])
                y = start + np.flatnonzero(own[start:stop] == high[start])
                most = np.minimum(rest[x][:, None], rest[y])
                fits = (100 * most >= percent * (n[x][:, None] + n[y] - most)) & (root[x][:, None] != root[y])
                if low[start] == high[start]:
                    fits &= ids[x][:, None] < ids[y]
                left, right = np.nonzero(fits)
                for at in range(0, len(left), 4096):
                    i, j = x[left[at:at + 4096]], y[right[at:at + 4096]]
                    common = np.minimum(held[i], held[j]).sum(axis=1, dtype=np.uint16).astype(np.int64)
                    passed = full[i] | full[j] | (100 * common >= percent * (n[i] + n[j] - common))
                    a, b = ids[i[passed]], ids[j[passed]]
                    if len(a):
                        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def connected(lists: DataFrame, marks: DataFrame, counts: Callable[[pa.Array], np.ndarray],
              check: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components (``id``, ``component``) of sets that share an entry of ``lists`` and that ``check`` finds alike.

    ``lists`` has ``shingle``, ``id``, the set's size ``n`` and ``place``, the
    number of the set's shingles that come before this one in the common order.
    ``marks`` has the ``id`` and ``marks`` of every set, of which ``counts`` makes
    the counts of its hashes by last byte.

    A set is first compared with one other only: of the sets that lead its lists,
    the one it meets most often.  The set with the fewest rarer shingles leads, as
    in a group of edited copies the least edited one does; this connects such
    groups without pairing them up.  Sets that are still in different components
    are then compared within their lists.
    """
    heads = lists.groupBy("shingle").agg(
        F.min(F.struct("place", "id", "n")).alias("first"), F.min("id").alias("low"), F.max("id").alias("high")).where(
        "low < high").select("shingle", F.col("first.id").alias("head"), F.col("first.n").alias("head_n"))
    merged = written(lists.join(heads, "shingle"))
    alike_in_size = 100 * F.least("n", "head_n") >= percent * F.greatest("n", "head_n")
    shared = merged.where((F.col("id") != F.col("head")) & alike_in_size).groupBy("id", "head").count()
    stars = shared.groupBy(F.col("id").alias("b")).agg(
        F.max_by("head", F.struct("count", -F.col("head"))).alias("a")).select("a", "b")
    links = written(check(materialize(stars)))
    roots = components(links)
    placed = merged.join(roots, "id", "left").select(
        "shingle", "id", "n", "place", F.coalesce("component", "id").alias("root"))
    mixed = placed.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low < high")
    left = materialize(meeting_pairs(placed.join(mixed.select("shingle", "size"), "shingle"), marks, counts, percent))
    if not left.limit(1).count():
        return roots
    late = materialize(check(left))
    return components(links.union(late)) if late.limit(1).count() else roots


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link when their sets of distinct ``width``-word shingles (A to
    Z in lower case) have at least ``percent`` percent of their union in common;
    ``component_id`` is the smallest id reachable by links.  A text of fewer
    words is one shingle; one without words links with nothing.

    Documents of equal sets are represented by one.  Rows that repeat an id are one document; rows with a null id link with nothing and get
    a null component; an empty table gives an empty one.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(rows, width))  # 4 MB whatever the input

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = shingle_sets(batch, width)
            seen = order.value[(found & np.uint64(CELLS - 1)).astype(np.int64)]
            sizes = np.diff(first)
            rare, one, two, bins = [], [], [], []
            for a, b in zip(first[:-1], first[1:]):
                own = found[a:b]
                most = len(own) - (percent * len(own) + 99) // 100 + 1 if len(own) else 0
                rare.append(own[np.argsort(seen[a:b], kind="stable")[:most]].view(np.int64))
                one.append(np.bitwise_xor.reduce(own) if len(own) else 0)
                two.append((own * (own >> np.uint64(7))).sum(dtype=np.uint64))
                counts = np.bincount((own & np.uint64(255)).astype(np.int64), minlength=256)
                bins.append(counts.astype(np.uint8).tobytes() if counts.max() < 256 else b"")
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()),
                "s1": np.array(one, np.uint64).view(np.int64), "s2": np.array(two, np.uint64).view(np.int64),
                "rare": pa.array(rare, pa.list_(pa.int64())), "bins": pa.array(bins, pa.binary())})

    sets = written(rows.mapInArrow(profile, "id long, n long, s1 long, s2 long, rare array<long>, bins binary"))
    same = ["n", "s1", "s2"]
    first = written(sets.where("n > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("first"), F.min_by(F.struct("rare", "bins"), "id").alias("held")).select(
        *same, "first", "held.rare", "held.bins"))
    lists = first.select(F.posexplode("rare").alias("place", "shingle"), F.col("first").alias("id"), "n")
    marks = first.select(F.col("first").alias("id"), F.col("bins").alias("marks"))

    def check(pairs: DataFrame) -> DataFrame:
        near = materialize(possible_pairs(pairs, first.select(F.col("first").alias("id"), "bins"), percent))
        wanted = materialize(near.select(F.col("a").alias("id")).union(near.select("b")).distinct())
        return alike_pairs(near, sets_of(rows, wanted, width), percent)

    def counts(bins: pa.Array) -> np.ndarray:
        full = b"\xff" * 256  # counts that did not fit
        return np.frombuffer(b"".join(x or full for x in bins.to_pylist()), np.uint8).reshape(-1, 256)

    roots = connected(lists, marks, counts, check, percent)
    classes = first.join(roots, F.col("first") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return sets.join(classes, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are linked to a document of smaller id; rows without an id stay."""
    linked = link_similar(docs, key, text, width, percent)
    gone = linked.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their 3-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return link_similar(docs, width=3, percent=90)
