"""Product quantisation of vectors in whole numbers, with clusters found under adaptive distance bounds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import discard, written

SCALE = 256
MOST = 1 << 26  # largest whole component whose squared distances stay exact in 64 bits
NEAR = 8  # entries with a bound of their own after the first round
_SLACK = 1 + 1e-9


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between ``points`` (n, size) and ``entries`` (k, size) or (n, k, size)."""
    total = np.zeros((len(points), entries.shape[-2]), np.int64)
    for d in range(points.shape[1]):
        step = points[:, d, None] - entries[..., d]
        total += step * step
    return total


def _stored(bounds: np.ndarray) -> np.ndarray:
    """Bounds in 16 bits, never above the given ones."""
    return np.clip(bounds * (1 - 2 ** -10) - 1e-6, 0, 60_000).astype(np.float16)


class Bounds:
    """What is known of ``n`` parts at one position: the entry of each, and how near the others can be.

    ``near`` lists the next closest entries, ``low`` a lower bound of the distance
    to each of them, in ascending order, and in its last column one bound for all
    entries not listed.
    """

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray):
        self.code, self.near, self.low = code, near, low

    @classmethod
    def fresh(cls, points: np.ndarray, entries: np.ndarray, b: int) -> tuple[Bounds, np.ndarray]:
        """Compare ``points`` with all entries; ties go to the lower index."""
        squared = _squared(points, entries)
        b = max(0, min(b, len(entries) - 1))
        order = np.argsort(squared, axis=1, kind="stable")[:, :b + 2]
        found = np.take_along_axis(squared, order, 1)
        low = np.full((len(points), b + 1), np.inf)
        low[:, :order.shape[1] - 1] = np.sqrt(found[:, 1:])
        return cls(order[:, 0], order[:, 1:b + 1], low), found[:, 0]

    def moved(self, points: np.ndarray, entries: np.ndarray, moves: np.ndarray) -> tuple[Bounds, np.ndarray, int]:
        """Bounds and squared distances once entry ``j`` has moved by ``moves[j]``.

        A part whose own entry is nearer than every bound keeps it.  If only
        listed entries can be nearer, these are compared exactly, else all are.
        The last result is how many listed entries were in doubt for all but a few parts.
        """
        b = self.near.shape[1]
        low = self.low.astype(np.float64)
        low[:, :b] -= moves[self.near]
        low[:, b] -= moves.max(initial=0)
        own = _squared(points, entries[self.code][:, None])[:, 0]
        reach = np.sqrt(own) * _SLACK
        doubt = (low[:, :b] <= reach[:, None]).sum(axis=1)
        far = low[:, b] <= reach
        code, near, squared = self.code.copy(), self.near.copy(), own

        listed = np.flatnonzero(~far & (doubt > 0))
        if len(listed):
            some = np.sort(np.c_[code[listed], near[listed]], axis=1)  # in index order, so that ties go to the lower one
            exact = _squared(points[listed], entries[some])
            order = np.argsort(exact, axis=1, kind="stable")
            some, exact = np.take_along_axis(some, order, 1), np.take_along_axis(exact, order, 1)
            code[listed], near[listed], squared[listed] = some[:, 0], some[:, 1:], exact[:, 0]
            low[listed, :b] = np.sqrt(exact[:, 1:])
        anew = np.flatnonzero(far)
        if len(anew):
            full, squared[anew] = Bounds.fresh(points[anew], entries, b)
            code[anew], near[anew], low[anew] = full.code, full.near, full.low
        order = np.argsort(low[:, :b], axis=1, kind="stable")
        near, low[:, :b] = np.take_along_axis(near, order, 1), np.take_along_axis(low[:, :b], order, 1)
        needed = int(np.quantile(doubt[~far], 0.95)) + 1 if not far.all() else b
        return Bounds(code, near, low), squared, needed

    def cut(self, b: int) -> Bounds:
        """The same with at most ``b`` listed entries; the last bound then covers the others."""
        if b >= self.near.shape[1]:
            return self
        return Bounds(self.code, self.near[:, :b], np.c_[self.low[:, :b], self.low[:, b:].min(axis=1)])


def _whole(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, shaped (rows, parts, size)."""
    sizes = set(np.diff(column.offsets.to_numpy()).tolist())
    if len(sizes) != 1 or min(sizes) % parts or not min(sizes):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(sizes)[:5]}")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(values).max() > MOST:
        raise ValueError(f"vector components must lie within {MOST // SCALE} of zero")
    return values.astype(np.int64).reshape(len(column), parts, -1)


STATE = "id {id}, extra {extra}, points binary, width int, codes binary, near binary, low binary, errors long"


def _assigned(rows: DataFrame, schema: str, books: np.ndarray, moves: np.ndarray | None) -> DataFrame:
    """One pass: assign every part to its nearest entry, from scratch or from the bounds of the pass before."""
    parts, size = books.shape[0], books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                if moves is None:
                    groups = [(NEAR, np.arange(len(batch)))]
                    points = _whole(batch.column("vector"), parts)
                else:
                    points = np.frombuffer(b"".join(batch.column("points").to_pylist()), np.int32).reshape(-1, parts, size).astype(np.int64)
                    widths = batch.column("width").to_numpy()
                    groups = [(int(w), np.flatnonzero(widths == w)) for w in np.unique(widths)]
                for width, chosen in groups:
                    found, errors, needed = [], np.zeros(len(chosen), np.int64), 1
                    if moves is not None:
                        take = lambda name, kind: np.frombuffer(b"".join(
                            batch.column(name).take(pa.array(chosen)).to_pylist()), kind).reshape(len(chosen), parts, -1)
                        codes, near, low = take("codes", np.uint8), take("near", np.uint8), take("low", np.float16)
                    for p in range(parts):
                        own = points[chosen, p]
                        if moves is None:
                            bounds, squared = Bounds.fresh(own, books[p], width)
                            needed = NEAR
                        else:
                            before = Bounds(codes[:, p, 0].astype(np.int64), near[:, p].astype(np.int64), low[:, p])
                            bounds, squared, doubtful = before.moved(own, books[p], moves[p])
                            needed = max(needed, doubtful)
                        found.append(bounds)
                        errors += squared
                    found = [x.cut(needed) for x in found]
                    packed = lambda arrays, kind: [r.tobytes() for r in np.stack(arrays, axis=1).astype(kind)]
                    rows_of = pa.array(chosen)
                    yield pa.record_batch({
                        "id": batch.column("id").take(rows_of), "extra": batch.column("extra").take(rows_of),
                        "points": pa.array([r.tobytes() for r in points[chosen].astype(np.int32)], pa.binary()),
                        "width": pa.array(np.full(len(chosen), found[0].near.shape[1], np.int32)),
                        "codes": pa.array(packed([x.code for x in found], np.uint8), pa.binary()),
                        "near": pa.array(packed([x.near for x in found], np.uint8), pa.binary()),
                        "low": pa.array(packed([_stored(x.low) for x in found], np.float16), pa.binary()),
                        "errors": pa.array(errors)})

    return rows.mapInArrow(run, schema)


def _averaged(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries replaced by the floored means of their parts; unused ones stay.

    Every task sends one row per entry and component, whatever its number of vectors.
    """
    parts, k, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * k, size + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = np.frombuffer(b"".join(batch.column("points").to_pylist()), np.int32).reshape(-1, size)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
                cells = (codes + np.arange(parts) * k).ravel()
                np.add.at(total, cells, np.c_[points, np.ones(len(points), np.int64)])
        cell = np.flatnonzero(total.ravel())
        yield pa.record_batch({"cell": cell, "total": total.ravel()[cell]})

    found = rows.select("points", "codes").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(
        F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * k * (size + 1), np.int64)
    total[found["cell"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(parts, k, size + 1)
    count = total[..., size:]
    return np.where(count > 0, total[..., :size] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, key: str, vector: str, keep: list[str] | None = None, parts: int = 16,
             entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by one codebook index per part; returns the codes and the codebooks.

    Components count in steps of 1/256, rounded down, so every result is exact
    and the same on any cluster.  The codebook of a part starts with that part of
    the vectors of the ``entries`` smallest keys and is averaged ``rounds``
    times.  Between the rounds each part keeps bounds on its distance to the
    next closest entries; only parts that these leave in doubt are compared anew.

    The codes have the columns ``key``, ``keep``, ``code`` (binary, one byte a
    part) and ``error`` (squared distance in those steps).  Null vectors and such
    with null or non-finite components are dropped.  Equal vectors get equal
    codes; repeated keys get a row each; an empty table gives no codes and
    codebooks without entries.  Vectors of different lengths raise an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    v = F.col(vector)
    extra = F.struct(F.lit(None).cast("int").alias("none"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(keep or [])])
    usable = vectors.where(v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select(
        F.col(key).alias("id"), extra.alias("extra"), v.alias("vector"))
    first = usable.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    named = [F.col("id").alias(key), *[F.col("extra")[f"c{i}"].alias(c) for i, c in enumerate(keep or [])]]
    if not len(first):
        return usable.select(*named, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = _whole(first, parts).transpose(1, 0, 2)
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    schema = STATE.format(**kinds)

    state = written(_assigned(usable, schema, books, None))
    for _ in range(rounds):
        before, books = books, _averaged(state, books)
        older, state = state, written(_assigned(state, schema, books, np.sqrt(((books - before) ** 2).sum(axis=2)) * _SLACK))
        discard(older)
    return state.select(*named, F.col("codes").alias("code"), F.col("errors").alias("error")), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, their errors, and the summed error of each label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    codes, books = compress(vectors, "vec_id", "embedding", ["label"])
    of_label = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
