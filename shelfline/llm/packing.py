"""Packing of documents into training sequences by a grouping genetic algorithm on islands."""

from __future__ import annotations

import math
import os
import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.llm.tokens import token_pieces
from shelfline.session import materialize

Bins = list[list[int]]


def _best_fit(bins: Bins, items: list[int], sizes: list[int], capacity: int) -> Bins:
    """Put each item, largest first, where it leaves the least room."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        if left > sizes[item]:
            insort(room, (left - sizes[item], k))
    return bins


def _cross(base: Bins, donor: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject well-filled bins of ``donor``, drop the bins they overlap, and best-fit what those held besides."""
    full = sorted(donor, key=lambda b: -sum(sizes[i] for i in b))[:max(1, len(donor) // 2)]
    given = rng.sample(full, max(1, len(full) // 2))
    taken = {i for b in given for i in b}
    kept, loose = [], []
    for b in base:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            loose += [i for i in b if i not in taken]
    # the emptiest bins are opened again, so that their items can find better places
    kept.sort(key=lambda b: -sum(sizes[i] for i in b))
    opened = max(1, len(kept) // 20)
    loose += [i for b in kept[-opened:] for i in b]
    return _best_fit(kept[:-opened] + given, loose, sizes, capacity)


def _fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins) / max(1, len(bins))


def evolve(sizes: list[int], parents: list[Bins], capacity: int, seed: int, generations: int) -> Bins:
    """Best packing after some generations; stops once no packing can need fewer bins."""
    rng = random.Random(seed)
    least = math.ceil(sum(sizes) / capacity)
    rate = lambda b: _fitness(b, sizes, capacity)
    people = [*parents, _best_fit([], list(range(len(sizes))), sizes, capacity)]
    if min(map(len, people)) > least:
        for _ in range(2):  # newcomers: a random part is packed before the rest
            first = rng.sample(range(len(sizes)), len(sizes) // 3)
            others = set(range(len(sizes))).difference(first)
            people.append(_best_fit(_best_fit([], first, sizes, capacity), list(others), sizes, capacity))
    people.sort(key=rate, reverse=True)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        a, b = rng.sample(people, 2)
        people = sorted([*people, _cross(a, b, sizes, capacity, rng)], key=rate, reverse=True)[:4]
    return people[0]


def _epoch(state: DataFrame, capacity: int, generations: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for block, island, sizes, own, guest in zip(*(batch[c] for c in ("block", "island", "sizes", "own", "guest"))):
                sizes, parents = [int(s) for s in sizes], []
                for places in (own, guest):
                    if places is not None:
                        bins: Bins = [[] for _ in range(int(max(places)) + 1)]
                        for item, k in enumerate(places):
                            bins[k].append(item)
                        parents.append(bins)
                bins = evolve(sizes, parents, capacity, hash((int(block), int(island), epoch)), generations)
                places = [0] * len(sizes)
                for k, b in enumerate(bins):
                    for item in b:
                        places[item] = k
                best.append(places)
            yield pd.DataFrame({"block": batch["block"], "island": batch["island"], "sizes": batch["sizes"], "own": best})

    return state.mapInPandas(run, "block long, island int, sizes array<int>, own array<int>")


def pack(items: DataFrame, capacity: int, block_items: int = 8192, islands: int = 2, epochs: int = 2,
         generations: int = 8) -> DataFrame:
    """Assign ``uid`` with ``length`` (1 to ``capacity``) to as few bins as can be found: ``uid``, ``bin``, ``offset``.

    Items are dealt at random into blocks of about ``block_items``, so that no
    task holds more, and a block wastes about half a bin.  Several islands evolve
    packings of each block on their own; after every epoch each island's best
    packing migrates to the next island.
    """
    full = items.where(F.col("length") == capacity).select("uid", F.col("uid").alias("bin"), F.lit(0).cast("long").alias("offset"))
    rest = items.where(F.col("length") < capacity)
    blocks = max(1, math.ceil(rest.count() / block_items))
    dealt = materialize(rest.groupBy(F.pmod(F.xxhash64("uid"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("uid", F.col("length").cast("int").alias("size")))).alias("items")))
    state = dealt.select("block", F.explode(F.lit(list(range(islands)))).alias("island"),
                         F.col("items.size").alias("sizes"), F.lit(None).cast("array<int>").alias("own"),
                         F.lit(None).cast("array<int>").alias("guest"))
    for epoch in range(epochs):
        state = materialize(_epoch(state.repartition(blocks * islands, "block", "island"), capacity, generations, epoch))
        guests = state.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("own").alias("guest"))
        if epoch + 1 < epochs:
            state = state.join(guests, ["block", "island"])
    fewest = state.groupBy("block").agg(F.min_by("own", F.struct(F.array_max("own"), "island")).alias("own"))
    placed = dealt.join(fewest, "block").select("block", F.inline(F.arrays_zip("items", "own")))
    # bins of shared blocks are numbered below zero, those of full pieces from zero on
    binned = placed.select(F.col("items.uid").alias("uid"), F.col("items.size").cast("long").alias("length"),
                           (-1 - F.col("block") - F.col("own").cast("long") * blocks).alias("bin"))
    return binned.selectExpr(
        "uid", "bin", "sum(length) over (partition by bin order by length desc, uid rows unbounded preceding) - length as offset"
    ).unionByName(full)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                   carry: Column | None = None, carry_as: str = "ids") -> DataFrame:
    """Tokenise every document and pack it into sequences of at most ``capacity`` ids.

    Only longer documents are cut.  One row per piece: ``key``, ``piece``,
    ``start`` in its document, ``length``, ``sequence_id``, ``offset`` in the
    sequence, and the ids (or ``carry``, made from the column ``ids``, where a
    digest is enough).  A null text is empty and takes one end-of-text id;
    repeated rows and null keys are documents of their own; an empty table gives
    an empty one.
    """
    carried = (F.col("ids") if carry is None else carry).alias(carry_as)
    pieces = written(token_pieces(docs, tokenizer, key, text, capacity).select(
        F.monotonically_increasing_id().alias("uid"), "id", "piece", "start", "length", carried))
    return pieces.join(pack(pieces.select("uid", "length"), capacity), "uid").select(
        F.col("id").alias(key), "piece", "start", "length", carry_as, F.col("bin").alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a digest of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, carry=F.crc32("ids"), carry_as="ids_crc32")
