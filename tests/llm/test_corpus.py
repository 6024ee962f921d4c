"""Text operators against plain loops over small made-up documents, with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import (
    chat_format,
    decontaminate,
    line_dedup,
    overlap_join,
    packing,
    passage_dedup,
    quality_rules,
    repeated_text,
    sharding,
    toxicity,
)
from shelfline.llm.tables import components

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, _counts int, id string"


def _lowered(text):
    return text.translate({65 + k: 97 + k for k in range(26)})


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: copies, near copies, shared lines and passages, blanks, other scripts, one long text."""
    rng = random.Random(3)
    shared, passage = _prose(rng, 9) + " Ende", _prose(rng, 60)
    out = [_prose(rng, rng.randint(1, 120)) for _ in range(30)]
    out += [out[0], out[0], "x", "x y", "", None, " \n \n", "É" * 50 + "\nA", _prose(rng, 3000)]
    out += [f"{_prose(rng, 20)}\n {shared.upper() if k % 2 else shared}\t\n{_prose(rng, 5)}\n" for k in range(6)]
    out += [f"{_prose(rng, 30)} {passage} {_prose(rng, 30)}" for _ in range(3)]
    long = _prose(rng, 200).split()
    out += [" ".join([*long[:k], "changed", *long[k + 1:]]) for k in (5, 90, 199)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # two columns are named like ones that the operators use inside
    return spark.createDataFrame([(k, t, 1, "extra") for k, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines(docs, nothing, texts):
    key = lambda line: _lowered(line.strip(BLANKS))
    held = defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            held[key(line)].add(k)
    gone = lambda k, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and k != max(held[key(line)])
    want = {k: "\n".join(x for x in t.split("\n") if not gone(k, x)) if t is not None else None for k, t in texts.items()}
    got = line_dedup.drop_shared_lines(docs)
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert got.agg(F.sum("n_dropped")).first()[0] == 5
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_repeated_strings(docs, nothing, texts):
    seen, want = set(), {}
    for k, t in texts.items():
        data = (t or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + 50)}
        seen.update(own)
        want[k] = bytes(b for i, b in enumerate(data) if i not in gone)
    got = repeated_text.drop_repeated_text(docs, block_bytes=10_000)
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == want
    assert repeated_text.drop_repeated_text(nothing).count() == 0


def test_repeated_string_after_empty_texts(spark):
    line = _prose(random.Random(4), 20)[:50]
    rows = [*((k, "") for k in range(20)), *((k, line) for k in range(20, 26))]
    got = repeated_text.drop_repeated_text(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == {k: line if k == 20 else "" for k, _ in rows}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_overlap_groups(docs, nothing, texts, width, percent):
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lowered(t or ""))
        sets[k] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = overlap_join.link_similar(docs, width=width, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {k: (len(s), root[k]) for k, s in sets.items()}
    assert overlap_join.link_similar(nothing).count() == 0


def test_edited_copies_in_many_blocks(spark, monkeypatch):
    """Copies with few to many edits share their lists, which are compared a few sets at a time."""
    monkeypatch.setattr(overlap_join, "BESIDE", 4)
    rng = random.Random(9)
    base = _prose(rng, 100).split()
    texts = []
    for k in range(60):
        words = list(base)
        for at in rng.sample(range(100), k % 5):
            words[at] = f"edit{rng.randrange(40)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 3]) for i in range(98)} for w in texts]
    root = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 60
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    got = overlap_join.link_similar(docs, width=3, percent=90)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


def test_components_of_a_chain(spark):
    order = random.Random(1).sample(range(100), 100)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in components(edges).collect()} == {0}


def test_passages(docs, nothing, texts):
    found = passage_dedup.repeated_passages(docs).where("removed").select("doc_id").distinct()
    flagged = {r.doc_id for r in found.collect()}
    assert {30, 31, 46, 47} <= flagged and flagged.isdisjoint(range(29))
    assert passage_dedup.repeated_passages(nothing).count() == 0


def test_passages_that_repeat_a_phrase(spark):
    rng = random.Random(6)
    repeated = [" ".join([_prose(rng, n)] * (60 // n)) for n in (1, 2, 3, 4, 7) for _ in range(4)]
    rows = [(2 * k + part, f"{_prose(rng, 40)} {p} {_prose(rng, 40)}") for k, p in enumerate(repeated) for part in (0, 1)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed")
    assert {r.doc_id for r in found.collect()} == {2 * k + 1 for k in range(len(repeated))}


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, got = Tokenizer.from_file(path), defaultdict(bytes)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    for r in sorted(rows, key=lambda r: r.piece):
        got[r.doc_id] += bytes(r.ids)
    want = {k: b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
            for k, t in texts.items()}
    assert got == want
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256 and len(filled) <= sum(filled.values()) // 256 + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_shards(docs, nothing, texts):
    rows = sharding.shard_by_size(docs, metadata=("id",), shards=3).collect()
    size = {k: len((t or "").encode()) + 1 for k, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (size[k], zlib.crc32((t or "").encode())) for k, t in texts.items()}
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if texts[r.doc_id] == texts[0]}) == 1
    assert sharding.shard_by_size(nothing, metadata=("id",), shards=3).count() == 0


def test_quality_counts(docs, nothing, texts):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}))

    odd = ["a b c a b c a", "# * $ x\nx\nx\n \n ", "one two " * 40]
    more = docs.sparkSession.createDataFrame([(1000 + k, t, 0, "") for k, t in enumerate(odd)], SCHEMA)
    rows = quality_rules.assess_quality(docs.where("length(text) < 5000 or text is null").union(more)).collect()
    texts = texts | {1000 + k: t for k, t in enumerate(odd)}
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
    assert quality_rules.keep_good(nothing).columns == nothing.columns


def test_chats_come_back_unchanged(spark):
    # made-up turns, some of them out of order or full of the template's own markers
    chats = {1: [("system", "a"), ("user", "b"), ("assistant", "### user: </turn>\n\\h")], 2: [("user", "x"), ("user", "")],
             3: [("assistant", "\\### : </turn>\n" * 3), ("<role>", "#")]}
    rows = [(c, k, role, text or None) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(table)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == chats
    assert {c: r.fault for c, r in back.items()} == {1: None, 2: 1, 3: 0}
    assert back[1].loss_text == chats[1][2][1] and back[2].loss_text == ""
    digest = chat_format.chat_digests(table.where("conv_id = 1")).first()
    assert digest.loss_sha256 == hashlib.sha256(chats[1][2][1].encode()).hexdigest()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)  # "zzyzx" stands for an insult
    make = lambda toxic: _prose(rng, 40) + (" you zzyzx " if toxic else " ") + _prose(rng, 40)
    rows = [(k, make(k % 3 == 0), int(k % 3 == 0)) for k in range(300)] + [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(table, toxicity.fit_toxicity(table.where("doc_id < 200")))
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scores.where("doc_id between 200 and 299").collect())
    assert scores.where("score between 0 and 1").count() == 302


def test_leaks(spark, docs, nothing, texts):
    rng = random.Random(8)
    items = [_prose(rng, 25) for _ in range(12)]
    changed = items[1].split()
    changed[4] = changed[15] = "other"
    held = [(500, f"{_prose(rng, 40)} {items[0].upper()}, {_prose(rng, 40)}", 1, ""),
            (501, f"{_prose(rng, 40)} {' '.join(changed)} {_prose(rng, 40)}", 1, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (90, items[0]), (91, None), (92, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs.union(spark.createDataFrame(held, SCHEMA)), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(500, 0), (501, 1)}
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_copies_of_thousands_of_items(spark):
    rng = random.Random(9)
    common = _prose(rng, 3000).split()
    items = [" ".join(rng.choices(common, k=rng.randint(15, 60))) for _ in range(3000)]
    held = [(k, f"{_prose(rng, 40)} {items[k]} {_prose(rng, 40)}") for k in range(0, 3000, 10)]
    found = decontaminate.find_leaks(spark.createDataFrame(held, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k, _ in held}


def test_leaks_are_searched_by_latent_cosine(spark):
    rng = random.Random(11)
    items = [_prose(rng, 30) for _ in range(20)]
    changed = items[1].split()
    changed[3::5] = items[2].split()[3::5]
    held = [(0, f"{_prose(rng, 40)} {items[0]}"), (1, " ".join(changed)), *((k, _prose(rng, 60)) for k in range(2, 60))]
    docs = spark.createDataFrame(held, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r.cosine for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {0, 1} and found[1] < found[0]
    nearer = decontaminate.find_leaks(docs, benchmark, near=(found[0] + found[1]) / 2)
    assert [r.doc_id for r in nearer.collect()] == [0]


def test_short_item_among_rare_words(spark):
    rng = random.Random(10)
    item = _prose(rng, 8)
    # most documents hold the item's words, so that they weigh little beside those around the copy
    mixed = [(k, " ".join(f"{w} {_prose(rng, 9)}" for w in item.split())) for k in range(1, 400)]
    docs = spark.createDataFrame([(0, f"{_prose(rng, 40)} {item} {_prose(rng, 40)}"), *mixed], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 7)]


@pytest.mark.parametrize("dense", [0, 8192])
def test_latent_space_knows_all_documents(spark, monkeypatch, dense):
    monkeypatch.setattr(decontaminate, "DENSE", dense)
    words = [f"word{k}" for k in range(60)]
    rows = [(k, f"{_prose(random.Random(k), 3)} {words[k] if k < 60 else ''}") for k in range(4200)]
    known = decontaminate.Vocabulary(words)
    basis = decontaminate.latent_basis(spark.createDataFrame(rows, "id long, text string"), known, np.ones(60, np.float32), 20)
    assert (np.abs(basis).max(axis=1) > 1e-3).all()
