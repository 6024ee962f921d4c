"""Token counts, vector codes and phrases against plain loops over small made-up tables, with odd rows among them."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm.hashing import Texts
from shelfline.llm.phrases import collocations, document_collocations, frequent_phrases
from shelfline.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from shelfline.llm.vector_codes import compress, embedding_codes

SYMBOLS = [*"ab1' .,!<|>\n\t\r\x0b\x85\xa0 　é漢한字 😀ß\x1c\x00﻿", "<|endoftext|>", "'s", "  "]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _library_counts(path, texts):
    from tokenizers import Tokenizer

    return [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_any_characters(tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SYMBOLS, k=rng.randint(0, 40))) for _ in range(20_000)]
    assert TokenCounter(tokenizer).count(Texts(pa.array(texts))).tolist() == _library_counts(tokenizer, texts)


def test_token_counts_of_odd_rows(spark, tokenizer):
    texts = [None, "", "a", "a", "x" * 20_000, "word " * 50_000, "<|endoftext|>"]
    # one column is named like one that the operator uses inside
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(3, "a", "mine"), (None, "b c", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = count_tokens(docs, tokenizer).collect()
    want = [len((r[1] or "").encode()) for r in rows], _library_counts(tokenizer, [r[1] or "" for r in rows])
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == sorted(zip([r[0] or -1 for r in rows], *want))
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_token_counts_of_all_documents(spark, sf001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = dict(zip(texts, _library_counts(tokenizer, list(texts.values()))))
    got = document_token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want and all(r.over_limit == (r.n_tokens > 512) for r in got)


def _plain_codes(vectors, parts, k, rounds):
    """Codes, errors and codebooks of whole vectors in key order, comparing every part with every entry."""
    points = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:k].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        apart = np.stack([((points[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        codes = apart.argmin(axis=2)
        for p in range(parts if left else 0):
            for e in range(books.shape[1]):
                own = points[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    return codes, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries, spread, rounds", [(16, 1.0, 2), (16, 0.01, 5), (3, 300.0, 3), (64, 1.0, 4), (1, 1.0, 1)])
def test_vector_codes(spark, entries, spread, rounds):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 12)) * spread).astype(np.float32)
    vectors[50:90] = vectors[7]  # a group of copies
    vectors[100:120] = np.float32(0)
    odd = [None, [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] * 12, [-float("inf")] * 12]
    rows = [(k, v.tolist(), None if k % 5 else "x") for k, v in enumerate(vectors)] + [(-k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "key long, v array<float>, codes string").repartition(5)
    codes, books = compress(table, "key", "v", ["codes"], parts=4, entries=entries, rounds=rounds)
    want = _plain_codes(vectors, 4, entries, rounds)
    assert (books == want[2]).all()
    assert {r.key: (list(r.code), r.error, r.codes) for r in codes.collect()} == {
        k: (c.tolist(), e, None if k % 5 else "x") for k, (c, e) in enumerate(zip(*want[:2]))}


def test_vector_codes_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [None])], "key long, v array<float>")
    codes, books = compress(table, "key", "v")
    assert codes.count() == 0 and books.size == 0


def test_label_errors_of_all_embeddings(spark, sf001):
    summed = defaultdict(int)
    rows = embedding_codes(spark, sf001).join(spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label"), "vec_id").collect()
    for r in rows:
        summed[r.label] += r.error
    assert rows and all(r.label_error == summed[r.label] and len(r.code) == 32 for r in rows)


def _phrase_counts(rows, most):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate({65 + k: 97 + k for k in range(26)})):
            words = [w for w in re.split("[ \t]", piece) if w]
            counts[lang or "und"][""] += len(words)
            for n in range(1, most + 1):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def _plain_collocations(rows, least, most, top):
    out = []
    for lang, counts in _phrase_counts(rows, most).items():
        frequent = {p: a for p, a in counts.items() if p and a >= least}
        inner = {p for p, a in frequent.items() for q, b in frequent.items() if p != q and b >= a and f" {p} " in f" {q} "}
        ranked = []
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            if len(words) > 1 and phrase not in inner:
                cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
                score, _, left, right = min((1000 * a * counts[""] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, counts[""], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    """Texts of few words, so that phrases repeat; with blanks, stops, capitals, copies, nulls and languages that share words."""
    rng = random.Random(11)
    words = ["to", "be", "or", "not", "É", "é", "TO", "der", "en", "is\xa0it"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    return rows + [("never seen before today", "en")] * 9 + [(None, "en"), ("", None), (" .\t. ", "xx"), ("to be " * 3000, "en")]


@pytest.mark.parametrize("least, top", [(4, 2000), (30, 7)])
def test_collocations(spark, chatter, least, top):
    docs = spark.createDataFrame([(k, *r, 1) for k, r in enumerate(chatter)], "doc_id long, text string, lang string, n int").repartition(3)
    got = sorted(map(tuple, collocations(docs, least=least, top=top).collect()))
    assert got == _plain_collocations(chatter, least, 5, top)


def test_phrases_that_the_sample_misses(spark, chatter):
    # equal keys put all documents into the sample or none
    for key in range(12):
        docs = spark.createDataFrame([(key, *r) for r in chatter], "doc_id long, text string, lang string")
        got = {(r.lang, r.phrase): r.n for r in frequent_phrases(docs, "doc_id", "text", "lang", 8, 3).collect()}
        want = {(g, p): a for g, c in _phrase_counts(chatter, 3).items() for p, a in c.items() if a >= 8 or not p}
        assert got == want


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_collocations_of_all_documents(spark, sf01):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, sf01).collect())) == _plain_collocations(rows, 100, 5, 2000)
