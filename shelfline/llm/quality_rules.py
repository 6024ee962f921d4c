"""Quality filtering by weak supervision.

Simple rules each vote that a document is good or bad, or abstain.  How far
each rule can be trusted is estimated by expectation-maximisation over the
votes of the whole corpus, without labels.  A document stays when its
posterior probability of being good is at least one half, so one odd
property alone does not reject it, as it would if every rule had to pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.session import materialize

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
KEEP_AT = 0.5

# Very frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by",
    "der", "die", "das", "und", "ist", "den", "dem", "ein", "eine", "zu", "mit", "von", "für", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "en", "du", "dans",
    "el", "los", "las", "y", "del", "por", "una", "se", "con", "no",
]

RULES = ["symbols", "word_length", "repetition", "duplicate_lines", "capitals", "exclamations", "function_words"]
GOOD, BAD, ABSTAIN = 1, -1, 0


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` looks it up inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_window_words(hashes: Column) -> Column:
    """Words covered by 3-word windows whose hash occurs at least twice in the array."""
    def repeated_starts(placed: Column) -> Column:
        return F.filter(
            F.transform(placed, lambda x, i: F.when(
                (F.get(placed, i - 1)["h"] == x["h"]) | (F.get(placed, i + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull())

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.aggregate(
        F.sort_array(_bound(placed, repeated_starts)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda acc, i: F.struct(i.alias("last"),
                                (acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words")))
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, covered["words"]).otherwise(F.lit(0).cast("long"))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``_counts`` of whole-text counts; a null text counts as an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")
    out = docs.withColumn("_words", words)
    at = lambda i: F.get(F.col("_words"), i)
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
        lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    marks = F.regexp_replace(whole, F.lit(r"[^\p{Lu}!#*$%&|<>]+"), F.lit(""))
    out = out.withColumns({"_windows": windows, "_lines": lines, "_marks": marks})
    symbols = F.length(F.regexp_replace("_marks", r"[\p{Lu}!]+", ""))
    shouts = F.length("_marks") - F.length(F.replace(F.col("_marks"), F.lit("!"), F.lit("")))
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("_windows")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.length("_marks") - symbols - shouts).cast("long").alias("n_capitals"),
        shouts.cast("long").alias("n_exclamations"),
        F.size(F.filter("_words", lambda w: w.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
    )
    return out.withColumn("_counts", counts).drop("_words", "_windows", "_lines", "_marks")


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes(counts: Column) -> Column:
    """One vote per entry of ``RULES``; a rule abstains between its two thresholds and where it has no evidence."""
    words = F.nullif(counts["n_words"], F.lit(0))
    chars = F.nullif(counts["word_chars"], F.lit(0))
    lines = F.when(counts["n_lines"] >= 3, counts["n_lines"])
    symbols = counts["n_symbols"] / words
    length = counts["word_chars"] / words
    repeated = counts["n_repeat_words"] / words
    copied = counts["n_dup_lines"] / lines
    capitals = counts["n_capitals"] / chars
    shouts = counts["n_exclamations"] / words
    common = counts["n_function_words"] / words
    return F.array(
        _vote(symbols, symbols < 0.05, symbols > 0.2),
        _vote(length, length.between(3, 9), (length < 2) | (length > 14)),
        _vote(repeated, repeated < 0.15, repeated > 0.3),
        _vote(copied, copied < 0.1, copied > 0.3),
        _vote(capitals, capitals < 0.15, capitals > 0.35),
        _vote(shouts, shouts < 0.05, shouts > 0.3),
        _vote(common, common > 0.08, common < 0.02),
    )


@dataclass
class VoteModel:
    """Share of good documents, and per rule the log-odds for good that each vote carries."""

    prior: float
    weights: list[dict[int, float]]

    def probability(self, votes: Column) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for k, weight in enumerate(self.weights):
            vote = votes[k]
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, column: str = "_votes", rounds: int = 50) -> VoteModel:
    """Estimate rule accuracies by expectation-maximisation over all rows of ``votes``.

    Equal vote patterns are counted first, so whatever the size of the corpus
    only 3 to the power of the number of rules counts reach the driver.  Counts
    are smoothed towards a start at which good documents hardly ever get a bad
    vote, while a bad one fails only some rules and may well please the others.
    """
    patterns = [(tuple(r[0]), r[1]) for r in votes.groupBy(column).count().collect()]
    return _maximise(patterns, rounds)


def _maximise(patterns: list[tuple[tuple[int, ...], int]], rounds: int) -> VoteModel:
    values = (GOOD, BAD, ABSTAIN)
    total = sum(n for _, n in patterns)
    pseudo = max(1.0, 0.01 * total)
    expected = {True: {GOOD: 0.93, BAD: 0.01, ABSTAIN: 0.06}, False: {GOOD: 0.6, BAD: 0.3, ABSTAIN: 0.1}}
    prior, table = 0.8, [{y: dict(expected[y]) for y in (True, False)} for _ in RULES]
    for _ in range(rounds):
        good = 0.0
        seen = [{y: dict.fromkeys(values, 0.0) for y in (True, False)} for _ in RULES]
        for votes, n in patterns:
            odds = math.log(prior / (1 - prior))
            odds += sum(math.log(t[True][v] / t[False][v]) for t, v in zip(table, votes))
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for s, v in zip(seen, votes):
                s[True][v] += n * p
                s[False][v] += n * (1 - p)
        prior = (good + 0.8 * pseudo) / (total + pseudo)
        for t, s in zip(table, seen):
            for y in (True, False):
                mass = sum(s[y].values()) + pseudo
                t[y] = {v: (s[y][v] + pseudo * expected[y][v]) / mass for v in values}
    weights = [{v: math.log(t[True][v] / t[False][v]) for v in values} for t in table]
    return VoteModel(prior, weights)


def _base_failed(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def judge(counted: DataFrame, model: VoteModel) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` to rows that carry ``_counts``."""
    counts = F.col("_counts")
    return (counted.withColumn("base_failed", _base_failed(counts))
            .withColumn("quality_probability", model.probability(rule_votes(counts)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= KEEP_AT)))


def assess_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, counts, base verdict, quality probability and whether it stays.

    Counts cover the whole text.  A null or empty text has no words and fails
    the base rule, as does a text of fewer than 50 words or one with over half
    of its words in repeated 3-word windows.  Rows are judged one by one:
    repeated rows and null keys stay as they are, an empty table gives an empty
    result, and other columns of ``docs`` are ignored.
    """
    counted = materialize(text_counts(docs.select(key, text), text).select(key, "_counts"))
    model = fit_votes(counted.select(rule_votes(F.col("_counts")).alias("_votes")))
    judged = judge(counted, model)
    return judged.select(key, "_counts.*", "base_failed", "quality_probability", "kept")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged, whatever these are called."""
    others = [c for c in docs.columns if c != text]
    # apart from the text, a row travels in one struct, so that no name can clash with those used here
    row = F.struct(F.lit(None).cast("int").alias("none"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)])
    counted = written(text_counts(docs.select(row.alias("row"), F.col(text).alias("text")), "text"))
    model = fit_votes(counted.select(rule_votes(F.col("_counts")).alias("_votes")))
    back = {c: F.col("row")[f"c{k}"] for k, c in enumerate(others)} | {text: F.col("text")}
    return judge(counted, model).where("kept").select(*[back[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document, with the counts behind it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return assess_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_probability")
