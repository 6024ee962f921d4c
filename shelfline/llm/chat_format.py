"""Chat formatting: a role machine checks the order of turns, a template turns them into training text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles count towards the loss, and which role may follow which.

    ``moves`` maps a state (the last role, ``start`` at first) to the roles
    allowed next.  ``{role}`` in ``opening`` stands for the turn's role.
    """

    opening: str = "### {role}: "
    closing: str = " </turn>\n"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        """``text`` in a form that holds no marker: backslash, ``#``, ``<`` and colons lose their meaning."""
        return re.sub(r"[\\#<:]", lambda m: "\\" + {"\\": "b", "#": "h", "<": "l", ":": "c"}[m[0]], text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([bhlc])", lambda m: {"b": "\\", "h": "#", "l": "<", "c": ":"}[m[1]], text)

    def segments(self, turns: list[tuple[str, str]]) -> Iterator[tuple[str, bool]]:
        """Pieces of formatted text, each with its loss flag; only texts of loss roles carry one."""
        for role, text in turns:
            yield self.opening.format(role=self.escape(role)), False
            yield self.escape(text), role in self.loss_roles
            yield self.closing, False

    def first_fault(self, roles: list[str]) -> int | None:
        """Index of the first turn that its predecessor's state doesn't allow."""
        state = "start"
        for k, role in enumerate(roles):
            if role not in self.moves.get(state, ()):
                return k
            state = role
        return None

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The turns behind a formatted text."""
        before, after = self.opening.split("{role}")
        turns = []
        for piece in formatted.split(self.closing)[:-1]:
            role, _, text = piece[len(before):].partition(after)
            turns.append((self.unescape(role), self.unescape(text)))
        return turns


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: int, stop: int>>, n_turns long, fault int"


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One training text per conversation, with the spans under the loss mask.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are ordered by number, equal numbers by role and
    text, null ones first; repeated rows are turns of their own.  A null role or
    text is empty.  ``fault`` is the index of the first turn out of order, or
    null: such conversations are formatted all the same, so that the caller
    decides.  An empty table gives an empty one.
    """
    template = template or ChatTemplate()
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", blank("role").alias("role"), blank("text").alias("text")))).alias("turns"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                parts, spans, at = [], [], 0
                for text, loss in template.segments(turns):
                    if loss and text:
                        spans.append({"start": at, "stop": at + len(text)})
                    parts.append(text)
                    at += len(text)
                out.append((conv_id, "".join(parts), spans, len(turns), template.first_fault([r for r, _ in turns])))
            frame = pd.DataFrame(out, columns=["conv_id", "formatted", "loss_spans", "n_turns", "fault"])
            yield frame.astype({"conv_id": "Int64", "fault": "Int32"})

    return chats.mapInPandas(write, FORMATTED)


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Turns and text under the loss mask, read back from what ``format_chats`` wrote."""
    template = template or ChatTemplate()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [[{"role": r, "text": t} for r, t in template.read(x)] for x in batch["formatted"]]
            loss = ["".join(template.unescape(x[s["start"]:s["stop"]]) for s in spans)
                    for x, spans in zip(batch["formatted"], batch["loss_spans"])]
            yield pd.DataFrame({"conv_id": batch["conv_id"].astype("Int64"), "turns": turns, "loss_text": loss,
                                "formatted_chars": batch["formatted"].str.len(), "fault": batch["fault"].astype("Int32")})

    return formatted.mapInPandas(read, "conv_id long, turns array<struct<role: string, text: string>>, "
                                       "loss_text string, formatted_chars long, fault int")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest what came back."""
    back = read_chats(format_chats(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars", F.col("fault").isNull().alias("in_order"))
