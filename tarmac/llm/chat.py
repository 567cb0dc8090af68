r"""Conversations as training text, with a grammar that can be read back.

A turn is written ``### role: text</turn>`` and a line feed.  Both ``### `` and
``</turn>`` are control strings.  A formatted conversation is parsed again at
once; a turn that does not come back as it went in has its conflicting content
escaped, and the result is parsed once more.

Escapes follow one rule.  Backslashes in front of a control string come in
pairs, each pair standing for one; an odd one more makes the control string
ordinary content.  Backslashes elsewhere stand for themselves.  In a role,
colons, line feeds and backslashes are escaped with a backslash.

The loss mask marks the assistant's texts, as spans of the formatted text.

Turns are ordered by turn number, repeated numbers by role and text.  NULL roles
and texts are empty ones, and a NULL turn number comes first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
CONTROL = re.compile(r"(?<!\\)(\\*+)(### |</turn>)")
ROLE = re.compile(r"### ((?:[^\\:\n]|\\[\\:n])*): ")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """The text with its control strings, and backslashes that would meet one, made ordinary."""
    text = CONTROL.sub(lambda m: 2 * m[1] + "\\" + m[2], text)
    end = len(text) - len(text.rstrip("\\"))
    return text + "\\" * end


def unescape(text: str) -> str:
    """The content that stands between two controls of a formatted text."""
    return CONTROL.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text + CLOSE)[:-len(CLOSE)]


def write(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns, and where each text lies in them."""
    out, places, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head = OPEN + re.sub(r"[\\:\n]", lambda m: "\\" + m[0].replace("\n", "n"), role) + ": "
        body = escape(text) if i in escaped else text
        places.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, CLOSE, "\n"]
        at = places[-1][1] + len(CLOSE) + 1
    return "".join(out), places


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        head = ROLE.match(formatted, at)
        if not head:
            return None
        end = next((m for m in CONTROL.finditer(formatted, head.end()) if len(m[1]) % 2 == 0), None)
        if end is None or end[2] != CLOSE or formatted[end.end():end.end() + 1] != "\n":
            return None
        role = re.sub(r"\\(.)", lambda m: m[1].replace("n", "\n"), head[1])
        turns.append((role, unescape(formatted[head.end():end.start(2)])))
        at = end.end() + 1
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Format turns so that ``parse`` gives them back exactly."""
    conflicting = {i for i, turn in enumerate(turns) if parse(write([turn], set())[0]) != [turn]}
    formatted, places = write(turns, conflicting)
    if parse(formatted) != turns:
        raise ValueError("a formatted conversation does not read back as it was")
    return formatted, places


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """(id, formatted, loss): one row per conversation; ``loss`` holds the spans to learn from."""
    turns = (rows.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).alias("row"))
        .groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts")))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for roles, texts in zip(batch["roles"], batch["texts"], strict=True):
                formatted, places = format_turns(list(zip(roles, texts, strict=True)))
                out.append((formatted, [{"start": a, "end": b} for (a, b), r in zip(places, roles, strict=True) if r == learn_role]))
            yield pd.DataFrame({"id": batch["id"], "formatted": [x for x, _ in out], "loss": [x for _, x in out]})

    return turns.mapInPandas(render, f"id {dict(turns.dtypes)['id']}, formatted string, loss array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations recovers: turns, and text under the loss mask, as digests."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [parse(t) for t in batch["formatted"]]
            learnt = ["".join(unescape(t[s["start"]:s["end"]]) for s in spans)
                      for t, spans in zip(batch["formatted"], batch["loss"], strict=True)]
            yield pd.DataFrame({
                "conv_id": batch["id"], "n_turns": [len(t) for t in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(t) for t in learnt], "loss_sha256": [digest(t) for t in learnt],
                "formatted_chars": [len(t) for t in batch["formatted"]]})

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
