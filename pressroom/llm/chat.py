"""Format conversations with a chat template that is treated as a black box.

A template is any function from a list of turns to a text.  To learn which part of
the text belongs to which turn, the turns are rendered one more at a time, and each
output is compared with the one before.  A template that changes what it wrote
earlier (for instance one that drops old turns) is detected, since then the earlier
output is no longer the beginning of the next.  Inside a turn's part, a second
rendering with a marker character in place of the text shows where the text starts
and what follows it.

A conversation is one text, so it is formatted by one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
MARKER = "\ue000"
NEWLINE, ESCAPED_NEWLINE = "\n", "\\\n"
_ROLE = re.compile(r"### ((?:[^\\\n]|\\.)*):\n", re.S)


class Span(NamedTuple):
    """Where a turn and its text lie in the formatted conversation (code points)."""

    start: int
    text_start: int
    text_end: int
    end: int


class RewritesHistory(ValueError):
    """The template changes what it wrote for earlier turns."""


def escape(text: str) -> str:
    """Break up all control strings: no ``</`` or ``##`` remains.  :func:`unescape` undoes it."""
    return re.sub(r"(?<=<)/|(?<=#)#", r"\\\g<0>", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turn_template(turns: list[Turn]) -> str:
    """The default template: a line with the role, the text, and a line that ends the turn."""
    return "".join([_written(role, text) for role, text in turns])


@lru_cache(maxsize=256)
def _written(role: str, text: str) -> str:
    """One turn; remembered, since all longer conversations repeat it."""
    return f"### {escape(role).replace(NEWLINE, ESCAPED_NEWLINE)}:\n{escape(text)}</turn>\n"


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`turn_template` has written."""
    turns, at = [], 0
    while at < len(formatted):
        head = _ROLE.match(formatted, at)
        end = formatted.index("</turn>\n", head.end())
        turns.append((unescape(head[1]), unescape(formatted[head.end() : end])))
        at = end + len("</turn>\n")
    return turns


def locate_turns(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[Span]]:
    """Render a conversation and find each turn in it.

    Each turn is rendered after all turns before it.  Raises :class:`RewritesHistory` if a
    longer conversation doesn't start with the output of a shorter one.  A text that the
    template leaves out has an empty span.
    """
    before, spans = template([]), []
    for n, (role, _) in enumerate(turns, 1):
        now, marked = template(turns[:n]), template([*turns[: n - 1], (role, MARKER)])
        if not now.startswith(before) or not marked.startswith(before):
            raise RewritesHistory(f"turn {n} changes the turns before it")
        at = marked.rfind(MARKER, len(before))
        start, end = (at, len(now) - (len(marked) - at - 1)) if at >= 0 else (len(now), len(now))
        spans.append(Span(len(before), start, end, len(now)))
        before = now
    return before, spans


_SPANS = "array<struct<role: string, start: int, text_start: int, text_end: int, end: int>>"


def format_conversations(conversations: DataFrame, template: Callable[[list[Turn]], str] = turn_template, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted``, ``spans`` and ``rewrites_history``.

    ``conversations`` has a row for each turn, with ``turn``, ``role`` and ``text``.  Turns
    go by number, those without one last, equal ones by role and text; repeated rows are
    turns of their own.  A null role or text counts as empty.  If the template rewrites
    history for a conversation, ``spans`` is null.
    """
    turn = F.struct(F.col("turn").isNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conversation, all_turns in zip(batch[id_col], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in all_turns]
                try:
                    text, found = locate_turns(turns, template)
                    spans = [{"role": role, **span._asdict()} for (role, _), span in zip(turns, found)]
                except RewritesHistory:
                    text, spans = template(turns), None
                rows.append((conversation, text, spans, spans is None))
            yield pd.DataFrame(rows, columns=[id_col, "formatted", "spans", "rewrites_history"])

    id_type = conversations.schema[id_col].dataType.simpleString()
    return grouped.select(id_col, F.col("turns").cast("array<struct<n: boolean, turn: long, role: string, text: string>>").alias("turns")).mapInPandas(
        render, f"`{id_col}` {id_type}, formatted string, spans {_SPANS}, rewrites_history boolean"
    )


def conversation_digests(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format conversations with the default template and read the result back.

    Returns digests of all turns and of what a model learns from: the texts of
    ``learned_role``, cut out of the formatted conversation by their spans.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                turns = read_turns(row.formatted)
                learned = "".join(unescape(row.formatted[s["text_start"] : s["text_end"]]) for s in row.spans if s["role"] == learned_role)
                told = sha("".join(f"{role}\n{text}\n" for role, text in turns))
                rows.append((row.conv_id, len(turns), told, len(learned), sha(learned), len(row.formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(conversations).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
