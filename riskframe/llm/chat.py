"""Chat formatting through a black-box template, with the span of every turn found by comparing outputs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict[str, str]]], str]
START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = (
    "conv_id bigint, formatted string, rewritten_at int,"
    " turns array<struct<role_start: int, role_end: int, text_start: int, text_end: int, loss: boolean>>"
)


def marked_turns(messages: list[dict[str, str]]) -> str:
    """A template that marks each turn's start, role and end."""
    return "".join(f"{START}{m['role']}\n{m['text']}{END}\n" for m in messages)


def escape(text: str) -> str:
    r"""Text without control strings: a backslash between ``<`` and ``|``, one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    r"""The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def unescaped(text: Column) -> Column:
    """``unescape`` for a column."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _probe(messages: list[dict[str, str]]) -> str:
    """A private-use character that no message holds."""
    used = {c for m in messages for s in m.values() for c in s if "\ue000" <= c <= "\uf8ff"}
    return next(c for c in map(chr, range(0xE000, 0xF900)) if c not in used)


def format_turns(messages: list[dict[str, str]], template: Template) -> tuple[str, int | None, list[tuple[int, int, int, int]]]:
    """Formatted text, the first turn (from 0) that changed earlier output, and each turn's role and text span.

    The template sees the first turn, the first two, and so on.  Each output
    must begin with the one before; what it adds is the new turn.  Rendering
    the turn again with a probe character for its text, then for its role, shows
    where these lie.  A template that rewrites what it wrote, such as one that
    drops earlier turns, has no stable spans, so none are returned.
    """
    probe = _probe(messages)
    spans, before = [], ""
    for i, message in enumerate(messages):
        now = template(messages[: i + 1])
        if not now.startswith(before):
            return template(messages), i, []
        found = []
        for part in ("role", "text"):
            marked = template([*messages[:i], message | {part: probe}])
            start = marked.find(probe, len(before))
            end = len(now) - (len(marked) - start - 1)
            # A template may leave a part out; its span is then empty, at the turn's start.
            found += [start, end] if start >= 0 and end >= start else [len(before)] * 2
        spans.append(tuple(found))
        before = now
    return before, None, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans of its turns.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    by ``turn``, ties by role and text; repeated rows are turns of their own; a
    null role or text is empty.  Control strings inside either are escaped.

    Returns ``conv_id``, ``formatted``, ``rewritten_at`` (the first turn that
    made the template change earlier output, else null) and ``turns``: spans of
    role and text in ``formatted``, and ``loss``, true where the role is
    ``learn_from``.  A conversation is formatted in one task, as its text is one
    value, and rendering every prefix takes time with the square of its turns.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch["conv_id"].array, batch["turns"]):
                messages = [{"role": escape(t["role"]), "text": escape(t["text"])} for t in turns]
                formatted, rewritten, spans = format_turns(messages, template)
                out.append((conv_id, formatted, rewritten, [(*span, m["role"] == learn_from) for span, m in zip(spans, messages)]))
            frame = pd.DataFrame(out, columns=["conv_id", "formatted", "rewritten_at", "turns"])
            yield frame.astype({"conv_id": "Int64", "rewritten_at": "Int64"})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInPandas(render, FORMATTED)


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when read back by their spans, as lengths and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` and ``loss_chars`` all text to learn from; both unescaped.
    """
    cut = lambda start, end: unescaped(F.substring("formatted", start + 1, end - start))
    said = F.transform("turns", lambda t: F.concat(cut(t.role_start, t.role_end), F.lit("\n"), cut(t.text_start, t.text_end), F.lit("\n")))
    learnt = F.transform(F.filter("turns", lambda t: t.loss), lambda t: cut(t.text_start, t.text_end))
    read = formatted.select("conv_id", "formatted", F.size("turns").cast("bigint").alias("n_turns"), F.array_join(said, "").alias("said"), F.array_join(learnt, "").alias("learnt"))
    return read.select(
        "conv_id", "n_turns", F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
