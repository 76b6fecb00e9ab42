"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, ``<|`` is
escaped by inserting a backslash between the two characters, in addition to any already there. This
prevents control token injection and leaves the rest unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns
from shelfscout.llm.columns import extract_spans, let, running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Apply :func:`with_canonical_turns`, then add or replace ``formatted`` and ``loss_spans``.

    Spans are zero-based (start, end) code point offsets into ``formatted``, with the end exclusive.
    Each turn with a trained role gets one span covering exactly its text, even if that is empty.
    Both columns are null when ``turns`` is null. Each conversation is a single value, so it must
    fit in memory.
    """

    def encode_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")).alias(
                "head"
            ),
            F.regexp_replace(turn["text"], r"<(\\*+\|)", r"<\\$1").alias("text"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn["text"], F.lit(TURN_END))

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(turn["trained"], span)

    def build_loss_spans(turns: Column) -> Column:
        end_offsets = running_totals(
            F.transform(turns, lambda turn: F.length(render_turn(turn)))
        )
        return F.filter(
            F.zip_with(turns, end_offsets, build_span), lambda span: span.isNotNull()
        )

    turns = F.transform("turns", encode_turn)
    formatted = F.array_join(F.transform(turns, render_turn), "")
    return with_canonical_turns(records, layouts).withColumns(
        {"formatted": formatted, "loss_spans": let(turns, build_loss_spans)}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        header_and_text = F.split(turn, "\n", 2)
        role = F.url_decode(F.substr(header_and_text[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), _unescape(header_and_text[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text covered by each loss span."""
    return F.transform(extract_spans(formatted, loss_spans), _unescape)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")
