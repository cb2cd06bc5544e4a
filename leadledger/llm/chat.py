r"""Format conversations as training transcripts with a loss mask, using only Spark expressions.

    <|im_start|>user\nHello<|im_sep|>Anyone there?<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n

Consecutive turns with the same role are merged into one message, with a separator between their
texts. To prevent special token injection, a backslash is inserted after each ``<`` that precedes
``|`` or a backslash. Both steps are reversible, so turns round-trip exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from leadledger.llm.expressions import let, valid_utf8_or_empty
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import running_sum, apply_window_scans
from leadledger.operators.skew import split_stored_hot_keys

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_ESCAPE = "<\\"
# A newline would terminate the role header, so newlines within a role are escaped.
_ESCAPED_LINE_BREAK = _ESCAPE + "n"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1_024
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into transcripts.

    Returns ``conv_id``, ``part``, ``transcript`` and ``loss_spans``: the zero-based ``start`` and
    ``length``, in code points, of each ``trained_role`` text. Parts are numbered from 0.
    Conversations longer than ``turns_per_part`` are split into parts that concatenate to the full
    transcript, so no row or task has to hold a conversation of unbounded length.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), role and
    text. Duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    df = turns.select(
        "conv_id", "turn", *(valid_utf8_or_empty(c).alias(c) for c in ("role", "text"))
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    part = expr(f"(number - 1) DIV {turns_per_part:d}").alias("part")
    sorted_turns = sort_array(collect_list(struct("number", "role", "text")))
    row_number_scan = {"number": running_sum(lit(1))}
    parts = union_all(
        numbered.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))
        for numbered in apply_window_scans(
            split_stored_hot_keys(df, ["conv_id"]),
            ["conv_id"],
            order_by,
            row_number_scan,
        )
    )
    return parts.withColumn(
        "rendered", _render_transcript(_merge_consecutive_turns("turns"), trained_role)
    ).select("conv_id", "part", "rendered.transcript", "rendered.loss_spans")


def parse_turns(transcript: Column | str) -> Column:
    """Parse a transcript back into its original turns, as structs of ``role`` and ``text``."""

    def parse_message(lines: Column) -> Column:
        header = substr(lines[0], lit(len(START) + 1))
        role = unescape(replace(header, lit(_ESCAPED_LINE_BREAK), lit("\n")))
        return transform(
            split(lines[1], re.escape(SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = array_remove(split(transcript, re.escape(END)), "")
    return flatten(
        transform(messages, lambda message: let(split(message, "\n", 2), parse_message))
    )


def extract_loss_texts(transcript: Column | str, loss_spans: Column | str) -> Column:
    """Return the texts selected by the loss mask, unescaped and in order."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(transcript, span.start + 1, span.length)),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit(_ESCAPE), lit("<"))


def _merge_consecutive_turns(turns: Column | str) -> Column:
    """Merge same-role runs of sorted turns into structs of ``role`` and escaped ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return array(struct(turn.role.alias("role"), texts.alias("texts")))

        last = try_element_at(messages, lit(-1))
        new_texts = array(escape(turn.text))
        preceding = F.slice(messages, 1, size(messages) - 1)
        merged = concat(preceding, make_message(concat(last.texts, new_texts)))
        return when(last.role == turn.role, merged).otherwise(
            concat(messages, make_message(new_texts))
        )

    return aggregate(
        turns, array().cast("array<struct<role:string,texts:array<string>>>"), add_turn
    )


def _render_transcript(messages: Column, trained_role: str) -> Column:
    """Concatenate message fragments and derive the loss spans from their cumulative lengths."""

    def make_fragment(text: Column | str, is_trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(is_trained).alias("trained"))

    def render_message(message: Column) -> Column:
        role = replace(escape(message.role), lit("\n"), lit(_ESCAPED_LINE_BREAK))
        header = concat(lit(START), role, lit("\n"))
        fragment_pairs = transform(
            message.texts,
            lambda text, index: array(
                make_fragment(when(index == 0, header).otherwise(SEPARATOR)),
                make_fragment(text, message.role == trained_role),
            ),
        )
        return array_append(flatten(fragment_pairs), make_fragment(END))

    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment.text)
        span = struct(acc.reached.alias("start"), length.alias("length"))
        spans = when(fragment.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((acc.reached + length).alias("reached"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial_state = struct(lit(0).alias("reached"), empty_spans.alias("spans"))
    return let(
        flatten(transform(messages, render_message)),
        lambda fragments: struct(
            array_join(fragments.text, "").alias("transcript"),
            aggregate(fragments, initial_state, accumulate_spans).spans.alias(
                "loss_spans"
            ),
        ),
    )
