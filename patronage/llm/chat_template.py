"""Format conversations in the ChatML template with a loss mask, and parse them back.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Within a turn, every ``<`` followed by zero or more backslashes and
``|`` is escaped with an extra backslash. This prevents marker injection, leaves ordinary text unchanged and is reversible.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    pandas_udf,
    regexp_replace,
    row_number,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from patronage.functions.sql import named
from patronage.operators.ordering import ordered_list

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def _escape_role(role: Column) -> Column:
    """Escape a role, percent-encoding its newlines because the first newline terminates the role."""
    return regexp_replace(regexp_replace(_escape(role), "%", "%25"), "\n", "%0A")


def _unescape_role(role: Column) -> Column:
    return _unescape(regexp_replace(regexp_replace(role, "%0A", "\n"), "%25", "%"))


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", learn_to_stop: bool = False
) -> DataFrame:
    """Format the output of :func:`~patronage.llm.reply_trees.select_best_branches` as one row per ``conv_id`` and ``branch``.

    Each row has the ``formatted`` text and its ``loss_spans``: the ``start`` and ``length``, in code points, of
    every ``loss_role`` message, including empty ones. With ``learn_to_stop``, spans include the end marker.

    Null roles and texts are treated as empty strings, and long texts are not truncated. Rows are not deduplicated:
    null ``turn`` values sort last, and ties are broken by content. Extra columns are ignored, and empty input
    produces empty output.
    """
    key_cols = ["conv_id", "branch"]
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(lit(TURN_START), _escape_role(role), lit("\n"))
    body = _escape(text)
    rendered_turns = turns.select(
        *key_cols,
        "turn",
        concat(header, body, lit(f"{TURN_END}\n")).alias("whole"),
        when(role == loss_role, length(header)).alias("skipped"),
    )
    turn_window = Window.partitionBy(*key_cols).orderBy(asc_nulls_last("turn"), "whole")
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    excluded_suffix_length = len("\n" if learn_to_stop else f"{TURN_END}\n")
    span = struct(
        (
            coalesce(F.sum(length("whole")).over(preceding_window), lit(0))
            + col("skipped")
        ).alias("start"),
        (length("whole") - col("skipped") - excluded_suffix_length).alias("length"),
    )
    turns_with_spans = rendered_turns.withColumns(
        {
            "span": when(isnotnull("skipped"), span),
            "nth": row_number().over(turn_window),
        }
    )
    formatted = f"array_join({ordered_list('whole', 'nth')}, '')"
    return turns_with_spans.groupBy(*key_cols).agg(
        *named(formatted=formatted, loss_spans="sort_array(collect_list(span))")
    )


def parse_turns(formatted_col: str) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        return struct(
            _unescape_role(substr(header, lit(len(TURN_START) + 1))).alias("role"),
            _unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(
        array_remove(split(formatted_col, f"\\Q{TURN_END}\\E\n"), ""), parse_turn
    )


def extract_loss_texts(formatted_col: str, loss_spans_col: str) -> Column:
    """Extract the unescaped text of each loss span."""

    # Spark's substring rescans the text from the start for every span; Python slicing does not.
    @pandas_udf("array<string>")
    def slice_spans(texts: pd.Series, span_lists: pd.Series) -> pd.Series:
        return texts.combine(
            span_lists,
            lambda text, spans: [
                text[span["start"] : span["start"] + span["length"]] for span in spans
            ],
        )

    return transform(slice_spans(formatted_col, loss_spans_col), _unescape)


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for validation against the source.

    ``turns_sha256`` covers every role and text, each followed by a line feed. ``loss_sha256`` covers the
    concatenated text of the loss spans.
    """
    turns = parse_turns("formatted")
    loss_text = array_join(extract_loss_texts("formatted", "loss_spans"), "")
    return conversations.select(
        "conv_id", "formatted", turns.alias("turns"), loss_text.alias("learned")
    ).select(
        "conv_id",
        *named(
            n_turns="bigint(size(turns))",
            turns_sha256="sha2(array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), ''), 256)",
            loss_chars="bigint(length(learned))",
            loss_sha256="sha2(learned, 256)",
            formatted_chars="bigint(length(formatted))",
        ),
    )
