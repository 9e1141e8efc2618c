"""Rebuilds conversations from an event log and renders them as training text.

Each event has ``conv_id``, ``turn`` (the message it belongs to), ``seq`` (its position in the log),
``kind``, ``role`` and ``text``. The event kinds are:

* ``message``, ``edit``, ``regenerate``: reset the message to this text;
* ``delta``: append this text, as in a streamed response;
* ``delete``: remove the message, unless a later event resets it.

Conversations are split into *parts* with a bounded number of turns. Nearly all fit in one part,
while very large ones span multiple tasks and rows. Concatenating the parts in order gives the full
text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName
from clicksieve.functions.times import floor_divide
from clicksieve.llm.frames import text_of, with_positions
from clicksieve.operators.skew import lookup_join

#: A turn is rendered as OPEN, role, SEPARATOR, text, CLOSE and a newline.
OPEN = "<turn>"
SEPARATOR = "<text>"
CLOSE = "</turn>"
#: Always escaped in rendered roles and text. The last is the prefix of tokenizer special tokens.
CONTROL_STRINGS = (OPEN, SEPARATOR, CLOSE, "<|")

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


def format_chats(events_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render conversations as training text, with one row per part.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. Each span holds
    the ``start`` and ``end`` offsets, in code points, of an assistant message's text in the part.
    The log is shuffled once, or not at all if it is already partitioned or bucketed by ``conv_id``.
    See :func:`resolve_final_messages` for edge cases.
    """
    messages = resolve_final_messages(events_df, turns_per_part)
    header = F.concat(F.lit(OPEN), escape("role"), F.lit(SEPARATOR))
    body = escape("text")
    rendered = messages.withColumns({"head": header, "body": body}).withColumn(
        "rendered", F.concat("head", "body", F.lit(f"{CLOSE}\n"))
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    start = (
        F.sum(F.length("rendered")).over(part_window)
        - F.length("rendered")
        + F.length("head")
    )
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "rendered")))[
        "rendered"
    ]
    return (
        rendered.withColumn("start", start)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == "assistant", span))
            ).alias("loss_spans"),
        )
    )


def resolve_final_messages(
    events_df: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Reduce the event log to the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``role`` and ``text``. Exact duplicate events are
    treated as redeliveries and deduplicated. Ties on ``seq`` are ordered with resets first, then by
    kind, role and text; a null ``seq`` sorts first. Events with a null or unknown kind are ignored.
    A message takes the last non-null role across all its events, defaulting to an empty string. A
    null ``conv_id`` or ``turn`` is a valid key and sorts first.
    """
    key_cols = ["conv_id", "part", "turn"]
    sort_cols = ["seq", "is_delta", "kind", "role", "text"]
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", *sort_cols)
    deduped = (
        events_df.filter(F.col("kind").isin("delta", *_RESET_EVENT_TYPES))
        .select("conv_id", "turn", "seq", "kind", "role", text_of("text").alias("text"))
        .withColumn("part", floor_divide(F.col("turn").cast("long"), turns_per_part))
        .withColumn("is_delta", F.col("kind") == "delta")
        .withColumn(
            "is_repeat", F.row_number().over(part_window) > F.rank().over(part_window)
        )
        .filter(~F.col("is_repeat"))
    )
    message_window = Window.partitionBy(*key_cols).orderBy(*sort_cols)
    full_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_count = F.count(F.when(~F.col("is_delta"), True))
    is_current = reset_count.over(message_window) == reset_count.over(full_window)
    current_chunks = F.collect_list(
        F.when(F.col("is_current"), F.struct("step", "text"))
    )
    return (
        deduped.withColumns(
            {"step": F.row_number().over(message_window), "is_current": is_current}
        )
        .groupBy(*key_cols)
        .agg(
            text_of(F.max_by("role", F.when(F.isnotnull("role"), F.col("step")))).alias(
                "role"
            ),
            F.array_join(F.sort_array(current_chunks)["text"], "").alias("text"),
            F.bool_or(F.col("is_current") & (F.col("kind") == "delete")).alias(
                "is_deleted"
            ),
        )
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def number_turns(messages_df: DataFrame) -> DataFrame:
    """Renumber turns from 0 within each conversation, assigning one turn per row.

    Takes and returns ``conv_id``, ``turn``, ``role`` and ``text``. Duplicate rows remain separate
    turns. Ties are broken by role and text, and null turns sort last. The source partition id is
    part of the sort key, so duplicates are not all shuffled to one task.
    """
    rows = messages_df.select(
        "conv_id",
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        text_of("role").alias("role"),
        text_of("text").alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    # Wrap conv_id in a struct to make the join key null-safe.
    indexed = with_positions(rows, rows.columns, "place").withColumn(
        "key", F.struct("conv_id")
    )
    conv_offsets = indexed.groupBy("key").agg(F.min("place").alias("first"))
    turn = (F.col("place") - F.col("first")).alias("turn")
    return lookup_join(indexed, conv_offsets, ["key"]).select(
        "conv_id", turn, "role", "text"
    )


def escape(text: ColumnOrName) -> Column:
    """Double each backslash, and insert one after the ``<`` of each control string."""
    suffixes = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), f"<(?={suffixes})", r"<\\"
    )


def unescape(text: ColumnOrName) -> Column:
    """Remove the escaping added by :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted part into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(OPEN) + 1)), re.escape(SEPARATOR))
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, f"{re.escape(CLOSE)}\n"), ""), parse_turn
    )


def extract_loss_text(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the unescaped text covered by the loss spans of a formatted part."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")
