"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicksieve.llm import chat
from clicksieve.session import overridden
from tests.builders import create_df, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def replay_events(events: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Apply deduplicated events in order and return the final messages of each conversation."""
    state = defaultdict(dict)
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[:3]
    ):
        old_role, old_text, is_deleted = state[conv_id].get(turn, ("", "", False))
        if kind != "delta":
            old_text, is_deleted = "", kind == "delete"
        state[conv_id][turn] = role or old_role, old_text + (text or ""), is_deleted
    return {
        conv_id: messages
        for conv_id, turns in state.items()
        if (
            messages := [
                turns[turn][:2] for turn in sorted(turns) if not turns[turn][2]
            ]
        )
    }


def test_out_of_order_events_round_trip_to_final_messages(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "<",
        "/turn>",
        "turn>",
        "|",
        "\n",
        "😀",
        "$1",
        "ok",
    ]
    kinds = ["delta"] * 5 + ["message", "edit", "regenerate", "delete"]
    roles = ["user", "assistant", "assistant", "<text>\\", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=4)) for _ in range(1500)),
        "x" * 10**6,
    ]
    events = [
        (max(rng.randrange(-20, 40), 0), rng.randrange(20), seq, *kind_and_role, text)
        for seq, text in enumerate(texts)
        for kind_and_role in [(rng.choice(kinds), rng.choice(roles))]
    ]
    events += events[::7]
    rng.shuffle(events)
    events_df = create_df(spark, events, EVENT_SCHEMA).withColumns(
        {"part": F.lit("mine"), "step": F.lit("mine")}
    )
    parts = chat.format_chats(events_df, turns_per_part=8).withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "loss": chat.extract_loss_text("formatted", "loss_spans"),
        }
    )

    parsed_messages = defaultdict(list)
    for part in parts.orderBy("conv_id", "part").collect():
        parsed_messages[part.conv_id] += map(tuple, part.turns)
        assert part.loss == "".join(
            text for role, text in part.turns if role == "assistant"
        )
        counts = [part.formatted.count(control) for control in chat.CONTROL_STRINGS]
        assert counts == [part.n_turns] * 3 + [0] and part.n_turns <= 8
    assert parsed_messages == replay_events(events)


def test_format_chats_applies_template_with_single_shuffle(spark, capsys):
    events = [
        (1, 0, 0, "message", "user", "Hi </turn>"),
        (1, 1, 1, "delta", "assistant", "Go away"),
        (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "Hel"),
        (1, 1, 4, "delta", None, "lo"),
    ]
    parts = chat.format_chats(create_df(spark, events, EVENT_SCHEMA))
    formatted = (
        "<turn>user<text>Hi <\\/turn></turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert rows_of(parts) == [(1, 0, 2, formatted, [{"start": 56, "end": 61}])]
    chat.format_chats(create_df(spark, events, EVENT_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_input_partitioned_by_conversation_is_not_reshuffled(spark, capsys):
    events_df = create_df(spark, [(1, 0, 7, "message", "user", "Hi")], EVENT_SCHEMA)
    conv_window = Window.partitionBy("conv_id").orderBy("seq")
    chat.format_chats(
        events_df.withColumn("seq", F.row_number().over(conv_window))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_resolve_final_messages_handles_nulls_and_ties(spark):
    events = [
        (None, None, 5, "delta", None, "c"),
        (None, None, 5, "delta", None, "b"),
        (None, None, 5, "edit", None, "a"),
        (None, None, None, "delta", None, "before"),
        (None, None, 6, None, "user", "ignored"),
        (None, None, 7, "reaction", "user", "ignored"),
    ]
    assert rows_of(
        chat.resolve_final_messages(create_df(spark, events, EVENT_SCHEMA))
    ) == [(None,) * 3 + ("", "abc")]


def test_number_turns_assigns_unique_turn_to_each_row(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 7, "b", None),
        (1, 7, "a", "x"),
        (1, 7, "a", "x"),
    ]
    rows += [(None, 3, None, "y"), (2, -4, "a", "z")]
    messages = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert rows_of(chat.number_turns(messages)) == [
        (1, 0, "a", "x"),
        (1, 1, "a", "x"),
        (1, 2, "b", ""),
        (1, 3, "a", "last"),
        (2, 0, "a", "z"),
        (None, 0, "", "y"),
    ]


def test_number_turns_distributes_duplicate_rows_across_tasks(spark):
    exprs = ["1L AS conv_id", "0L AS turn", "'user' AS role", "'again' AS text"]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = chat.number_turns(
            spark.range(4000, numPartitions=16).selectExpr(*exprs)
        )
    assert rows_of(numbered, "turn") == [(turn,) for turn in range(4000)]
    rows_per_task = (
        spark.read.parquet(*numbered.inputFiles()).groupBy(F.input_file_name()).count()
    )
    assert max(rows_of(rows_per_task, "count")) <= (1000,)


def test_empty_input_returns_no_rows(spark):
    assert chat.format_chats(create_df(spark, [], EVENT_SCHEMA)).collect() == []
    assert chat.number_turns(create_df(spark, [], EVENT_SCHEMA)).collect() == []
