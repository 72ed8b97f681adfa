"""Tests for message reconstruction and chat template round trips, using synthetic event logs."""

import random

import pytest
from pyspark.sql.functions import col

from pricetrail.llm import chat
from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from tests.llm.corpus import LONG_TEXT, create_df, with_clashing_columns
from tests.support import row_multiset, session_settings

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 0, 9, "edit", None, "Hello"),
        (1, 1, 2, "message", "assistant", "Go"),
        (1, 1, 3, "delta", None, " away"),
        (1, 1, 10, "regenerate", None, None),
        (1, 1, 11, "delta", None, "Hi"),
        (1, 1, 12, "delta", None, "!"),
        (1, 1, 12, "delta", None, "!"),
        (1, 1, 13, "delta", None, "!"),
        (1, 2, 4, "message", "user", "Oops"),
        (1, 2, 5, "delete", None, None),
        (1, 2, 6, "delta", None, "still gone"),
        (1, 3, 7, "delete", "user", None),
        (1, 3, 8, "edit", None, "Back"),
    ]
    random.Random(1).shuffle(events)
    assert row_multiset(
        chat.reconstruct_messages(
            create_df(spark, events, EVENTS_SCHEMA).repartition(4)
        )
    ) == row_multiset(
        [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi!!"), (1, 3, "user", "Back")]
    )


@pytest.mark.parametrize("rows_per_key", ["3", "1000"], ids=["crowded", "ordinary"])
def test_handles_nulls_ties_and_unknown_events_deterministically(spark, rows_per_key):
    events = [
        (None, None, None, "delta", None, "a"),
        (None, None, 1, "delta", None, None),
        (None, 0, 1, "edit", "user", "b"),
        (None, 0, 1, "edit", "user", "c"),
        (None, 0, 1, "delta", "user", "d"),
        (None, 0, 2, None, "user", "ignored"),
        (2, 0, 1, "typing", "user", "ignored"),
    ]
    with session_settings(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        formatted = chat.format_conversations(
            with_clashing_columns(create_df(spark, events, EVENTS_SCHEMA))
        )
    assert formatted.collect() == [
        (None, 0, "### :\na</turn>\n### user:\ncd</turn>\n", [])
    ]
    assert chat.format_conversations(create_df(spark, [], EVENTS_SCHEMA)).isEmpty()


def test_messages_round_trip_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(2)
    fragments = [
        "#",
        "### ",
        "\\",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        "\r",
        ":",
        "$0",
        "é",
        "\U0001fad6",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(6)
        ]
        for conv_id in range(80)
    }
    conversations[80] = [("assistant", LONG_TEXT), *[("assistant", "ok")] * 5_000]
    events = [
        (conv_id, turn, turn, "message", *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed = chat.format_conversations(
        create_df(spark, events, EVENTS_SCHEMA)
    ).withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "answers": chat.extract_loss_span_texts(formatted, spans),
        }
    )
    results = parsed.collect()
    assert len(results) == len(conversations)
    for row in results:
        messages = conversations[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == messages
        assert row.answers == [text for role, text in messages if role == "assistant"]
        assert (
            row.formatted.count("###")
            == row.formatted.count("</turn>")
            == len(messages)
        )
        encoded = row.formatted.encode()
        for start, length, byte_start, byte_length in row.loss_spans:
            span_bytes = encoded[byte_start : byte_start + byte_length]
            assert row.formatted[start : start + length] == span_bytes.decode()


def test_splits_long_conversation_into_parts_losslessly(spark):
    events = create_df(
        spark,
        [(1, n, n, "message", "assistant", str(n)) for n in range(25)],
        EVENTS_SCHEMA,
    )
    (unsplit,) = chat.format_conversations(events).collect()
    parts = (
        chat.format_conversations(events, turns_per_part=10).orderBy("part").collect()
    )
    assert [len(part.loss_spans) for part in parts] == [10, 10, 5]
    assert "".join(part.formatted for part in parts) == unsplit.formatted


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    chat.format_conversations(
        create_df(spark, [(1, 0, 0, "message", "user", "a")], EVENTS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
