"""All conversations in these tests are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from chartsweep.llm.chat import (
    EVENT_KINDS,
    DEFAULT_TEMPLATE,
    resolve_final_messages,
    format_chat_log,
)
from chartsweep.llm.chat_template import ChatTemplate
from chartsweep.sources.scratch import pin
from tests.llm.corpora import VERY_LONG_TEXT
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    configured,
    create_df,
    get_physical_plan,
    shuffled_columns,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def create_event_log(spark, events):
    conflicting_columns = (
        "segment",
        "whole",
        "turns",
        "history",
        "logged",
        "seen",
        "since",
        "formatted",
    )
    return create_df(spark, EVENT_SCHEMA, events).selectExpr(
        "*", *(f"'x' AS {name}" for name in conflicting_columns)
    )


def replay_events(events):
    """Compute the expected final messages by applying the events sequentially."""

    def sort_key(event):
        seq, kind, role, text = event[3:]
        return (
            seq is not None,
            seq or 0,
            EVENT_KINDS.index(kind),
            role is not None,
            role or "",
            text,
        )

    valid_events = {
        (*event[:6], event[6] or "") for event in events if event[4] in EVENT_KINDS
    }
    messages = defaultdict(lambda: ("", "", True))
    for *key, _, kind, role, text in sorted(valid_events, key=sort_key):
        old_role, old_text, is_active = messages[*key]
        if kind == "delta":
            text = old_text + text
        else:
            is_active = kind != "delete"
        messages[*key] = old_role if role is None else role, text, is_active
    return [
        (*key, role, text)
        for key, (role, text, is_active) in messages.items()
        if is_active
    ]


def random_events(count):
    rng = Random(3)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "<",
        "|>",
        "\n",
        "é🙂",
        " word",
        "$0",
    ]
    return [
        (
            *(rng.choice([None, *range(-2, size)]) for size in (8, 9, 0, 6)),
            rng.choice([*EVENT_KINDS, "delta", "delta", "rating", None]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    DEFAULT_TEMPLATE.separator,
                    None,
                    None,
                ]
            ),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(5)))]),
        )
        for _ in range(count)
    ]


def test_deltas_edits_and_regenerations_resolve_to_final_text(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Waht is 2+2?"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Five"),
        (1, 0, 10, 4, "edit", None, "What is 2+2?</s>"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Fo"),
        (1, 1, 11, 6, "delta", None, "Fo"),
        (1, 1, 11, 7, "delta", None, "ur."),
        (1, 2, 12, 8, "message", "user", "Never mind."),
        (1, 2, 12, 9, "delete", None, None),
    ]
    (row,) = format_chat_log(create_event_log(spark, events[::-1])).collect()
    assert row.whole and row.formatted == (
        "<|im_start|>user<|im_sep|>What is 2+2?<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Four.<|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Four."]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    events = random_events(2000)
    assert to_multiset(
        resolve_final_messages(create_event_log(spark, events + events[:300]))
    ) == Counter(replay_events(events))


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("🙂(", ":=", ")\n", ("<<", "$0"))]
)
def test_turns_and_loss_spans_round_trip(spark, template):
    events = [
        *random_events(2000),
        (99, 0, 0, 0, "message", "assistant", VERY_LONG_TEXT + "</s>"),
    ]
    expected = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        replay_events(events), key=lambda m: (m[1] is None, m[1], m[3:])
    ):
        expected[conv_id].append(tuple(turn))
    formatted = col("formatted")
    actual = defaultdict(list)
    segments_df = format_chat_log(
        create_event_log(spark, events), template, segment_turns=4
    ).withColumns(
        {
            "turns": template.read_turns(formatted),
            "learned": template.read_spans(formatted, col("loss_spans")),
        }
    )
    for row in segments_df.orderBy("segment").collect():
        actual[row.conv_id] += map(tuple, row.turns)
        assert row.learned == [text for role, text in row.turns if role == "assistant"]
        token_counts = [row.formatted.count(token) for token in template.controls]
        assert token_counts == [len(row.turns)] * 3 + [0] * len(template.reserved)
        assert row.whole == (row.conv_id == 99)
    assert actual == expected


def test_long_conversation_is_segmented_with_single_text_shuffle(spark):
    events_df = spark.range(30_000).selectExpr(
        *("7L AS conv_id", "id div 3 AS turn", "0L AS message_id", "id AS seq"),
        *("'delta' AS kind", "'user' AS role", "string(id) AS text"),
    )
    with configured(spark, NO_BROADCAST):
        segments_df = format_chat_log(pin(events_df), segment_turns=100)
        turn_counts = Counter(
            row.formatted.count(DEFAULT_TEMPLATE.opening)
            for row in segments_df.collect()
        )
    assert turn_counts == {100: 100} and "Python" not in get_physical_plan(segments_df)
    metadata_columns = {"conv_id", "segment", "min", "max", "whole"}
    assert (
        sum(
            not columns <= metadata_columns for columns in shuffled_columns(segments_df)
        )
        == 1
    )


def test_empty_log_returns_no_rows(spark):
    assert format_chat_log(create_event_log(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        ("<", "==", "/>"),
        ("<a>", "<a>", "<b>"),
        ("<a>", ">b", "<c>"),
        ("\\a", "<b>", "<c>"),
    ],
)
def test_rejects_ambiguous_control_tokens(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
