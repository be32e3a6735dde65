"""From the event log of a chat service to training texts, in built-in functions only.

A log has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first
three name a message, and its events take effect in the order of ``seq``:

* ``message`` starts it, with its role and any text it has already;
* ``delta`` appends streamed text;
* ``edit`` replaces the text;
* ``regenerate`` discards the text for a new attempt, which deltas then build;
* ``delete`` withdraws it, until a later event other than a delta brings it back.

The log is shuffled once, by conversation and *segment* of ``segment_turns`` turn numbers. Most
conversations are one segment; one with a third of all rows is spread over many tasks. All events
of one turn number meet in one task.

An event that is delivered again takes effect once, and one of another kind, or of none, is ignored.
Events that tie in ``seq`` go in the order above, then by role and text; a null ``seq`` comes first.
A message without a start is built from the events it has. Null texts and roles are empty. A null id
is an id like any other. Messages that tie in ``turn`` go by role and text, and a null turn comes
last. Texts of any length are kept whole, other columns are ignored, and an empty log gives no rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from chartsweep.llm.chat_template import ChatTemplate
from chartsweep.llm.documents import text_or_empty

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS

TURNS_PER_SEGMENT = 256
DEFAULT_TEMPLATE = ChatTemplate()
LOSS_ROLES = ("assistant",)

_SEGMENT_KEY = ["conv_id", "segment"]


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """The messages that the log leaves standing: their three ids, ``role`` and ``text``."""
    return _replay_events(events, "conv_id")


def format_chat_log(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    learned_roles: Collection[str] = LOSS_ROLES,
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Per ``conv_id`` and ``segment``, its final messages ``formatted``, and their ``loss_spans``.

    The spans cover the texts of ``learned_roles``, without any mark, from ``start`` to an exclusive
    ``end`` in code points. A conversation's segments in ascending order join up to its text.
    ``whole`` promises that there is no other; it is false for a null id.
    """
    if segment_turns < 1:
        raise ValueError(f"A segment needs at least one turn, not {segment_turns}")
    segment = expr(f"coalesce(turn div {segment_turns}, {2**63 - 1})")
    log = events.select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
    log = log.withColumn("segment", segment)
    turn = struct(isnull("turn"), "turn", "role", "text")
    segments = (
        _replay_events(log.repartition(*_SEGMENT_KEY), *_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    firsts = log.groupBy("conv_id").agg(
        F.min("segment").alias("segment"),
        (F.min("segment") == F.max("segment")).alias("whole"),
    )
    flagged = segments.join(firsts, _SEGMENT_KEY, "left").fillna(False, ["whole"])
    return _render_segments(flagged, template, learned_roles)


def _replay_events(events: DataFrame, *conversation: str) -> DataFrame:
    """Fold each message's events.

    The fold only notes where the surviving text begins, so a long stream is joined just once.
    """
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    event = struct("seq", precedence, "kind", "role", text_or_empty().alias("text"))
    message = [*conversation, "turn", "message_id"]
    logged = col("logged")
    once = F.filter(
        logged, lambda each, place: ~each.eqNullSafe(get(logged, place - 1))
    )
    unstarted = expr(
        "named_struct('seen', 0, 'since', 1, 'role', '', 'standing', true)"
    )
    return (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .groupBy(*message)
        .agg(sort_array(collect_list(event)).alias("logged"))
        .select(*message, once.alias("history"))
        .select("*", inline(array(aggregate("history", unstarted, _apply_event))))
        .filter("standing")
        .selectExpr(
            *message, "role", "array_join(slice(history.text, since, seen), '') AS text"
        )
    )


def _apply_event(state: Column, event: Column) -> Column:
    seen = state["seen"] + 1
    appends = event["kind"] == DELTA
    return struct(
        seen.alias("seen"),
        when(appends, state["since"]).otherwise(seen).alias("since"),
        coalesce(event["role"], state["role"]).alias("role"),
        when(appends, state["standing"])
        .otherwise(event["kind"] != DELETE)
        .alias("standing"),
    )


def _render_segments(
    segments: DataFrame, template: ChatTemplate, learned_roles: Collection[str]
) -> DataFrame:
    def written(turn: Column) -> Column:
        return struct(
            template.head(turn["role"]).alias("head"),
            template.escape(turn["text"]).alias("body"),
            turn["role"].isin(*learned_roles).alias("learned"),
        )

    def measure(state: Column, turn: Column) -> Column:
        start = state["length"] + length(turn["head"])
        end = start + length(turn["body"])
        more = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["learned"], more).otherwise(state["spans"])
        return struct(
            (end + len(template.closing)).alias("length"), spans.alias("spans")
        )

    closing = lit(template.closing)
    no_spans = array().cast("array<struct<start:int,end:int>>")
    nothing = struct(lit(0).alias("length"), no_spans.alias("spans"))
    closed = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], closing)
    )
    return segments.withColumn("turns", transform("turns", written)).select(
        *_SEGMENT_KEY,
        "whole",
        array_join(closed, "").alias("formatted"),
        aggregate("turns", nothing, measure)["spans"].alias("loss_spans"),
    )
