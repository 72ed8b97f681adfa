"""Reconstruct conversations from event logs and render them using only Spark expressions.

A log has one row per event: `conv_id`, `turn` (the message it applies to), `seq`, `kind`, `role`
and `text`.

    message, edit   replace the full message text with `text`
    regenerate      restart the response with `text`, which is usually empty
    delta           append `text`, as in a streamed response
    delete          remove the message until a later event sets its full text again

The log is partitioned by conversation once, for both reconstruction and rendering. To handle skew,
hot conversations are pre-aggregated by message across all tasks, so only their final messages are
shuffled to a single partition.

Edge cases: a null text or role is treated as empty. A null `conv_id` or `turn` is a regular key;
null turns and sequence numbers sort first. Duplicate events are applied once. For equal `seq`,
full-text events precede deltas, and remaining ties are broken by kind and text. Events with a null
or unknown kind are ignored. An empty log returns an empty result. Extra columns are ignored,
regardless of their names.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from pricetrail.llm.text import let, null_to_empty
from pricetrail.operators.partitioning import crowded_keys

MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELTA = "delta"
DELETE = "delete"

# Each turn is rendered as "### role:\ntext</turn>\n".
TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"

# Characters to escape with a backslash so that content never contains "###" or "</turn>".
_NEEDS_ESCAPE = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def format_conversations(
    events_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Reconstruct and render a log's conversations; see `reconstruct_messages` and `render`."""
    projected_df = events_df.select("conv_id", "turn", "seq", "kind", "role", "text")
    partitioned_df = (
        projected_df if turns_per_part else _repartition_by_conversation(projected_df)
    )
    return render(reconstruct_messages(partitioned_df), trained_role, turns_per_part)


def reconstruct_messages(events_df: DataFrame) -> DataFrame:
    """Return each message's final state: `conv_id`, `turn`, latest non-null `role`, and `text`."""
    kind = col("kind")
    text = null_to_empty("text").alias("text")
    aggregated_df = (
        events_df.filter(kind.isin(MESSAGE, EDIT, REGENERATE, DELTA, DELETE))
        .groupBy("conv_id", "turn")
        .agg(
            F.max(when(isnotnull("role"), struct("seq", "role"))).alias("speaker"),
            F.max(when(kind != DELTA, struct("seq", "kind", text))).alias("base"),
            collect_set(when(kind == DELTA, struct("seq", text))).alias("deltas"),
        )
    )
    base_seq = col("base.seq")
    active_deltas = F.filter(
        sort_array("deltas"), lambda delta: base_seq.isNull() | (delta.seq >= base_seq)
    )
    return aggregated_df.filter(~col("base.kind").eqNullSafe(DELETE)).select(
        "conv_id",
        "turn",
        null_to_empty("speaker.role").alias("role"),
        concat_ws("", "base.text", active_deltas["text"]).alias("text"),
    )


def render(
    messages_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return the `formatted` text and its `loss_spans` for each `conv_id` and `part`.

    The spans cover exactly the escaped texts of `trained_role`. Each has a zero-based `start` and a
    `length` in code points, plus `byte_start` and `byte_length` in UTF-8. A conversation is one row
    (part 0) unless `turns_per_part` splits it by turn number into rows rendered in parallel.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    escaped_role = replace(escape(col("role")), lit("\n"), lit("\\\n"))
    turns_df = messages_df.select(
        "conv_id",
        part.alias("part"),
        "turn",
        (col("role") == trained_role).alias("trained"),
        concat(lit(TURN_START), escaped_role, lit(ROLE_END)).alias("opening"),
        escape(col("text")).alias("body"),
    )
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        turn_offset = F.sum(
            length_fn("opening") + length_fn("body") + len(TURN_END)
        ).over(preceding_window)
        span_fields.append(
            (coalesce(turn_offset, lit(0)) + length_fn("opening")).alias(
                f"{prefix}start"
            )
        )
        span_fields.append(length_fn("body").cast("long").alias(f"{prefix}length"))

    rendered_turn = concat("opening", "body", lit(TURN_END)).alias("rendered")
    sorted_turns = sort_array(collect_list(struct("span", "trained", rendered_turn)))
    spans_df = turns_df.withColumn("span", struct(*span_fields))
    conversations_df = spans_df.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns")
    )
    return conversations_df.select(
        "conv_id",
        "part",
        concat_ws("", "turns.rendered").alias("formatted"),
        F.filter("turns", lambda turn: turn.trained)["span"].alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the chat template's delimiters in the text; `unescape` reverses this."""
    return regexp_replace(text, _NEEDS_ESCAPE, r"\\$0")


def unescape(text: Column) -> Column:
    """Remove the backslash escapes added by `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of its original `role` and `text` pairs."""

    def parse_turn(turn_parts: Column) -> Column:
        role = substr(turn_parts[0], lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"), unescape(turn_parts[1]).alias("text")
        )

    turns = array_remove(split(formatted, re.escape(TURN_END)), "")
    return transform(
        transform(turns, lambda turn: split(turn, ROLE_END, 2)), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span. Byte offsets avoid scanning from the start."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substr(text_bytes, span.byte_start + 1, span.byte_length).cast("string")
            ),
        )

    return let(formatted.cast("binary"), extract_spans)


def _repartition_by_conversation(events_df: DataFrame) -> DataFrame:
    if (is_hot_key := crowded_keys(events_df, "conv_id")) is not None:
        messages_df = reconstruct_messages(events_df.filter(is_hot_key)).withColumn(
            "kind", lit(MESSAGE)
        )
        events_df = events_df.filter(~is_hot_key).unionByName(
            messages_df, allowMissingColumns=True
        )
    return events_df.repartition("conv_id")
