"""Format chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, with a loss mask covering the assistant's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")
PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening + role + after_role + text + closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Build preference pairs from two ``conv_id, turn, role, text`` tables, matched on ``conv_id``.

    ``prompt, prompt_turns``        the longest common prefix by turn number, role and text
    ``chosen, rejected``            the remaining turns of each side, following the prompt
    ``chosen_mask, rejected_mask``  the ``(start, end)`` spans to train on, as code point offsets in
                                    the completion: each assistant text and its closing marker
    ``trainable``                   whether both masks are non-empty

    Each row covers ``part_turns`` turn numbers starting at ``part * part_turns``, so only very long
    conversations span multiple rows. Concatenate their parts in order to reconstruct them.
    Identical sides have empty completions, and if a side is missing the prompt is empty.

    Null text is treated as empty and a null role defaults to ``missing_role``. Null turn numbers
    sort first, and ties are broken by role and text. Identical rows are deduplicated. Extra columns
    and rows with a null ``conv_id`` are ignored. Empty inputs produce no rows.
    """
    turns = _prepare_turns(chosen, SIDES[0], template, part_turns).union(
        _prepare_turns(rejected, SIDES[1], template, part_turns)
    )
    parts = turns.groupBy(*PART_KEYS).agg(
        *(
            sort_array(collect_set(when(col("side") == side, col("message")))).alias(
                side
            )
            for side in SIDES
        )
    )
    turns_equal = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = array_position(array_append(turns_equal, False), False) - 1
    prompt_turns = when(col("after_fork"), 0).otherwise(prefix_length).cast("int")

    def get_completion(side: str) -> Column:
        return F.slice(side, col("prompt_turns") + 1, size(side))

    return (
        parts.join(_find_parts_after_divergence(turns), PART_KEYS, "left")
        .withColumn("prompt_turns", prompt_turns)
        .select(
            *PART_KEYS,
            "prompt_turns",
            _render_messages(F.slice(SIDES[0], 1, col("prompt_turns")), template).alias(
                "prompt"
            ),
            *(
                _render_messages(get_completion(side), template).alias(side)
                for side in SIDES
            ),
            *(
                _mask(get_completion(side), template).alias(f"{side}_mask")
                for side in SIDES
            ),
        )
        .withColumn(
            "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
        )
    )


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate, part_turns: int
) -> DataFrame:
    turn = col("turn").cast("long")
    return conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        call_function("div", greatest(turn, lit(0)), lit(part_turns)).alias("part"),
        lit(side).alias("side"),
        struct(
            turn.alias("turn"),
            coalesce("role", lit(template.missing_role)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        ).alias("message"),
    )


def _find_parts_after_divergence(turns: DataFrame) -> DataFrame:
    """Return the parts after the first one in which the two sides differ.

    Message text is hashed so that only its digest is shuffled.
    """
    message = col("message")
    first_divergent_part = F.min(when(col("differs"), col("part"))).over(
        Window.partitionBy("conv_id")
    )
    return (
        turns.groupBy(
            *PART_KEYS, message.turn, message.role, unhex(sha2(message.text, 256))
        )
        .agg(bit_or(when(col("side") == SIDES[0], 1).otherwise(2)).alias("sides"))
        .groupBy(*PART_KEYS)
        .agg((F.min("sides") < 3).alias("differs"))
        .select(*PART_KEYS, (col("part") > first_divergent_part).alias("after_fork"))
        .filter("after_fork")
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), message.role, lit(template.after_role))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        return concat(
            _render_header(message, template), message.text, lit(template.closing)
        )

    return array_join(transform(messages, render), "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    """Return the spans of the rendered messages to train on.

    Offsets are computed from lengths, so template markers inside message text cannot shift them.
    """

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + length(_render_header(message, template))
        end = start + length(message.text) + len(template.closing)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int, end:int>>")
    initial_state = struct(lit(0).alias("position"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans).spans
