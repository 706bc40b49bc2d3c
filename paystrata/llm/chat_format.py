"""Format rows of chat turns as training transcripts, using only Spark expressions.

    <|im_start|>user
    first text<|im_sep|>second text by the same role<|im_end|>
    <|im_start|>assistant
    text under the loss mask<|im_end|>

Every control token starts with ``<|``. Within a text, ``<`` and ``|`` separated by zero or more
backslashes are escaped with one more, which prevents turn injection and leaves other text
unchanged. Roles are percent-encoded. ``parse_turns`` reverses the formatting and escaping.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from paystrata.llm.documents import text_or_empty
from paystrata.llm.staging import store
from paystrata.operators.joins import join_parent
from paystrata.operators.ranking import rank_all

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPAN_ACCUMULATOR_TYPE = (
    "struct<at: long, spans: array<struct<start: long, end: long>>>"
)


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_turns: int = 1024
) -> DataFrame:
    """Build transcripts from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``transcript`` and ``loss_spans``: the code point intervals of
    the texts from ``loss_roles``, excluding control tokens. Conversations with more than
    ``part_turns`` rows are split into consecutive parts; all others have only part 0.

    Null texts and roles are treated as empty, and null turns sort last. Rows with the same turn
    are all kept, ordered by role and text. Null ids form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _assign_parts(normalized, sort_cols, part_turns).groupBy("conv_id", "part")
    sorted_turns = sort_array(collect_list(struct(*sort_cols)))
    segments = parts.agg(
        _build_segments(_merge_consecutive_turns(sorted_turns), loss_roles).alias(
            "segments"
        )
    )
    return segments.select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("transcript"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into the ``role`` and ``text`` of each original turn."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        role = url_decode(substr(header, lit(len(START) + 1))).alias("role")
        texts = split(substr(block, length(header) + 2), re.escape(SEPARATOR))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    blocks = array_remove(split(transcript, re.escape(END)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substr(transcript, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span_text)


def _assign_parts(
    turns: DataFrame, sort_cols: Sequence[str], part_turns: int
) -> DataFrame:
    """Add the ``part`` column, ranking the rows of oversized conversations with a parallel sort."""
    turn_counts = turns.groupBy("conv_id").count()
    oversized = store(
        turn_counts.filter(col("count") > part_turns).select("conv_id"), "oversized"
    )
    if oversized.isEmpty():
        return turns.withColumn("part", lit(0).cast("long"))
    single_part = join_parent(turns, oversized, ["conv_id"], "left_anti").withColumn(
        "part", lit(0)
    )
    ranked = rank_all(
        join_parent(turns, oversized, ["conv_id"], "left_semi"), ["conv_id", *sort_cols]
    )
    first_positions = store(
        ranked.groupBy("conv_id").agg(F.min("position").alias("first")), "first-turns"
    )
    part = floor((col("position") - col("first")) / part_turns).alias("part")
    return single_part.union(
        join_parent(ranked, first_positions, ["conv_id"]).select(*turns.columns, part)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one block."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        text = escape(turn.text)
        extended_block = last_block.withField(
            "texts", array_append(last_block.texts, text)
        )
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        new_block = struct(turn.role.alias("role"), array(text).alias("texts"))
        return when(last_block.role == turn.role, merged).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), append_turn)


def _build_segments(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Render blocks as ``text`` segments, each flagged with whether it counts towards the ``loss``."""

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render_block(block: Column) -> Column:
        header = concat(lit(START), url_encode(block.role), lit("\n"))

        def render_text(text: Column, index: Column) -> Column:
            prefix = when(index == 0, header).otherwise(SEPARATOR)
            return array(
                make_segment(prefix), make_segment(text, block.role.isin(*loss_roles))
            )

        return array_append(
            flatten(transform(block.texts, render_text)), make_segment(lit(END))
        )

    return flatten(transform(blocks, render_block))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.at + length(segment.text)
        span = struct(acc.at.alias("start"), end.alias("end"))
        spans = when(segment.loss, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(end.alias("at"), spans.alias("spans"))

    return aggregate(
        segments, struct(lit(0), array()).cast(_SPAN_ACCUMULATOR_TYPE), add_segment
    ).spans
