"""Format conversations for training and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortlens.llm.columns import sanitize_text
from cohortlens.operators.ordering import with_cumulative_sums
from cohortlens.operators.skew import find_hot_keys, has_null_key

_BLOCK_KEY = ["conv_id", "block"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""The control tokens of a chat format, plus ``reserved`` tokens a tokenizer may recognize.

    A conversation is ``begin``, its messages, then ``end``. A message is ``open``, the role,
    ``body``, the texts of its turns separated by ``join``, then ``close``.

    A control token inside a text is escaped by inserting a backslash after its first character, so
    ``</s>`` becomes ``<\/s>``. An already escaped token gets one more backslash, which makes
    escaping reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    end: str = "</s>"
    open: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    join: str = "<|im_next|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls()
        first_chars = {control[:1] for control in controls}
        for control in controls:
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or sum(other.startswith(control) for other in controls) > 1
            ):
                raise ValueError(
                    f"the control string {control!r} could be mistaken for another"
                )

    def controls(self) -> tuple[str, ...]:
        """Return all control tokens that must be escaped in message content."""
        return (
            self.begin,
            self.end,
            self.open,
            self.body,
            self.join,
            self.close,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape every control token in ``text``."""
        return regexp_replace(text, f"({self._first_characters()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls()
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = 1_024,
    keep_together: bool = False,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, merging consecutive same-role turns into messages.

    Returns ``conv_id``, ``segment``, ``n_messages``, ``formatted`` and ``loss_spans``, the code
    point ranges (zero-based, end-exclusive) that cover the texts of ``loss_roles``.

    Turns are numbered from zero. To bound row size, a conversation longer than ``segment_turns`` is
    split into multiple rows, ordered by ``segment`` and built by different tasks. The bound also
    holds when many rows share an id and a turn number. With ``keep_together``, one task builds all
    segments of a conversation, which avoids a second shuffle if the caller groups by conversation.

    A null text or role is treated as empty, a null turn sorts first, and rows with a null
    ``conv_id`` form one conversation. Ties are broken by role and text, and duplicate rows are
    kept. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    turn = struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    block = floor(greatest("turn", lit(0)) / segment_turns)
    blocks_df = turns_df.select("conv_id", block.alias("block"), turn.alias("turn"))
    if keep_together:
        segments_df = _build_segments(blocks_df.repartition("conv_id"), segment_turns)
    elif (is_hot_key := find_hot_keys(blocks_df, _BLOCK_KEY)) is None:
        segments_df = _build_segments(blocks_df, segment_turns)
    else:
        is_skewed = has_null_key(_BLOCK_KEY) | is_hot_key
        segments_df = _build_segments(
            blocks_df.filter(~is_skewed), segment_turns
        ).unionByName(
            _build_skewed_segments(blocks_df.filter(is_skewed), segment_turns)
        )
    return segments_df.withColumn(
        "messages", _merge_adjacent_turns(sort_array("turns"), template)
    ).select(
        "conv_id",
        struct("block", "part").alias("segment"),
        size("messages").alias("n_messages"),
        _render(col("messages"), template).alias("formatted"),
        _compute_loss_spans(col("messages"), template, loss_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def split_on(text: Column, control: str) -> Column:
        return split(text, re.escape(control))

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0]).alias("role")
        texts = split_on(role_and_body[1], template.join)
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    raw_messages = F.filter(split_on(formatted, template.open), lambda _, i: i > 0)
    messages = transform(
        raw_messages,
        lambda raw: split_on(split_on(raw, template.close)[0], template.body),
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss mask spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(spans, extract_span), "")


def _build_segments(blocks_df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each block's ``turns``, split into parts if duplicate turn numbers exceed the limit."""
    row_index = row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("turn")) - 1
    parts_df = blocks_df.withColumn("part", floor(row_index / segment_turns))
    return parts_df.groupBy(*_BLOCK_KEY, "part").agg(
        collect_list("turn").alias("turns")
    )


def _build_skewed_segments(blocks_df: DataFrame, segment_turns: int) -> DataFrame:
    """Build the same segments as :func:`_build_segments` for blocks too large to sort in one task.

    Duplicate rows are pre-aggregated and shuffled as a single row with a count.
    """
    counts_df = blocks_df.groupBy(struct(*_BLOCK_KEY).alias("key"), "turn").count()
    end = col("count_through")
    start, part = end - col("count"), col("part")
    parts = sequence(floor(start / segment_turns), floor((end - 1) / segment_turns))
    copies = least(end, (part + 1) * segment_turns) - greatest(
        start, part * segment_turns
    )
    runs = collect_list(struct("turn", copies.cast("int").alias("copies")))
    expanded_runs = transform(
        runs, lambda run: array_repeat(run["turn"], run["copies"])
    )
    return (
        with_cumulative_sums(counts_df, ["key"], ["turn"], ["count"])
        .select("key.*", "turn", "count", end, explode(parts).alias("part"))
        .groupBy(*_BLOCK_KEY, "part")
        .agg(flatten(expanded_runs).alias("turns"))
    )


def _merge_adjacent_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge sorted turns into messages, each with a role and the escaped texts of its turns."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last_message = try_element_at(messages, lit(-1))
        earlier_messages = F.slice(messages, 1, size(messages) - 1)
        new_texts = array(template.escape(turn["text"]))
        merged = concat(
            earlier_messages, make_message(concat(last_message["texts"], new_texts))
        )
        appended = concat(messages, make_message(new_texts))
        return when(last_message["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_TYPE), add_turn)


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.open), template.escape(message["role"]), lit(template.body)
    )


def _render(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        texts = array_join(message["texts"], template.join)
        return concat(_render_header(message, template), texts, lit(template.close))

    rendered = array_join(transform(messages, render_message), "")
    return concat(lit(template.begin), rendered, lit(template.end))


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, loss_roles: tuple[str, ...]
) -> Column:
    """Compute the spans of ``loss_roles`` texts by tracking the offset in the rendered output."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def scan_message(acc: Column, message: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            end = state["at"] + length(text)
            span = array(struct(state["at"].alias("start"), end.alias("end")))
            spans = when(
                message["role"].isin(*loss_roles), concat(state["spans"], span)
            )
            return make_state(end + len(template.join), spans.otherwise(state["spans"]))

        def finish_message(state: Column) -> Column:
            return make_state(
                state["at"] - len(template.join) + len(template.close), state["spans"]
            )

        body_state = make_state(
            acc["at"] + length(_render_header(message, template)), acc["spans"]
        )
        return aggregate(message["texts"], body_state, scan_text, finish_message)

    initial_state = make_state(lit(len(template.begin)), array().cast(_SPANS_TYPE))
    return aggregate(messages, initial_state, scan_message)["spans"]
