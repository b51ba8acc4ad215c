"""Tests for chat formatting against a pure-Python reference. All turns here are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cohortlens.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from cohortlens.llm.queries import chat_round_trip
from cohortlens.operators import skew
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    physical_plan,
    read_rows,
    random_concatenations,
    sha256,
)
from tests.support import collect_records, values

TEMPLATE = ChatTemplate()
EDGE_CASE_FRAGMENTS = [
    *TEMPLATE.controls(),
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "|im_end|>",
    "$1",
    "\n",
    "😀",
]


def make_turns_df(spark, rows):
    return create_literal_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


def reference_round_trip(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        sorted_turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        yield conv_id, len(sorted_turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def assert_round_trip(spark, rows):
    result = chat_round_trip(make_turns_df(spark, rows)).drop(
        "formatted_chars", "n_messages"
    )
    assert sorted(values(result), key=repr) == sorted(
        reference_round_trip(rows), key=repr
    )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "c"),
        (1, 0, "user", "é</s>"),
        (1, 1, "assistant", "[INST]😀"),
    ]
    (row,) = collect_records(format_conversations(make_turns_df(spark, rows)))
    assert row["formatted"] == (
        r"<s><|im_start|>user<|im_sep|>é<\/s><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>[\INST]😀<|im_next|>c<|im_end|></s>"
    )
    assert row["n_messages"] == 2
    loss_texts = [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ]
    assert loss_texts == [r"[\INST]😀", "c"]


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    df = create_literal_df(
        spark,
        "text string",
        [[t] for t in random_concatenations(1, EDGE_CASE_FRAGMENTS, 3_000, 9)],
    )
    escaped_col = TEMPLATE.escape(col("text"))
    for text, escaped, unescaped in df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in TEMPLATE.controls())


def test_round_trip_with_nulls_ties_duplicates_and_control_tokens(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(3, EDGE_CASE_FRAGMENTS, 200, 9),
        "long </s> " * 100_000,
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -1, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    assert_round_trip(spark, rows + rows[:40])


def test_round_trip_with_sample_and_long_conversations(spark, sample):
    long_conversation = [
        (-1, turn, ["user", "assistant"][turn % 3 > 0], str(turn))
        for turn in range(2_500)
    ]
    assert_round_trip(
        spark,
        [tuple(r.values()) for r in read_rows(sample, "conversations")]
        + long_conversation,
    )


@pytest.mark.parametrize("step", [1, 0], ids=["numbered", "tied"])
def test_segments_respect_turn_limit(spark, step):
    rows = [(1, step * n, "user", f"{n:03}") for n in range(95)]
    segments = format_conversations(
        make_turns_df(spark, rows), segment_turns=10
    ).orderBy("segment")
    texts = [
        row[0]
        for row in segments.select(parse_turns(col("formatted"))["text"]).collect()
    ]
    assert max(map(len, texts)) == 10
    assert list(itertools.chain(*texts)) == [row[3] for row in rows]


def test_skew_handling_produces_identical_segments(spark, monkeypatch):
    rng = random.Random(4)
    roles = ["user", "assistant", None]
    rows = [(conv_id, 1, "user", "again") for conv_id in (None, 1) for _ in range(45)]
    rows += [
        (
            rng.choice([None, 1, n]),
            rng.choice([None, 0, 1, 2, 15]),
            rng.choice(roles),
            str(n % 7),
        )
        for n in range(300)
    ]
    turns = make_turns_df(spark, rows)
    expected = format_conversations(
        turns, segment_turns=10, keep_together=True
    ).collect()
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    segments = format_conversations(turns, segment_turns=10)
    assert "Union" in physical_plan(segments)
    assert not re.search("Python|Arrow", physical_plan(segments))
    assert sorted(segments.collect(), key=repr) == sorted(expected, key=repr)


def test_custom_template_and_loss_roles(spark):
    template = ChatTemplate("{bos}", "{eos}", "{who}", "{says}", "{and}", "{done}", ())
    rows = [(1, 0, "tool", "{eos}"), (1, 1, "assistant", "no"), (1, 2, "tool", "{and")]
    formatted = format_conversations(
        make_turns_df(spark, rows), template, loss_roles=("tool",)
    )
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"), template)
    assert formatted.select(loss_text).first()[0] == "{eos}{and"


@pytest.mark.parametrize("end", ["<s>", "<s>!", "x<", "<", "<\\s>"])
def test_rejects_ambiguous_template(end):
    with pytest.raises(ValueError, match="mistaken"):
        ChatTemplate(end=end)


def test_uses_one_shuffle_without_udfs_and_handles_column_collisions_and_empty_input(
    spark,
):
    colliding_columns = dict.fromkeys(
        ["block", "part", "messages", "formatted"], lit("x")
    )
    result = chat_round_trip(
        make_turns_df(spark, [(1, 0, "user", "hi")]).withColumns(colliding_columns)
    )
    assert re.findall("Exchange|Python|Arrow", physical_plan(result)) == ["Exchange"]
    assert values(result, "n_turns", "loss_chars") == [(1, 0)]
    assert_round_trip(spark, [])
