"""Tests for line-level quality rules, and for text statistics against a reference SQL query."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cohortlens.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_failed_rule,
)
from cohortlens.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    physical_plan,
    random_words,
    read_rows,
    run_reference_query,
    random_concatenations,
    write_tables,
)
from tests.support import assert_same_rows, collect_records, values

SENTENCE = "The river rose overnight, and the ferry stayed on the far bank until noon."

EXPECTED_VIOLATIONS = {
    SENTENCE: None,
    "She said “go.”": None,
    "You will need:": None,
    "川の水位は夜のうちに上がった。": None,
    f"{SENTENCE} It crossed again at": None,
    f"{SENTENCE * 3} The privacy policy of the ferry company was not at issue.": None,
    "Ferry times": "punctuation",
    "cheap ferry tickets best ferry deals ferry offers at ferry.example": "punctuation",
    "WOW!! BEST!! FERRY!! EVER!!": "punctuation",
    "Buy$$$ now### while%%% stocks&&& last.": "punctuation",
    "Home | Timetable | Contact.": "navigation",
    "News > Travel > Rivers": "navigation",
    "Skip to content.": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "This site uses cookies to count its visitors.": "boilerplate",
}


def test_line_rules_report_expected_violations(spark):
    result_df = documents(spark, EXPECTED_VIOLATIONS).withColumn(
        "fault", first_failed_rule(col("text"), QualityRules())
    )
    assert dict(values(result_df, "text", "fault")) == EXPECTED_VIOLATIONS


def test_removes_failing_lines_and_rejects_documents_losing_too_much_text(spark):
    menu = "Home | Timetable | Contact"
    noisy = f"{menu}\n{SENTENCE}\n\nFerry times\nIt left.\nAll rights reserved."
    mostly_menus = "\n".join(
        [SENTENCE, *(f"A{n} | B{n} | C{n} | D{n}" for n in range(9))]
    )
    first, second = collect_records(
        apply_quality_rules(documents(spark, [noisy, mostly_menus]))
    )
    assert first["clean_text"] == f"{SENTENCE}\n\nIt left."
    assert all(
        first[f"n_{r}_lines"] == 1 for r in ("punctuation", "navigation", "boilerplate")
    )
    assert first["lost_share"] == pytest.approx(57 / (57 + len(SENTENCE) + 8))
    assert (first["kept"], second["kept"], second["base_failed"]) == (
        True,
        False,
        False,
    )


def test_word_count_and_repetition_threshold_boundaries(spark):
    def make_text_with_ten_repeated_words(num_words):
        return " ".join(
            ["a b c d e", *(f"w{n}" for n in range(num_words - 11)), "a b c d e end."]
        )

    texts = [
        "a b c d e f g h i.",
        "a b c d e f g h i j.",
        *map(make_text_with_ten_repeated_words, (49, 50)),
    ]
    result_df = apply_quality_rules(
        documents(spark, [*texts, "x " * 6, "x " * 5, None])
    )
    assert column_by_id(result_df, "n_repeat_words") == [0, 0, 10, 10, 6, 0, 0]
    assert column_by_id(result_df, "kept") == [
        False,
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_statistics_match_sql_on_edge_case_long_and_sample_texts(
    spark, sample, tmp_path
):
    words = random_words(random.Random(1), 60_000)
    parts = ["a ", "b ", "a b ", "\n", "\r", "\x0b", " ", "#", "<|>", "😀", "a\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(2, parts, 600, 40),
        " ".join(words + words[500:9_000]),
    ]
    texts += [doc["text"] for doc in read_rows(sample, "documents")]
    data_dir = write_tables(
        tmp_path, documents=[*enumerate(texts), (20, texts[20]), (None, "x")]
    )
    expected = run_reference_query(data_dir, "text_statistics")
    assert_same_rows(
        quality_verdicts(spark, data_dir).select(*expected.column_names), expected
    )


def test_filter_agrees_with_quality_labels(spark, sample):
    kept_by_id = dict(
        values(
            quality_verdicts(spark, sample).filter("n_words >= 50"), "doc_id", "kept"
        )
    )
    for quality in (0, 1):
        ids = [
            row["doc_id"]
            for row in read_rows(sample, "labels")
            if row["quality"] == quality
        ]
        matches = [
            kept_by_id[doc_id] == quality for doc_id in ids if doc_id in kept_by_id
        ]
        assert sum(matches) >= 0.95 * len(matches)


def test_avoids_shuffles_and_udfs_and_handles_column_collisions_and_empty_input(
    spark, sample
):
    colliding_columns = dict.fromkeys(
        ["kept", "n_words", "_measured", "line"], lit("x")
    )
    result_df = apply_quality_rules(
        documents(spark, [SENTENCE]).withColumns(colliding_columns)
    )
    assert values(result_df, *colliding_columns) == [(True, 14, "x", "x")]
    assert not re.search(
        "Exchange|Python|Arrow", physical_plan(quality_verdicts(spark, sample))
    )
    assert collect_records(apply_quality_rules(documents(spark, []))) == []
