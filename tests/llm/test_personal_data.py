"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re

import pytest
from pyspark.sql.functions import inline, lit

from cohortlens.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    mentions_in,
)
from cohortlens.llm.queries import personal_data_findings
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    read_rows,
    random_concatenations,
    sha256,
    write_tables,
)
from tests.support import collect_records, values

# Known phone numbers bootstrap the "ring me on" pattern, whose new matches bootstrap "my mobile is".
CHAINED_PII_TEXTS = [
    *(f"Ring me on +1 555 010 {n:04}." for n in range(40)),
    *(f"Ring me on 555-01{n:02}." for n in range(8)),
    *(f"My mobile is 555-01{n:02}." for n in range(8)),
    "My mobile is (07) 5550 1234.",
    "Lost: 555-0100, somewhere.",
    "Order 99-88-77 has shipped. Ring me on 2024-05-17. Ring me on Monday.",
]


def passes_luhn(digits):
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)
    ) % 10 == 0


def brute_force_matches(text):
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield f"{kind}:{match.start()}:{match.end()}"


def collect_findings(findings, texts):
    spans = findings.documents.select("doc_id", inline("spans")).filter("discovered")
    return [
        (doc_id, kind, texts[doc_id][start:end])
        for doc_id, kind, start, end in values(spans, "doc_id", "kind", "start", "end")
    ]


def test_known_formats_match_brute_force(spark, sample, tmp_path):
    parts = ["a", "_", "@", "b.c", ".", "1.", "255.", "256", "007", "+", "+1", " ", "-"]
    parts += ["(", "😀", "٣", "4111 1111 ", "1111-1111", "5550100"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(1, parts, 6_000, 16),
        "é " * 300_000 + "ann@mail.example",
    ]
    texts += [doc["text"] for doc in read_rows(sample, "documents")]
    records = collect_records(
        personal_data_findings(
            spark, write_tables(tmp_path, documents=enumerate(texts))
        )
    )
    assert len(records) == len(texts)
    for row in records:
        expected = list(brute_force_matches(texts[row["doc_id"]] or ""))
        assert row["base_sha256"] == sha256(",".join(expected))
        assert set(expected) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


@pytest.mark.usefixtures("either_join")
def test_bootstrapping_discovers_identifiers_and_patterns_iteratively(spark):
    findings = find_personal_data(documents(spark, CHAINED_PII_TEXTS))
    assert collect_findings(findings, CHAINED_PII_TEXTS) == [
        *((40 + n, "phone", f"555-01{n % 8:02}") for n in range(16)),
        (56, "phone", "(07) 5550 1234"),
        (57, "phone", "555-0100"),
    ]
    patterns = {pattern for (pattern,) in values(findings.patterns, "pattern")}
    assert {"me on <number>", "mobile is <number>"} <= patterns


def test_single_round_expands_one_hop_with_expected_scores(spark):
    findings = find_personal_data(
        documents(spark, CHAINED_PII_TEXTS), settings=BootstrapConfig(rounds=1)
    )
    spans = column_by_id(findings.documents, "spans")
    confidence = 40 / (40 + 0.25 * 8 + 1)
    assert spans[40][0]["score"] == pytest.approx(
        0.9 * (1 - (1 - confidence) ** 2), abs=1e-6
    )
    assert spans[56] == []


def test_duplicates_and_mixed_kinds_do_not_raise_pattern_confidence(spark):
    texts = ["Ring me on +1 555 010 0000"] * 50 + [
        "Ring me on 555-0100",
        "We noted that 555-0199",
    ]
    texts += [
        f"We noted that {n}"
        for i in range(20)
        for n in (f"10.20.30.{i}", f"+1 555 010 {i:04}")
    ]
    assert collect_findings(find_personal_data(documents(spark, texts)), texts) == []


def test_custom_seeds_bootstrap_new_kind_and_findings_are_masked(spark):
    texts = [
        *(f"Patient file QX{n}00417 closed" for n in range(6)),
        "Mail ann@mail.example",
        None,
    ]
    seeds = create_literal_df(
        spark, "kind string, value string", [("file", f"qx{n}00417") for n in range(5)]
    )
    findings_df = find_personal_data(
        documents(spark, texts), ("doc_id", "text"), seeds
    ).documents
    masked = column_by_id(mask_personal_data(findings_df), "text")
    assert masked == [*["Patient file [FILE] closed"] * 6, "Mail [EMAIL]", None]


@pytest.mark.parametrize("unit", ["a", "1", "0.", "1 ", "+1", "a@", "a.", "(", "1a-"])
def test_scans_adversarial_input_in_linear_time(unit):
    assert "ann@mail.example" in [
        m[3] for m in mentions_in(unit * 100_000 + "x ann@mail.example")
    ]


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "10.0.0.1", "x"),
        (1, "10.0.0.1", "x"),
        (1, "none", "y"),
        (None, "a@b.example", "z"),
    ]
    docs = create_literal_df(spark, "doc_id bigint, text string, row string", rows)
    findings = find_personal_data(
        docs.withColumn("spans", lit(0)), ("doc_id", "row", "spans")
    )
    assert values(findings.documents, "doc_id", "row", "spans.kind") == [
        (None, "z", ["email"]),
        *[(1, "x", ["ip"])] * 2,
        (1, "y", []),
    ]
    assert collect_records(find_personal_data(documents(spark, [])).documents) == []
