"""Tests for classifying labels into segments and policies."""

import pytest
from pyspark.sql.functions import col, lit

from cohortlens.functions.rules import (
    PolicyRule,
    classify_policy,
    classify_segment,
    matches_rule,
)
from cohortlens.sources import readers
from cohortlens.sources.readers import create_literal_df, read_rules
from tests.support import values

MICRO, FULL = "micro_tc", "tc_full"

LIVE_CASES = [
    ("BAU-", "BAU-", MICRO),
    ("BAU-MTC SEGMENTOS PREFERENCIAIS X", "BAU-MTC SEGMENTOS PREFERENCIAIS", MICRO),
    ("N/A-MTC SEGMENTOS PREFERENCIAIS", "BAU-MTC SEGMENTOS PREFERENCIAIS", MICRO),
    ("BAU-MTC BAU 1", "BAU-MTC BAU", MICRO),
    ("N/A-MTC BAU", "BAU-MTC BAU", MICRO),
    ("BAU-9A SELLERS", "BAU-9A SELLERS", FULL),
    ("X 8A", "BAU-8A SELLERS", FULL),
    ("5A", "BAU-5A SELLERS", FULL),
    ("BAU-(6A)", "BAU-6A SELLERS", FULL),
    ("Mar Aberto RTS v2", "Mar Aberto RTS", FULL),
    ("Mar Aberto Async", "Mar Aberto Async", FULL),
    ("BAU-BAU GRUPO 1 SIN CAMBIOS", "BAU-BAU GRUPO 1y2 SIN CAMBIOS", FULL),
    ("BAU-BAU GRUPO 2 - UP 10", "BAU-BAU GRUPO 1y2 UP", FULL),
    ("BAU-HEAVY USERS", "BAU-HEAVY USERS", FULL),
    ("N/A-HEAVY USERS 2", "BAU-HEAVY USERS", FULL),
    ("BAU-CARD TO CARD", "BAU-CARD TO CARD OPF", FULL),
    ("OPENFINANCE-CARD TO CARD X", "BAU-CARD TO CARD OPF", FULL),
    ("BAU-USUARIOS MP VIP", "BAU-USUARIOS MP VIP", FULL),
    ("BAU-USUARIOS MARKETPLACE", "BAU-USUARIOS MP VIP", FULL),
    ("N/A-USUARIOS MARKETPLACE VIP", "BAU-USUARIOS MP VIP", FULL),
    ("N/A-USUARIOS VIP MARKETPLACE", "BAU-USUARIOS MP VIP", FULL),
    ("TEST REACH-TEST NO ECOSISTEMATICOS", "TEST REACH-TEST NO ECOSISTEMATICOS", FULL),
    (
        "Ampliación de Ratings-Test no ecosistematicos",
        "TEST REACH-TEST NO ECOSISTEMATICOS",
        FULL,
    ),
    ("TEST REACH-C1 THIN FILE", "TEST REACH-C1 THIN", FULL),
    ("TEST REACH-X B2 REPEATS", "TEST REACH-B2 REPEATS", FULL),
    ("BAU-MTC BAU 9A", "BAU-MTC BAU", MICRO),
    ("6A 5A", "BAU-5A SELLERS", FULL),
    ("Mar Aberto RTS 8A", "BAU-8A SELLERS", FULL),
    ("BAU-HEAVY USERS mtc", "BAU-HEAVY USERS", MICRO),
    ("É9A", "BAU-9A SELLERS", FULL),
    ("19A", None, FULL),
    ("X_9A", None, FULL),
    ("mar aberto rts", None, FULL),
    ("BAU-X", None, FULL),
    ("other mtc", None, MICRO),
    ("", None, FULL),
    (None, None, FULL),
]


def test_live_rules_classify_labels(spark, sample):
    label = col("label")
    labels_df = create_literal_df(
        spark, "label string", [case[:1] for case in LIVE_CASES]
    )
    policy = classify_policy(label, read_rules(spark, sample)[::-1]).alias("policy")
    assert set(values(labels_df.select(label, policy, classify_segment(label)))) == set(
        LIVE_CASES
    )


@pytest.mark.parametrize(
    ("kind", "text", "fitting", "others"),
    [
        ("equals", "a%", ["a%"], ["ab", "A%", "a% "]),
        ("like", "a_c", ["abc", "a\nc", "a💳c"], ["ac", "aéc", "abc\n"]),
        ("like", "a%c", ["ac", "a\n\nc"], ["acb"]),
        ("like", "💳%💳", ["💳💳"], ["💳"]),
        ("like", "a\\%", ["a\\", "a\\b"], ["a%"]),
        ("like", "%\\_", ["\\x"], ["_"]),
        ("like", "", [""], [" "]),
        ("upper_like", "AÇ_O%", ["ação x"], ["acao"]),
        ("upper_like", "a%", [], ["a", "A"]),
        ("word", "a.(b", ["a.(b", "é a.(b-"], ["ax(b", "a.(b1", "_a.(b"]),
        ("word", "9A", ["19A 9A"], ["19A 9AB"]),
        ("regex", "a", [], ["a"]),
    ],
)
def test_each_rule_kind_matches_expected_labels(spark, kind, text, fitting, others):
    labels_df = create_literal_df(
        spark, "label string", [(label,) for label in [*fitting, *others, None]]
    )
    matched_df = labels_df.filter(
        matches_rule(col("label"), PolicyRule(1, kind, text, "P"))
    )
    assert [label for (label,) in values(matched_df)] == sorted(fitting)


def test_policy_is_null_without_rules(spark):
    assert values(spark.range(1).select(classify_policy(lit("BAU-"), []))) == [(None,)]


def test_rejects_oversized_rule_table(spark, sample, monkeypatch):
    monkeypatch.setattr(readers, "MAX_RULES", 3)
    with pytest.raises(ValueError, match="more than 3 rules"):
        read_rules(spark, sample)
