"""Tests for nearest-label search (against a brute-force reference) and policy rule proposals."""

import random
from functools import cache

import pytest

from cohortlens.audits.labels import classify_labels, nearest_classified_label
from cohortlens.models.rule_proposals import propose_policy_rules
from cohortlens.operators import similarity
from cohortlens.sources.readers import create_literal_df, read_accounts, read_table
from tests.support import account, collect_records, run_sql, values, write_source


@cache
def within(a: str, b: str, edits: int) -> bool:
    if abs(len(a) - len(b)) > edits:
        return False
    if edits == 0:
        return a == b
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            offsets = ((1, 1), (1, 0), (0, 1))
            return any(within(a[i + m :], b[i + n :], edits - 1) for m, n in offsets)
    return True


def brute_force_nearest(text, targets):
    """Return the minimum (distance, choice) of (text, choice) targets within two edits, or None."""
    candidates = [
        (target, choice) for target, choice in targets if within(text, target, 2)
    ]
    matches = (
        (d, choice)
        for target, choice in candidates
        for d in range(3)
        if within(text, target, d)
    )
    return min(matches, default=None)


@pytest.mark.parametrize(
    "max_comparisons", [0.6, 5, 1e9], ids=["deep", "mixed", "direct"]
)
def test_finds_nearest_match_at_any_split_depth(spark, monkeypatch, max_comparisons):
    monkeypatch.setattr(similarity, "TILE_TEXTS", 5)
    rng = random.Random(0)

    def random_texts(count):
        return [
            "".join(rng.choices("ab💳\n", k=rng.randrange(12))) for _ in range(count)
        ]

    long_text = "".join(random_texts(30))
    targets = [(text, i) for i, text in enumerate([*random_texts(300), long_text])]
    queries = {
        *random_texts(400),
        f"x{long_text[:70]}{long_text[71:]}",
        f"{long_text}xy",
        f"x{long_text[1:-1]}yz",
    }
    matches_df = similarity.find_nearest_matches(
        create_literal_df(spark, "text string", [(text,) for text in queries]),
        create_literal_df(spark, "text string, choice int", targets),
        max_comparisons,
    )
    expected = [
        (text, *best)
        for text in sorted(queries)
        if (best := brute_force_nearest(text, targets))
    ]
    assert 0 < len(expected) < len(queries)
    assert values(matches_df) == expected


def test_comparisons_scale_linearly_for_templated_labels(spark):
    def make_labels_df(count, seed):
        suffix_expr = f"left(sha(concat(id, '-', {seed})), 8)"
        return spark.range(count).selectExpr(
            f"'CAMPAIGN WINTER WAVE, LOT ' || {suffix_expr} AS text", "id AS choice"
        )

    for count in (1_000, 4_000):
        bucketed_df = similarity.bucketed(
            similarity.assign_text_ids(
                make_labels_df(count, 1), make_labels_df(count, 2)
            ),
            20,
        )
        [(comparisons,)] = values(
            bucketed_df.filter("is_query").groupBy().sum("targets")
        )
        assert comparisons <= 200 * count


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_nearest_labels_match_brute_force_search(spark, request, tables):
    source = request.getfixturevalue(tables)
    sql = "SELECT grupo_especial, row_count, politica FROM ({{classify_labels}}) ORDER BY 1"
    labels = [tuple(row.values()) for row in collect_records(run_sql(source, sql))]
    targets = [
        (label.upper(), (-count, label, policy))
        for label, count, policy in labels
        if policy
    ]
    expected = []
    for label, count, policy in labels:
        if policy is None and label is not None:
            distance, (_, match, match_policy) = brute_force_nearest(
                label.upper(), targets
            ) or (None, [None] * 3)
            expected.append((label, count, match, distance, match_policy))
    assert values(nearest_classified_label(spark, source)) == expected


def test_proposes_one_rule_per_common_label_prefix(spark, tmp_path):
    labels = [
        *(f"PILOT-STUDENTS {n}" for n in range(30)),
        *(f"Pilot-Payroll {n}" for n in range(20)),
        *(f"open {n}" for n in range(10)),
        *["OPEN 1", "a lone label", None, ""],
    ]
    source = write_source(tmp_path, accounts=[account(label=label) for label in labels])
    assert values(
        propose_policy_rules(spark, source), "match_text", "politica", "row_count"
    ) == [
        ("OPEN %", "OPEN", 10),
        ("PILOT-PAYROLL %", "PILOT-PAYROLL", 20),
        ("PILOT-STUDENTS %", "PILOT-STUDENTS", 30),
    ]


@pytest.mark.parametrize("shared_words", [8, 600])
def test_labels_diverging_after_long_prefix_get_separate_rules(
    spark, tmp_path, shared_words
):
    prefixes = [f"{'WORD ' * shared_words}{name} " for name in ("NORTH", "SOUTH")]
    accounts = [account(label=f"{prefix}{n}") for prefix in prefixes for n in range(20)]
    proposed = propose_policy_rules(spark, write_source(tmp_path, accounts=accounts))
    assert values(proposed, "match_text", "row_count") == [
        (f"{prefix}%", 20) for prefix in prefixes
    ]


def test_proposed_rules_cover_most_unclassified_rows_without_reclassifying_others(
    spark, sample
):
    proposed = propose_policy_rules(spark, sample)
    live_rules = read_table(spark, sample, "policy_rules")
    extended_source = {
        "accounts": read_accounts(spark, sample),
        "policy_rules": live_rules.unionByName(proposed.select(*live_rules.columns)),
    }
    before = classify_labels(spark, sample).filter("grupo_especial != ''")
    after = classify_labels(spark, extended_source)
    assert before.filter("politica IS NOT NULL").exceptAll(after).isEmpty()

    new_rule_counts = values(
        after.join(live_rules, "rule_id", "left_anti")
        .groupBy("rule_id")
        .sum("row_count")
    )[1:]
    assert new_rule_counts == values(proposed, "rule_id", "row_count")
    unclassified_count = sum(
        count for (count,) in values(before.filter("politica IS NULL"), "row_count")
    )
    assert sum(count for _, count in new_rule_counts) > 0.85 * unclassified_count
    assert len(new_rule_counts) < 40
