"""Propose policy rules for labels that the active rules leave unclassified.

Labels consist of a campaign name followed by a variable suffix, such as a wave or lot number.
A *prefix* is a label's first few tokens, and a *family* is the prefix after which labels diverge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    lit,
    regexp_extract_all,
    size,
    upper,
)

from cohortlens.audits.labels import label_policies
from cohortlens.functions.rules import PolicyRule, winning_rule_id
from cohortlens.portfolio import LABEL, POLICY
from cohortlens.sources.readers import Source, create_literal_df, read_rules
from cohortlens.sources.schemas import RULES

# Number of tokens (words and separators) scanned in the first pass. Each later pass doubles it.
FIRST_PASS_TOKENS = 16

# Keep extending a prefix while its top MAX_BRANCHES children cover MIN_MAJORITY_SHARE of its rows.
MAX_BRANCHES = 4
MIN_MAJORITY_SHARE = 0.9

# Minimum ratio of classified to unclassified rows for a prefix to belong to existing policies.
CLASSIFIED_RATIO = 0.1

# Minimum support multiplier for new policies, so that a common typo does not become a policy.
NEW_POLICY_FACTOR = 5

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|(?s:.)"


def propose_policy_rules(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return proposed rules in the rule table schema, with the label and row counts of each.

    A family must cover ``min_share`` of the unclassified rows, which also bounds the family count.
    Rule IDs follow the active ones, so classified accounts cannot change policy. A rule reuses an
    existing policy if that policy dominates its prefix, and otherwise introduces a new one.
    """
    labels = label_policies(spark, source)
    unclassified = labels.filter(f"{POLICY} IS NULL")
    total_rows = unclassified.agg(F.sum("row_count")).first()[0] or 0
    min_support = max(2, total_rows * min_share)

    children = defaultdict(list)
    for prefix in _find_frequent_prefixes(labels, min_support):
        children[prefix.parent].append(prefix)
    first_id = max((rule.rule_id for rule in read_rules(spark, source)), default=0) + 1
    most_specific_first = sorted(
        _find_label_families(children, min_support), key=lambda f: (-len(f[0]), f)
    )
    rules = [
        PolicyRule(rule_id, "upper_like", pattern, policy)
        for rule_id, (pattern, policy) in enumerate(most_specific_first, start=first_id)
    ]

    coverage = unclassified.groupBy(
        winning_rule_id(col(LABEL), rules).alias("rule_id")
    ).agg(
        count("*").alias("label_count"),
        F.sum("row_count").alias("row_count"),
        expr(f"100 * sum(row_count) / {total_rows} AS unclassified_pct"),
        expr(f"min(struct(-row_count, {LABEL})).{LABEL} AS example_label"),
    )
    return (
        create_literal_df(spark, RULES, rules)
        .join(coverage, "rule_id")
        .orderBy("rule_id")
    )


def _find_frequent_prefixes(labels: DataFrame, min_support: float) -> Iterator[Row]:
    """Yield prefixes of any length shared by at least ``min_support`` unclassified rows.

    A prefix never has more rows than its parent, so each pass extends only the frequent ones.
    """
    tokens = regexp_extract_all(upper(LABEL), lit(_TOKEN_PATTERN), 0)
    labels = labels.filter(f"{LABEL} != ''").withColumn("tokens", tokens)
    prev_len, max_len, frontier = 0, FIRST_PASS_TOKENS, [""]
    while frontier:
        in_frontier = array_join(F.slice("tokens", 1, prev_len), "").isin(frontier)
        counts = _count_prefixes(
            labels.filter(in_frontier & (size("tokens") > prev_len)),
            prev_len + 1,
            max_len,
        )
        prefixes = counts.filter(col("unclassified") >= min_support).collect()
        yield from prefixes
        prev_len, max_len, frontier = (
            max_len,
            2 * max_len,
            [p.text for p in prefixes if p.n == max_len],
        )


def _count_prefixes(labels: DataFrame, min_len: int, max_len: int) -> DataFrame:
    """Count classified and unclassified rows per prefix of ``min_len`` to ``max_len`` tokens."""
    is_unclassified = f"{POLICY} IS NULL"
    lengths = f"sequence({min_len}, least(size(tokens), {max_len}))"
    return (
        labels.selectExpr("*", f"explode({lengths}) AS n")
        .groupBy(
            expr("array_join(slice(tokens, 1, n), '') AS text"),
            expr("array_join(slice(tokens, 1, n - 1), '') AS parent"),
            "n",
            POLICY,
        )
        .agg(
            expr("sum(row_count) AS under"),
            expr("sum(if(n = size(tokens), row_count, 0)) AS ending"),
        )
        .groupBy("text", "parent", "n")
        .agg(
            expr(f"sum(if({is_unclassified}, under, 0)) AS unclassified"),
            expr(f"sum(if({is_unclassified}, ending, 0)) AS ending_here"),
            expr(f"sum(if({is_unclassified}, 0, under)) AS classified"),
            expr(
                f"max(struct(under, {POLICY} AS name)) FILTER (WHERE NOT {is_unclassified}) AS leader"
            ),
            expr(f"min({POLICY}) FILTER (WHERE ending > 0) AS own_policy"),
        )
    )


def _find_label_families(
    children: Mapping[str, Sequence[Row]], min_support: float
) -> Iterator[tuple[str, str]]:
    """Traverse the prefix tree in ``children`` and yield each family's pattern and policy."""
    stack = list(children.get("", ()))
    while stack:
        prefix = stack.pop()
        pattern = prefix.text.replace("%", "_")
        new_policy = prefix.text.strip()
        child_counts = sorted(
            child.unclassified for child in children.get(prefix.text, ())
        )
        should_extend = (
            sum(child_counts[-MAX_BRANCHES:])
            >= MIN_MAJORITY_SHARE * prefix.unclassified
        )
        has_policy = prefix.classified >= CLASSIFIED_RATIO * prefix.unclassified
        is_ambiguous = (
            has_policy and prefix.leader.under < MIN_MAJORITY_SHARE * prefix.classified
        )
        if should_extend or is_ambiguous or not new_policy:
            if new_policy and prefix.ending_here >= min_support:
                yield pattern, prefix.own_policy or new_policy
            stack += children.get(prefix.text, ())
        elif has_policy:
            yield f"{pattern}%", prefix.leader.name
        elif prefix.unclassified >= NEW_POLICY_FACTOR * min_support:
            yield f"{pattern}%", new_policy
