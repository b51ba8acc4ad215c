"""Audits of the free-text group labels and the rules that classify them.

Accounts are aggregated by label first, so the rules are evaluated only once per distinct label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    struct,
    upper,
    when,
)

from cohortlens.functions.measures import (
    CLIENTS,
    UNROUNDED_D30,
    UNROUNDED_OVER30,
    money_total,
)
from cohortlens.functions.rules import classify_segment, matches_rule, winning_rule_id
from cohortlens.operators.aggregate import finish, term_sums, totals
from cohortlens.operators.prepare import filter_eligible_accounts, with_policy
from cohortlens.operators.similarity import find_nearest_matches
from cohortlens.portfolio import (
    CONVERSION_DATE,
    LABEL,
    LIMIT,
    NO_POLICY,
    POLICY,
    SEGMENT,
)
from cohortlens.sources.readers import Source, read_accounts, read_rules, read_table
from cohortlens.sources.workspace import checkpointed


def classify_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each distinct label to its segment, winning rule and policy, with usage statistics."""
    rules = read_rules(spark, source)
    label = col(LABEL)
    labels = (
        read_accounts(spark, source)
        .groupBy(LABEL)
        .agg(
            count("*").alias("row_count"),
            F.min(CONVERSION_DATE).alias("first_seen"),
            F.max(CONVERSION_DATE).alias("last_seen"),
        )
    )
    return with_policy(labels, rules).select(
        LABEL,
        classify_segment(label).alias(SEGMENT),
        winning_rule_id(label, rules).alias("rule_id"),
        POLICY,
        "row_count",
        "first_seen",
        "last_seen",
    )


def label_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-null label with its ``row_count`` and policy, checkpointed for reuse."""
    labels = (
        read_accounts(spark, source)
        .filter(f"{LABEL} IS NOT NULL")
        .groupBy(LABEL)
        .agg(count("*").alias("row_count"))
    )
    return checkpointed(with_policy(labels, read_rules(spark, source)))


def rule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the eligible accounts that each rule matches, wins, and loses to another policy."""
    label = col(LABEL)
    match_exprs = [
        when(matches_rule(label, rule), struct(lit(rule.rule_id), lit(rule.politica)))
        for rule in read_rules(spark, source)
    ]
    rule_matches = array(*match_exprs).cast(
        "array<struct<rule_id: bigint, policy: string>>"
    )
    coverage_df = (
        filter_eligible_accounts(read_accounts(spark, source))
        .groupBy(LABEL)
        .agg(count("*").alias("accounts"), F.max(CONVERSION_DATE).alias("last_seen"))
        .withColumn("hits", array_compact(rule_matches))
        .selectExpr(
            "*", "get(hits, 0).policy AS winner", "posexplode(hits) AS (place, hit)"
        )
        .groupBy(col("hit.rule_id").alias("rule_id"))
        .agg(
            expr("sum(accounts) AS matched_rows"),
            expr("count(*) AS matched_labels"),
            expr("sum(accounts) FILTER (WHERE place = 0) AS won_rows"),
            expr(
                "sum(accounts) FILTER (WHERE hit.policy != winner) AS lost_to_other_policy"
            ),
            expr("max(last_seen) FILTER (WHERE place = 0) AS last_won"),
        )
    )
    rules = read_table(spark, source, "policy_rules").select("rule_id", POLICY)
    return rules.join(coverage_df, "rule_id", "left").fillna(0)


def rule_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report how draft rules would move accounts, limits and delinquency between policies."""
    measures = [
        CLIENTS,
        money_total("limit_total", LIMIT),
        UNROUNDED_D30,
        UNROUNDED_OVER30,
    ]
    rule_tables = {"live_policy": "policy_rules", "draft_policy": "draft_rules"}
    labels = totals(
        filter_eligible_accounts(read_accounts(spark, source)), [LABEL], measures
    )
    for column, table in rule_tables.items():
        labels = with_policy(labels, read_rules(spark, source, table), column)
    transitions = (
        labels.fillna(NO_POLICY, list(rule_tables))
        .groupBy(*rule_tables)
        .agg(count(LABEL).alias("label_count"), *term_sums(measures))
    )
    return finish(transitions, [*rule_tables, "label_count"], measures).selectExpr(
        *rule_tables,
        "live_policy != draft_policy AS moved",
        "cl",
        "label_count",
        "limit_total",
        "d30",
        "over30",
    )


def nearest_classified_label(spark: SparkSession, source: Source) -> DataFrame:
    """Match each unclassified label to the nearest classified label within edit distance 2.

    Matching is case-insensitive. Ties are broken by highest row count, then by label ascending.
    """
    labels = label_policies(spark, source).withColumn("text", upper(LABEL))
    unclassified = labels.filter(f"{POLICY} IS NULL").drop(POLICY)
    classified = labels.filter(f"{POLICY} IS NOT NULL").selectExpr(
        "text",
        f"struct(-row_count AS rarity, {LABEL} AS nearest_label, {POLICY}) AS choice",
    )
    nearest_matches = find_nearest_matches(unclassified, classified)
    return unclassified.join(nearest_matches, "text", "left").select(
        LABEL, "row_count", "choice.nearest_label", "distance", f"choice.{POLICY}"
    )
