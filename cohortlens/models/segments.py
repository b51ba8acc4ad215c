"""Find interpretable account groups with sharply different risk using a shallow decision tree.

A standard tree picks the split that best fits the pooled accounts, so a single outlier month can
determine it. Here the training cohorts are assigned to folds, and each split is scored on its
worst fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, expr, lit, when

from cohortlens.functions.cohorts import month_number
from cohortlens.functions.exact import double_ratio
from cohortlens.functions.measures import BADS, CLIENTS, DEBT_TOTAL, OVERDUE_TOTAL
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.ordering import get_latest_per_key
from cohortlens.operators.prepare import fill_missing_policy, filter_known_outcome
from cohortlens.plans.base import load_base
from cohortlens.portfolio import ATTRIBUTES, CHANNEL, COHORT, LIMIT, POLICY
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed

# Candidate split thresholds for the credit limit.
LIMIT_BAND_EDGES = (200, 500, 1_000, 2_000, 5_000, 10_000, 20_000)

NUM_FOLDS = 3

# In every fold, the two sides' bad rates must differ by at least this many standard errors.
MIN_Z_SCORE = 1.5

# Minimum share of a group for each side of a split, and for a value to be listed in a rule.
MIN_SIDE_SHARE = 0.1
MIN_VALUE_SHARE = 0.01

_LIMIT_BAND = "limit"
_FACTORS = (POLICY, CHANNEL, *ATTRIBUTES, _LIMIT_BAND)


class Condition(NamedTuple):
    """A predicate on one factor: ``IN values`` if ``listed`` is true, else ``NOT IN values``."""

    values: frozenset[str]
    listed: bool

    def divide(self, split_values: frozenset[str]) -> tuple[Condition, Condition]:
        """Split this condition into one for ``split_values`` and one for the remaining values."""
        other_values = (
            self.values - split_values if self.listed else self.values | split_values
        )
        return Condition(split_values, True), Condition(other_values, self.listed)


# A group has one condition per factor.
Group = dict[str, Condition]

_ROOT_GROUP: Group = dict.fromkeys(_FACTORS, Condition(frozenset(), False)) | {
    _LIMIT_BAND: Condition(frozenset(map(str, range(len(LIMIT_BAND_EDGES) + 1))), True)
}


def risk_segment_discovery(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 12, 1),
    depth: int = 3,
) -> DataFrame:
    """Split all accounts with a known outcome into up to ``2 ** depth`` groups, riskiest first.

    The tree is trained on cohorts before the month of ``cutoff``. ``holdout_bad_pct`` is a group's
    bad rate on the remaining cohorts. ``cohorts_apart`` counts the ``cohorts`` in which the group
    deviates from the cohort's bad rate in the same direction as it does overall.
    """
    band_sql = " + ".join(f"int({LIMIT} >= {edge})" for edge in LIMIT_BAND_EDGES)
    base = fill_missing_policy(load_base(spark, source, policy=True, channel=True))
    cells = checkpointed(
        summarize(
            filter_known_outcome(base).withColumn(
                _LIMIT_BAND, expr(f"string({band_sql})")
            ),
            [COHORT, *_FACTORS],
            [CLIENTS, BADS, DEBT_TOTAL, OVERDUE_TOTAL],
        ).withColumn("learned", col(COHORT) < f"{cutoff:%Y-%m}")
    )
    groups = [_ROOT_GROUP]
    for _ in range(depth):
        splits = _find_best_splits(_assign_nodes(cells.filter("learned"), groups))
        groups = [
            child
            for i, group in enumerate(groups)
            for child in _split_group(group, splits.get(i))
        ]
    return _summarize_nodes(_assign_nodes(cells, groups), groups)


def _split_group(group: Group, split: Row | None) -> list[Group]:
    if split is None:
        return [group]
    condition, split_values = group[split.factor], frozenset(split.side)
    if split.factor == _LIMIT_BAND:
        # Lower bands with no training data still belong below the threshold.
        split_values = frozenset(
            band
            for band in condition.values
            if int(band) <= max(map(int, split_values))
        )
    return [group | {split.factor: branch} for branch in condition.divide(split_values)]


def _assign_nodes(cells: DataFrame, groups: Sequence[Group]) -> DataFrame:
    """Add ``node``: the index of each cell's group."""

    def matches_group(group: Group) -> Column:
        predicates = (
            col(f).isin(sorted(c.values)) == c.listed
            for f, c in _active_conditions(group)
        )
        return reduce(and_, predicates, lit(True))

    nodes = (when(matches_group(group), node) for node, group in enumerate(groups))
    return cells.withColumn("node", coalesce(*nodes))


def _active_conditions(group: Group) -> list[tuple[str, Condition]]:
    return [(factor, c) for factor, c in group.items() if c != _ROOT_GROUP[factor]]


def _format_definition(group: Group) -> str:
    clauses = []
    for factor, (values, listed) in _active_conditions(group):
        if factor == _LIMIT_BAND:
            min_band, max_band = min(map(int, values)), max(map(int, values))
            clauses += [f"limit >= {edge}" for edge in LIMIT_BAND_EDGES[:min_band][-1:]]
            clauses += [f"limit < {edge}" for edge in LIMIT_BAND_EDGES[max_band:][:1]]
        else:
            value_list = ", ".join(map(repr, sorted(values)))
            clauses.append(f"{factor} {'in' if listed else 'not in'} ({value_list})")
    return " and ".join(clauses) or "all accounts"


def _find_best_splits(cells: DataFrame) -> dict[int, Row]:
    """Return each node's best split, if any. ``side`` lists the riskiest values or lowest bands."""
    fold_counts = {
        f"{metric}{fold}": f"sum(if(fold = {fold}, {metric}, 0))"
        for metric in ("cl", "bads")
        for fold in range(NUM_FOLDS)
    }
    partition_by = "PARTITION BY node, factor"
    sort_keys = (
        f"if(factor = '{_LIMIT_BAND}', try_cast(value AS DOUBLE), -bads / cl), value"
    )
    candidates = (
        explode_variants(
            cells, ["factor", "value"], [(f"'{f}'", f"`{f}`") for f in _FACTORS]
        )
        .withColumn("fold", month_number(COHORT) % NUM_FOLDS)
        .groupBy("node", "factor", "value")
        .agg(
            F.sum("cl").alias("cl"),
            F.sum("bads").alias("bads"),
            *(expr(sql).alias(name) for name, sql in fold_counts.items()),
        )
        .selectExpr(
            "*",
            f"cl / sum(cl) OVER ({partition_by}) AS share",
            *(
                f"sum({name}) OVER ({partition_by}) AS all_{name}"
                for name in fold_counts
            ),
        )
        .filter(f"share >= {MIN_VALUE_SHARE} OR factor = '{_LIMIT_BAND}'")
        .selectExpr(
            "*",
            f"collect_list(value) OVER ({partition_by} ORDER BY {sort_keys}) AS side",
            f"sum(share) OVER ({partition_by} ORDER BY {sort_keys}) AS side_share",
            *(
                f"sum({n}) OVER ({partition_by} ORDER BY {sort_keys}) AS side_{n}"
                for n in fold_counts
            ),
        )
        .filter(f"side_share BETWEEN {MIN_SIDE_SHARE} AND {1 - MIN_SIDE_SHARE}")
        .withColumn("z", array(*(_split_z_score(fold) for fold in range(NUM_FOLDS))))
        .selectExpr(
            "node",
            "factor",
            "side",
            "greatest(array_min(z), -array_max(z)) AS strength",
        )
        .filter(f"strength >= {MIN_Z_SCORE}")
    )
    best_splits = get_latest_per_key(candidates, ["node"], "strength", "factor", "side")
    return {split.node: split for split in best_splits.collect()}


def _split_z_score(fold: int) -> Column:
    """Return the two-proportion z-score of a side against the rest, or null for an empty fold."""
    total_count = f"all_cl{fold}"
    side_count = f"side_cl{fold}"
    bad_rate = f"(all_bads{fold} / {total_count})"
    std_error = f"sqrt({bad_rate} * (1 - {bad_rate}) * {side_count} * (1 - {side_count} / {total_count}))"
    z_score = f"coalesce(try_divide(side_bads{fold} - {side_count} * {bad_rate}, {std_error}), 0)"
    return expr(f"if({total_count} = 0, NULL, {z_score})")


def _summarize_nodes(cells: DataFrame, groups: Sequence[Group]) -> DataFrame:
    def bad_pct(clause: str) -> str:
        return f"100 * try_divide(sum(bads) {clause}, sum(cl) {clause})"

    definitions = lit([_format_definition(group) for group in groups])
    sum_columns = ["cl", "bads", "debt_total", "overdue_total"]
    return (
        cells.groupBy("node", COHORT, "learned")
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .selectExpr(
            "*",
            f"bads - cl * {bad_pct(f'OVER (PARTITION BY {COHORT})')} / 100 AS excess",
        )
        .groupBy(definitions[col("node")].alias("definition"))
        .agg(
            F.sum("cl").alias("cl"),
            F.sum("bads").alias("bads"),
            expr(
                f"100 * {double_ratio('sum(overdue_total)', 'sum(debt_total)')} AS over30"
            ),
            expr(f"{bad_pct('FILTER (WHERE learned)')} AS learned_bad_pct"),
            expr(f"{bad_pct('FILTER (WHERE NOT learned)')} AS holdout_bad_pct"),
            count("*").alias("cohorts"),
            expr(
                "if(sum(excess) > 0, count_if(excess > 1e-6), count_if(excess < -1e-6))"
            ).alias("cohorts_apart"),
        )
        .orderBy(desc("learned_bad_pct"), "definition")
    )
