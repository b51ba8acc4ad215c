"""Subtotals and drill-downs that cannot be derived by re-aggregating the rounded marts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.functions.measures import (
    CLIENTS,
    UNROUNDED_D30,
    UNROUNDED_OVER30,
    indicator,
    is_heavy,
    threshold_share,
)
from cohortlens.operators.aggregate import finish, term_sums, totals
from cohortlens.operators.prepare import fill_missing_policy
from cohortlens.plans.base import load_base
from cohortlens.portfolio import ATTRIBUTES, CHANNEL, COHORT, CUSTOMER, POLICY, SEGMENT
from cohortlens.sources.readers import Source

_MEASURES = (
    CLIENTS,
    UNROUNDED_D30,
    threshold_share("u30", indicator("heavy_d30", is_heavy(30)), digits=None),
    UNROUNDED_OVER30,
)


def portfolio_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube over cohort, segment, policy and channel, with exact distinct customer counts.

    A distinct count in a cube would shuffle each customer sixteen times. Most customers occur in
    a single cell, so their counts are additive; only the rest keep their ID for the distinct count.
    """
    keys = [COHORT, SEGMENT, POLICY, CHANNEL]
    base = fill_missing_policy(load_base(spark, source, policy=True, channel=True))
    cube = (
        totals(base, [*keys, CUSTOMER], _MEASURES)
        .selectExpr("*", f"count({CUSTOMER}) OVER (PARTITION BY {CUSTOMER}) AS cells")
        .groupBy(*keys, expr(f"if(cells > 1, {CUSTOMER}, NULL) AS recurring"))
        .agg(expr("count_if(cells = 1) AS single"), *term_sums(_MEASURES))
        .cube(*keys)
        .agg(
            expr("sum(single) + count(DISTINCT recurring) AS customers"),
            *term_sums(_MEASURES),
        )
    )
    return finish(cube, [*keys, "customers"], _MEASURES).select(
        *keys, "cl", "customers", "d30", "u30", "over30"
    )


def attribute_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each cohort and segment by every subset of the attributes."""
    keys = [COHORT, SEGMENT, *ATTRIBUTES]
    grouping_sets = [
        [COHORT, SEGMENT, *subset]
        for size in range(len(ATTRIBUTES) + 1)
        for subset in combinations(ATTRIBUTES, size)
    ]
    depth = expr(f"{len(ATTRIBUTES)} - bit_count(grouping_id()) AS depth")
    cube = (
        totals(load_base(spark, source), keys, _MEASURES)
        .groupingSets(grouping_sets, *keys)
        .agg(depth, *term_sums(_MEASURES))
    )
    return finish(cube, [*keys, "depth"], _MEASURES)
