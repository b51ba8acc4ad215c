"""Isotonic regression of the probability of going overdue on first-week utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.functions.measures import BADS, CLIENTS
from cohortlens.models.kernels import pool_adjacent_violators
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.prepare import filter_known_outcome
from cohortlens.plans.base import load_base
from cohortlens.portfolio import LIMIT, SEGMENT, SPEND
from cohortlens.sources.readers import Source


def monotone_risk_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each segment's bad rate as a non-decreasing function of first-week utilization.

    Utilization is binned by whole percent, so the fit uses at most 101 points per segment
    regardless of the number of accounts.
    """
    spend = SPEND[7]
    use_pct_expr = f"""CASE WHEN {spend} <= 0 THEN 0 WHEN {spend} >= {LIMIT} THEN 100
                       ELSE int(100 * {spend} div {LIMIT}) END"""
    accounts = (
        filter_known_outcome(load_base(spark, source))
        .where(f"{spend} IS NOT NULL")
        .withColumn("use_pct", expr(use_pct_expr))
    )
    points = summarize(accounts, [SEGMENT, "use_pct"], [CLIENTS, BADS])
    return points.groupBy(SEGMENT).applyInPandas(
        pool_adjacent_violators, f"{points.schema.toDDL()}, fitted_rate double"
    )
