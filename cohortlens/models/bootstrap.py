"""Bootstrap confidence intervals for the delinquency rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.measures import (
    BADS,
    CLIENTS,
    ROWS,
    UNROUNDED_OVER30,
    Measure,
    cents,
    total,
)
from cohortlens.models.kernels import bootstrap_rate_interval
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.ordering import magnitude_bucket
from cohortlens.operators.prepare import filter_matured_debt
from cohortlens.operators.skew import join_small, repartition_by_keys
from cohortlens.plans.base import load_base
from cohortlens.portfolio import COHORT, DEBT, OVERDUE, SEGMENT
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed


def bootstrap_delinquency_interval(
    spark: SparkSession, source: Source, resamples: int = 4_000
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for 30-day delinquency per cohort and segment.

    Sampling a weight per account and resample would multiply the row count. An account affects
    the rate only through its debt and its *residual*, the overdue debt in excess of what the
    group's rate predicts. Accounts are therefore binned by the magnitude of both, and each
    resample draws a count per bin. This bin width narrows the interval by about 0.1%, the number
    of bins is bounded by the range of the amounts, and sampling is seeded.
    """
    keys = [COHORT, SEGMENT]
    debt, overdue = cents(DEBT[3]), cents(OVERDUE[3])
    accounts = filter_matured_debt(load_base(spark, source))
    group_stats = checkpointed(
        summarize(accounts, keys, [CLIENTS, BADS, UNROUNDED_OVER30])
    )
    binned = join_small(
        accounts, group_stats.select(*keys, "over30"), keys
    ).withColumns(
        {
            "debt_bin": magnitude_bucket(debt.sql, resolution=2),
            "residual_bin": magnitude_bucket(
                f"{overdue.sql} - {DEBT[3]} * over30", resolution=6
            ),
        }
    )
    bin_measures = [
        total("accounts", ROWS),
        Measure("debt", (debt,), debt.approximate),
        Measure("overdue", (overdue,), overdue.approximate),
    ]
    intervals = (
        repartition_by_keys(
            summarize(binned, [*keys, "debt_bin", "residual_bin"], bin_measures), keys
        )
        .groupBy(*keys)
        .applyInPandas(
            lambda bins: bootstrap_rate_interval(bins, keys, resamples),
            f"{COHORT} string, {SEGMENT} string, ci_low double, ci_high double",
        )
    )
    return group_stats.join(intervals, keys)
