"""Credit limit utilization reports, including early utilization as a predictor of delinquency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortlens.functions.exact import Term, double_ratio
from cohortlens.functions.measures import (
    CLIENTS,
    ROWS,
    UNROUNDED_D30,
    UNROUNDED_OVER30,
    cents,
    delinquency_rate,
    indicator,
    is_heavy,
    ratio_of_sums,
    total,
    utilization_billionths,
)
from cohortlens.operators.aggregate import finish, roll_up, summarize, term_sums, totals
from cohortlens.operators.breakdown import unpivot_horizons
from cohortlens.operators.ordering import (
    compute_exact_medians,
    magnitude_bucket,
    with_running_totals,
)
from cohortlens.operators.prepare import filter_known_outcome
from cohortlens.plans.base import load_base
from cohortlens.portfolio import COHORT, INSTANT_SPEND, LIMIT, OVERDUE, SEGMENT, SPEND
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed


def utilization_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean, median and weighted utilization and activation per cohort, segment and horizon."""
    keys = [COHORT, SEGMENT, "horizon_days"]
    account_horizons = unpivot_horizons(load_base(spark, source)).selectExpr(
        "*",
        f"{double_ratio('spend', LIMIT)} AS ratio",
        f"if(spend IS NULL, NULL, {LIMIT}) AS observed_limit",
    )
    observed = indicator("observed", "spend IS NOT NULL")
    measures = [
        CLIENTS,
        total("observed", observed),
        ratio_of_sums("mean_pct", Term("sum_ratio", "ratio"), observed),
        ratio_of_sums("weighted_pct", cents("spend"), cents("observed_limit")),
        ratio_of_sums("active_pct", indicator("active", "spend > 0"), observed),
        ratio_of_sums(
            "over_limit_pct", indicator("over_limit", f"spend > {LIMIT}"), observed
        ),
    ]
    bucketed = account_horizons.withColumn("block", magnitude_bucket("ratio"))
    bucket_totals = checkpointed(totals(bucketed, [*keys, "block"], measures))
    medians = compute_exact_medians(
        account_horizons,
        keys,
        "ratio",
        bucket_totals.withColumnRenamed(observed.name, "count"),
    )
    return (
        finish(roll_up(bucket_totals, keys, measures), keys, measures)
        .join(medians, keys, "left")
        .selectExpr(
            *keys,
            "cl",
            "observed",
            "mean_pct",
            "100 * median AS median_pct",
            "weighted_pct",
            "active_pct",
            "over_limit_pct",
        )
    )


def time_to_heavy_use(spark: SparkSession, source: Source) -> DataFrame:
    """Compute account share and delinquency per cohort, segment and first horizon of heavy use."""
    when_clauses = " ".join(f"WHEN {is_heavy(n)} THEN 'd{n}'" for n in SPEND)
    reached_at = (
        f"CASE {when_clauses} WHEN {SPEND[30]} IS NULL THEN 'unknown' ELSE 'never' END"
    )
    keys = [COHORT, SEGMENT, "reached_at"]
    base = load_base(spark, source).withColumn("reached_at", expr(reached_at))
    horizon_stats = summarize(base, keys, [CLIENTS, UNROUNDED_OVER30])
    share = f"100 * cl / sum(cl) OVER (PARTITION BY {COHORT}, {SEGMENT}) AS share"
    return horizon_stats.selectExpr(*keys, "cl", share, "over30")


def limit_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute utilization and delinquency by exact credit limit decile; ties share a decile."""
    measures = [CLIENTS, UNROUNDED_D30, UNROUNDED_OVER30]
    limit_totals = checkpointed(
        totals(load_base(spark, source), [SEGMENT, LIMIT], measures)
    )
    decile = expr(f"int(1 + 10 * {ROWS.name}_before div {ROWS.name}_total) AS decile")
    deciles = (
        with_running_totals(limit_totals, [SEGMENT], LIMIT, [ROWS.name])
        .groupBy(SEGMENT, decile)
        .agg(
            F.min(LIMIT).alias("min_limit"),
            F.max(LIMIT).alias("max_limit"),
            *term_sums(measures),
        )
    )
    return finish(deciles, [SEGMENT, "decile", "min_limit", "max_limit"], measures)


def early_use_risk_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delinquency by first-day utilization and instant-payment share to detect cash-outs."""
    spend, instant_spend = SPEND[0], INSTANT_SPEND[0]
    banded = load_base(spark, source).selectExpr(
        "*",
        f"""CASE WHEN {spend} IS NULL THEN 'unknown' WHEN {spend} <= 0 THEN 'none'
                 WHEN {is_heavy(0)} THEN 'heavy' ELSE 'some' END AS use_band""",
        f"""CASE WHEN {spend} IS NULL OR {instant_spend} IS NULL THEN 'unknown'
                 WHEN {spend} <= 0 OR {instant_spend} <= 0 THEN 'none'
                 WHEN 2 * {instant_spend} >= {spend} THEN 'mostly' ELSE 'some' END AS pix_band""",
    )
    measures = [
        CLIENTS,
        delinquency_rate("over6", 1, digits=None),
        delinquency_rate("over15", 2, digits=None),
        UNROUNDED_OVER30,
    ]
    return summarize(banded, [SEGMENT, "use_band", "pix_band"], measures)


def early_use_ranking_power(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic of utilization as a delinquency score.

    Both use cumulative counts of good and bad accounts by score, which avoids a pairwise join.
    """
    keys = [SEGMENT, "horizon_days"]
    score = utilization_billionths("spend").value
    histogram = (
        unpivot_horizons(filter_known_outcome(load_base(spark, source)))
        # Rows with null spend count as neither good nor bad, but keep their horizon in the result.
        .groupBy(*keys, expr(f"coalesce({score}, 0) AS score")).agg(
            expr(f"count_if(spend IS NOT NULL AND {OVERDUE[3]} <= 0) AS goods"),
            expr(f"count_if(spend IS NOT NULL AND {OVERDUE[3]} > 0) AS bads"),
        )
    )
    goods_below_share = "try_divide(goods_before + goods / 2, goods_total)"
    cdf_diff = " - ".join(
        f"try_divide({c}_before + {c}, {c}_total)" for c in ("bads", "goods")
    )
    return (
        with_running_totals(histogram, keys, "score", ["goods", "bads"])
        .groupBy(*keys)
        .agg(
            F.sum("goods").alias("goods"),
            F.sum("bads").alias("bads"),
            expr(f"try_divide(sum(bads * {goods_below_share}), sum(bads)) AS auc"),
            expr(f"max(abs({cdf_diff})) AS ks"),
        )
    )
