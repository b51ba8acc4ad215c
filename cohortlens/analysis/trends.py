"""Portfolio trends across days, cohorts and repeat conversions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expr,
    first,
    try_divide,
    when,
)

from cohortlens.functions.cohorts import month_number
from cohortlens.functions.exact import double_ratio
from cohortlens.functions.measures import (
    CLIENTS,
    DEBT_TOTAL,
    OVERDUE_TOTAL,
    UNROUNDED_D30,
    UNROUNDED_OVER30,
)
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.breakdown import (
    DIMENSION_COLUMNS,
    explode_variants,
    unpivot_dimensions,
)
from cohortlens.operators.ordering import get_latest_per_key
from cohortlens.operators.prepare import (
    drop_unclassified,
    fill_missing_policy,
    filter_matured_debt,
)
from cohortlens.plans.base import load_base
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    COHORT,
    CONVERSION_DATE,
    CUSTOMER,
    START_DATE,
    FULL_CARD,
    LIMIT,
    MICRO_CARD,
    POLICY,
    RUN_DATE,
    SEGMENT,
)
from cohortlens.sources.readers import Source, create_literal_df
from cohortlens.sources.workspace import checkpointed

# The baseline is the mean volume on the same weekday over the previous BASELINE_WEEKS weeks. If it
# is at least MIN_BASELINE, a deviation of more than ALERT_FACTOR times either way raises an alert.
BASELINE_WEEKS = 4
MIN_BASELINE = 5
ALERT_FACTOR = 2


def cohort_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute prior-month metrics, cumulative volume and rolling 3-month delinquency per policy."""
    keys = [SEGMENT, POLICY, COHORT]
    base = drop_unclassified(load_base(spark, source, policy=True))
    month_window = Window.partitionBy(SEGMENT, POLICY).orderBy(month_number(COHORT))
    prev_month_window = month_window.rangeBetween(-1, -1)
    rolling_3m_window = month_window.rangeBetween(-2, 0)
    overdue, debt = (
        F.sum(c).over(rolling_3m_window).cast("double")
        for c in ("overdue_total", "debt_total")
    )
    return summarize(
        base, keys, [CLIENTS, UNROUNDED_D30, DEBT_TOTAL, OVERDUE_TOTAL]
    ).select(
        *keys,
        "cl",
        "d30",
        first("cl").over(prev_month_window).alias("prev_cl"),
        first("d30").over(prev_month_window).alias("prev_d30"),
        F.sum("cl").over(month_window).alias("cumulative_cl"),
        (100 * try_divide(overdue, debt)).alias("over30_3m"),
    )


def mix_rate_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the month-over-month change in delinquency into policy mix and rate effects.

    Each policy row is emitted for its own month and the next, so a single aggregation aligns
    consecutive months even when the policy is missing from one of them.
    """
    base = fill_missing_policy(
        filter_matured_debt(load_base(spark, source, policy=True))
    )
    weight = double_ratio("debt_total", f"sum(debt_total) OVER (PARTITION BY {COHORT})")
    policy_stats = summarize(
        base, [COHORT, POLICY], [DEBT_TOTAL, UNROUNDED_OVER30]
    ).withColumns({"month": month_number(COHORT), "share": expr(weight)})
    return (
        explode_variants(
            policy_stats,
            ["month", "is_own"],
            [("month", "true"), ("month + 1", "false")],
        )
        .groupBy("month", POLICY)
        .agg(
            expr(f"max({COHORT}) FILTER (WHERE is_own) AS own_cohort"),
            expr("sum(if(is_own, share, 0)) AS weight"),
            expr("sum(if(is_own, 0, share)) AS prev_weight"),
            expr("max_by(over30, is_own) AS rate"),
            expr("min_by(over30, is_own) AS prev_rate"),
        )
        .selectExpr(
            "*",
            f"max(own_cohort) OVER (PARTITION BY month) AS {COHORT}",
            "max(prev_weight) OVER (PARTITION BY month) > 0 AS follows_a_cohort",
        )
        .filter(f"{COHORT} IS NOT NULL AND follows_a_cohort")
        .selectExpr(
            COHORT,
            POLICY,
            "weight",
            "prev_weight",
            "rate",
            "prev_rate",
            "(weight - prev_weight) * (rate + prev_rate) / 2 AS mix_effect",
            "(rate - prev_rate) * (weight + prev_weight) / 2 AS rate_effect",
        )
    )


def population_stability(
    spark: SparkSession, source: Source, baseline_until: str = "2025-06"
) -> DataFrame:
    """Compute each later cohort's population stability index per attribute against the baseline.

    Additive smoothing of 0.5 per count keeps the index finite when a value is missing on one side.
    """
    cells = load_base(spark, source).groupBy(COHORT, *ATTRIBUTES).count()
    counts = checkpointed(
        unpivot_dimensions(cells)
        .groupBy(COHORT, *DIMENSION_COLUMNS)
        .agg(F.sum("count").alias("n"))
    )
    comparison = counts.filter(col(COHORT) > baseline_until)
    baseline = (
        counts.filter(col(COHORT) <= baseline_until)
        .groupBy(*DIMENSION_COLUMNS)
        .agg(F.sum("n").alias("baseline_n"))
        .join(comparison.select(COHORT, "dim_nome").distinct(), "dim_nome")
    )
    attribute_window = f"(PARTITION BY {COHORT}, dim_nome)"
    return (
        comparison.join(baseline, [COHORT, *DIMENSION_COLUMNS], "full")
        .fillna(0)
        .selectExpr(
            "*",
            f"(n + 0.5D) / sum(n + 0.5D) OVER {attribute_window} AS p",
            f"(baseline_n + 0.5D) / sum(baseline_n + 0.5D) OVER {attribute_window} AS q",
        )
        .groupBy(COHORT, "dim_nome")
        .agg(
            count("*").cast("int").alias("value_count"),
            F.sum("n").alias("cl"),
            F.sum("baseline_n").alias("baseline_cl"),
            expr("sum((p - q) * ln(p / q)) AS psi"),
        )
        .filter("baseline_cl > 0")
    )


def daily_volume_alerts(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count conversions per segment for every day through ``run_date`` and flag spikes and drops."""
    segments = create_literal_df(
        spark, f"{SEGMENT} string", [(MICRO_CARD,), (FULL_CARD,)]
    )
    date_range = f"sequence(DATE '{START_DATE}', DATE '{run_date}')"
    date_spine = segments.selectExpr(
        SEGMENT, f"explode({date_range}) AS {CONVERSION_DATE}", "0 AS n"
    )
    baseline_window = (
        Window.partitionBy(SEGMENT, dayofweek("conversion_day"))
        .orderBy("conversion_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    has_full_baseline = count("*").over(baseline_window) == BASELINE_WEEKS
    return (
        load_base(spark, source)
        .selectExpr(SEGMENT, CONVERSION_DATE, "1 AS n")
        .unionByName(date_spine)
        .filter(col(CONVERSION_DATE).between(START_DATE, run_date))
        .groupBy(SEGMENT, col(CONVERSION_DATE).alias("conversion_day"))
        .agg(F.sum("n").alias("cl"))
        .withColumn(
            "baseline", when(has_full_baseline, avg("cl").over(baseline_window))
        )
        .selectExpr(
            "*",
            f"""CASE WHEN baseline IS NULL OR baseline < {MIN_BASELINE} THEN 'unknown'
                     WHEN cl > baseline * {ALERT_FACTOR} THEN 'spike'
                     WHEN cl < baseline / {ALERT_FACTOR} THEN 'drop' ELSE 'normal' END AS alert""",
        )
    )


def repeat_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each repeat conversion with the gap in days and the previous segment and limit.

    Rows are first deduplicated per customer and day, keeping the highest limit, so each
    customer's window partition is bounded by the number of calendar days.
    """
    accounts = (
        load_base(spark, source)
        .filter(f"{CUSTOMER} IS NOT NULL")
        .selectExpr(*ACCOUNT_KEY, SEGMENT, f"{LIMIT} AS limit_amt")
    )
    is_upgrade = (col("prev_segmento") == MICRO_CARD) & (col(SEGMENT) == FULL_CARD)
    customer_window = f"OVER (PARTITION BY {CUSTOMER} ORDER BY {CONVERSION_DATE})"
    return (
        get_latest_per_key(
            accounts, ACCOUNT_KEY, "limit_amt", col(SEGMENT) != FULL_CARD
        )
        .selectExpr(
            *ACCOUNT_KEY,
            f"row_number() {customer_window} AS conversion_no",
            SEGMENT,
            f"lag({SEGMENT}) {customer_window} AS prev_segmento",
            "limit_amt",
            f"lag(limit_amt) {customer_window} AS prev_limit_amt",
            f"datediff({CONVERSION_DATE}, lag({CONVERSION_DATE}) {customer_window}) AS gap_days",
        )
        .filter("conversion_no > 1")
        .withColumn("upgraded", is_upgrade)
    )
