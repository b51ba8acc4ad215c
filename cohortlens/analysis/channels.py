"""Attribution coverage of the acquisition log, and alternative channel attribution models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    lit,
    product,
)

from cohortlens.functions.cohorts import cohort_month
from cohortlens.operators.attribution import (
    TOUCH_KEY,
    build_daily_touches,
    filter_joinable_events,
    fill_missing_channel,
    with_recent_touches,
)
from cohortlens.operators.prepare import filter_eligible_accounts
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    CHANNEL,
    COHORT,
    CONVERSION_DATE,
    CUSTOMER,
    START_DATE,
    LOG_DAY,
    LOG_TIME,
    RUN_DATE,
    UNKNOWN,
)
from cohortlens.sources.readers import Source, read_accounts, read_channel_log

# Sort order for deduplicating a day's events: timestamp descending, nulls last, then by channel.
_TOUCH_SORT_KEY = (
    f"isnull({LOG_TIME}), TIMESTAMP_NTZ '1970-01-01' - {LOG_TIME}, {CHANNEL}"
)
_LATEST_TOUCH = f"min(struct({_TOUCH_SORT_KEY}, {LOG_TIME}))"


def _count_daily_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Count eligible accounts per customer and day, which bounds the rows per customer."""
    accounts = filter_eligible_accounts(read_accounts(spark, source))
    return accounts.groupBy(*ACCOUNT_KEY).agg(count("*").alias("accounts"))


def _with_touch_paths(
    spark: SparkSession, source: Source, accounts: DataFrame, days: int
) -> DataFrame:
    channel_log = read_channel_log(spark, source).filter(
        col(LOG_DAY) >= START_DATE - timedelta(days)
    )
    return with_recent_touches(accounts, build_daily_touches(channel_log), days)


def latest_channel_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest event and the event count per customer and day, including null keys."""
    return (
        fill_missing_channel(read_channel_log(spark, source))
        .groupBy(*TOUCH_KEY)
        .agg(expr(f"{_LATEST_TOUCH} AS winner"), count("*").alias("event_count"))
        .select(*TOUCH_KEY, f"winner.{LOG_TIME}", f"winner.{CHANNEL}", "event_count")
    )


def attribution_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts per cohort by outcome: attributed, tied, or the reason for no channel."""
    channel_log = fill_missing_channel(read_channel_log(spark, source)).filter(
        f"{CUSTOMER} IS NOT NULL"
    )
    daily_channels = channel_log.groupBy(
        CUSTOMER, col(LOG_DAY).alias(CONVERSION_DATE)
    ).agg(
        expr(f"{_LATEST_TOUCH}.{CHANNEL} AS smallest"),
        expr(f"max(struct({LOG_TIME}, {CHANNEL})).{CHANNEL} AS largest"),
    )
    daily_outcome = f"""CASE WHEN smallest != largest THEN 'tied'
                          WHEN smallest = '{UNKNOWN}' THEN 'unnamed_channel'
                          ELSE 'attributed' END"""
    map_entries = f"collect_list(({CONVERSION_DATE}, {daily_outcome})) FILTER (WHERE isnotnull({CONVERSION_DATE}))"
    # The map has at most one entry per calendar day, so its size is bounded.
    customer_outcomes = daily_channels.groupBy(CUSTOMER).agg(
        expr(f"map_from_entries({map_entries}) AS logged")
    )
    outcome = f"""CASE WHEN {CUSTOMER} IS NULL THEN 'no_customer'
                       WHEN logged IS NULL THEN 'never_logged'
                       ELSE coalesce(logged[{CONVERSION_DATE}], 'other_day_only') END AS outcome"""
    return (
        _count_daily_conversions(spark, source)
        .join(customer_outcomes, CUSTOMER, "left")
        .groupBy(cohort_month(CONVERSION_DATE).alias(COHORT), expr(outcome))
        .agg(F.sum("accounts").alias("cl"))
        .selectExpr("*", f"100 * cl / sum(cl) OVER (PARTITION BY {COHORT}) AS share")
    )


def lookback_attribution(
    spark: SparkSession, source: Source, days: int = 7
) -> DataFrame:
    """Attribute each eligible account to its last touch within a lookback of ``days`` days."""
    accounts = filter_eligible_accounts(read_accounts(spark, source)).select(
        *ACCOUNT_KEY
    )
    paths = _with_touch_paths(spark, source, accounts, days)
    return paths.withColumn("touch", expr("try_element_at(path, -1)")).selectExpr(
        *ACCOUNT_KEY,
        f"coalesce(touch.{CHANNEL}, '{UNKNOWN}') AS {CHANNEL}",
        f"datediff({CONVERSION_DATE}, touch.{LOG_DAY}) AS lag_days",
        f"touch.{LOG_TIME}",
    )


def attribution_model_comparison(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compare first-touch, last-touch and linear attribution per cohort and channel."""
    path_channels = f"if(size(path) = 0, array('{UNKNOWN}'), path.{CHANNEL})"
    return (
        _with_touch_paths(spark, source, _count_daily_conversions(spark, source), days)
        .withColumns(
            {COHORT: cohort_month(CONVERSION_DATE), "channels": expr(path_channels)}
        )
        .selectExpr(
            "*", "size(channels) AS steps", f"posexplode(channels) AS (step, {CHANNEL})"
        )
        .groupBy(COHORT, CHANNEL)
        .agg(
            expr("sum(if(step = 0, accounts, 0)) AS first_touch"),
            expr("sum(if(step = steps - 1, accounts, 0)) AS last_touch"),
            expr("sum(accounts / steps) AS shared_credit"),
        )
    )


def channel_conversion_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Count converted and never-converted touches per month and channel, with the 7-day rate.

    A customer has at most one touch and one conversion date per calendar day, so both are bounded.
    """
    conversion_days = (
        read_accounts(spark, source)
        .groupBy(CUSTOMER)
        .agg(collect_set(CONVERSION_DATE).alias("days"))
    )
    converts_within_week = f"exists(days, d -> datediff(d, {LOG_DAY}) BETWEEN 0 AND 7)"
    return (
        build_daily_touches(read_channel_log(spark, source))
        .join(conversion_days, CUSTOMER, "left")
        .groupBy(cohort_month(LOG_DAY).alias("log_month"), CHANNEL)
        .agg(
            expr("count(*) AS customer_days"),
            expr(f"count_if(array_contains(days, {LOG_DAY})) AS same_day"),
            expr(f"count_if({converts_within_week}) AS within_7_days"),
            expr("count_if(days IS NULL) AS never_converted"),
        )
        .selectExpr("*", "100 * within_7_days / customer_days AS conversion_pct")
    )


def time_to_conversion(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the cumulative conversion rate by first-touch channel and days since first touch.

    Uses the Kaplan-Meier estimator: prospects who have not converted by ``run_date`` are
    right-censored. Customers who held a card before their first event are excluded. The result
    has one row per channel and duration with at least one conversion.
    """
    first_touches = (
        filter_joinable_events(read_channel_log(spark, source))
        .filter(col(LOG_DAY) <= run_date)
        .groupBy(CUSTOMER)
        .agg(expr(f"min(struct({LOG_DAY}, {_TOUCH_SORT_KEY})) AS first"))
        .select(CUSTOMER, f"first.{LOG_DAY}", f"first.{CHANNEL}")
    )
    conversions = read_accounts(spark, source).filter(col(CONVERSION_DATE) <= run_date)
    first_conversions = conversions.groupBy(CUSTOMER).agg(
        F.min(CONVERSION_DATE).alias(CONVERSION_DATE)
    )
    wait_days = datediff(coalesce(CONVERSION_DATE, lit(run_date)), LOG_DAY)
    wait_window = f"PARTITION BY {CHANNEL} ORDER BY wait_days"
    survival_prob = product(expr("1 - conversions / at_risk")).over(
        Window.partitionBy(CHANNEL).orderBy("wait_days")
    )
    return (
        first_touches.join(first_conversions, CUSTOMER, "left")
        .groupBy(CHANNEL, wait_days.alias("wait_days"))
        .agg(count("*").alias("leaving"), count(CONVERSION_DATE).alias("conversions"))
        .selectExpr(
            CHANNEL,
            "wait_days",
            f"sum(leaving) OVER ({wait_window} DESC) at_risk",
            "conversions",
        )
        .filter("wait_days >= 0 AND conversions > 0")
        .withColumn("converted_pct", 100 * (1 - survival_prob))
    )
