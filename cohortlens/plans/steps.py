"""Intermediate steps of the mart build, exposed as standalone DataFrames.

Use these to debug a published metric by inspecting the output of each step, from the raw rows
through to a single family of measures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.functions import measures
from cohortlens.functions.cohorts import (
    cohort_month,
    is_partial_by_calendar,
    is_partial_by_list,
)
from cohortlens.functions.rules import classify_segment
from cohortlens.operators import breakdown, prepare
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.attribution import attribute_channel, build_daily_touches
from cohortlens.operators.nesting import decimals_to_double
from cohortlens.plans.base import load_base
from cohortlens.plans.marts import POLICY_BY_PAIR
from cohortlens.plans.publish import PARTIAL_COHORTS
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    COHORT,
    CONVERSION_DATE,
    DEBT,
    INSTANT_SPEND,
    LABEL,
    LIMIT,
    RUN_DATE,
    SEGMENT,
    SPEND,
)
from cohortlens.sources.readers import (
    Source,
    read_accounts,
    read_channel_log,
    read_rules,
)


def eligible_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source rows that belong to a cohort."""
    return prepare.filter_eligible_accounts(read_accounts(spark, source))


def account_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort of each source row."""
    return read_accounts(spark, source).select(
        *ACCOUNT_KEY, cohort_month(CONVERSION_DATE).alias(COHORT)
    )


def account_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the label and card segment of each source row."""
    segment = classify_segment(col(LABEL)).alias(SEGMENT)
    return read_accounts(spark, source).select(*ACCOUNT_KEY, LABEL, segment)


def account_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the label and policy of each source row; the policy is null if no rule matches."""
    labels_df = read_accounts(spark, source).select(*ACCOUNT_KEY, LABEL)
    return prepare.with_policy(labels_df, read_rules(spark, source))


def classified_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the label and policy of each source row that has a policy."""
    return prepare.drop_unclassified(account_policies(spark, source))


def account_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attributes of each source row, with missing values filled as in the reports."""
    return prepare.fill_dimensions(
        read_accounts(spark, source).select(*ACCOUNT_KEY, *ATTRIBUTES)
    )


def account_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the utilization of each source row at every horizon."""
    utilization_df = prepare.with_utilization(read_accounts(spark, source))
    return utilization_df.select(
        *ACCOUNT_KEY, *(f"pct_d{horizon}" for horizon in SPEND)
    )


def customer_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the channel log to one event per customer and day."""
    return build_daily_touches(read_channel_log(spark, source))


def account_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the acquisition channel of each source row."""
    conversions = read_accounts(spark, source).select(*ACCOUNT_KEY)
    return attribute_channel(conversions, read_channel_log(spark, source))


def account_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each source row into five rows, one per attribute."""
    return breakdown.unpivot_dimensions(account_attributes(spark, source))


def account_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each source row into ten rows, one per attribute pair."""
    return breakdown.expand_dimension_pairs(account_attributes(spark, source))


def mirrored_policy_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the policy-by-pair mart with each attribute pair in both orders."""
    mart_df = POLICY_BY_PAIR.from_source(spark, source)
    return breakdown.mirror_pairs(mart_df, POLICY_BY_PAIR.slice_columns)


def _summarize_by_cohort(
    spark: SparkSession, source: Source, *extra_measures: measures.Measure
) -> DataFrame:
    return summarize(
        load_base(spark, source), [COHORT], [measures.CLIENTS, *extra_measures]
    )


def cohort_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's account count, total limit, and month-three debt and overdue debt."""
    limit_total = measures.money_total("limit_total", LIMIT)
    return _summarize_by_cohort(
        spark, source, limit_total, measures.DEBT_TOTAL, measures.OVERDUE_TOTAL
    )


def cohort_exposure_for_export(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's exposure cast to double, for tools without a decimal type."""
    return decimals_to_double(cohort_exposure(spark, source))


def cohort_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's mean utilization at every horizon."""
    return _summarize_by_cohort(
        spark, source, *(measures.mean_utilization(f"d{n}", n) for n in SPEND)
    )


def cohort_heavy_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's share of heavy users at every horizon."""
    shares = (
        measures.threshold_share(f"u{n}", measures.heavy_by_rounded_ratio(n))
        for n in SPEND
    )
    return _summarize_by_cohort(spark, source, *shares)


def cohort_payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's share of spend made through instant payments."""
    shares = (measures.payment_share(f"pix{n}", n) for n in INSTANT_SPEND)
    return _summarize_by_cohort(spark, source, *shares)


def cohort_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's delinquency rate at every month on book."""
    return _summarize_by_cohort(
        spark, source, *(measures.delinquency_rate(f"mob{m}", m) for m in DEBT)
    )


def cohorts_partial_on_date(
    spark: SparkSession, source: Source, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each cohort's size and whether a snapshot on ``as_of`` would flag it as partial."""
    is_partial = is_partial_by_calendar(col(COHORT), as_of)
    return _summarize_by_cohort(spark, source).withColumn("parcial", is_partial)


def cohorts_declared_partial(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's size and whether the live dashboard flags it as partial."""
    is_partial = is_partial_by_list(col(COHORT), PARTIAL_COHORTS)
    return _summarize_by_cohort(spark, source).withColumn("parcial", is_partial)
