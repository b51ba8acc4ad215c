"""Dashboard views of the marts: flat records, and sorted arrays grouped by drill-down key.

Each array has one element per attribute value, value pair, channel or cohort, so its size does
not grow with the number of accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from cohortlens.functions.cohorts import is_partial_by_calendar
from cohortlens.operators.breakdown import mirror_pairs
from cohortlens.operators.nesting import nest_cells
from cohortlens.operators.revisions import upsert
from cohortlens.plans.marts import (
    CHANNEL_BY_DIMENSION,
    CHANNEL_BY_PAIR,
    POLICY_BY_CHANNEL,
    POLICY_BY_DIMENSION,
    POLICY_BY_PAIR,
    POLICY_SUMMARY,
    SEGMENT_SUMMARY,
    Mart,
)
from cohortlens.portfolio import CHANNEL, COHORT, LOG_CHANNEL, POLICY, SEGMENT
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed

# Dimension name used when the channel is listed alongside the customer attributes.
CHANNEL_DIMENSION = LOG_CHANNEL.upper()


def _view_key(mart: Mart) -> tuple[str, ...]:
    """Return the columns of a mart's drill-down key, in the dashboard's lookup order.

    Only one column is free text, so keys stay unique even if it contains the separator.
    """
    return (
        (SEGMENT, POLICY, COHORT)
        if POLICY in mart.groups
        else (CHANNEL, COHORT, SEGMENT)
    )


def build_record_view(policy_mart: DataFrame, is_partial: Column) -> DataFrame:
    """Return the policy summary as numbered records.

    ``is_partial`` is a predicate on the cohort column. The mart has at most one row per month,
    segment and rule, so an unpartitioned window is safe.
    """
    position = row_number().over(Window.orderBy(*POLICY_SUMMARY.keys)) - 1
    return policy_mart.withColumns({"pos": position, "parcial": is_partial}).selectExpr(
        "seg AS s",
        "pol AS p",
        f"{COHORT} AS sf",
        "pos",
        *POLICY_SUMMARY.measure_names,
        "parcial",
    )


def build_dimension_view(mart_df: DataFrame, mart: Mart) -> DataFrame:
    """Nest a by-attribute mart into one array of records per drill-down key and attribute."""
    keys = {"view_key": _view_key(mart), "dim_nome": ["dim_nome"]}
    return nest_cells(mart_df, keys, ["dim_val AS val", *mart.measure_names], "records")


def build_pair_view(mart_df: DataFrame, mart: Mart) -> DataFrame:
    """Nest a by-pair mart into one array of tuples per drill-down key and ordered attribute pair."""
    name1, value1, name2, value2 = mart.slice_columns
    keys = {"view_key": _view_key(mart), "pair_key": [name1, name2]}
    fields = [f"{value1} AS val1", f"{value2} AS val2", *mart.measure_names]
    return nest_cells(mirror_pairs(mart_df, mart.slice_columns), keys, fields, "tuples")


def build_channel_view(mart_df: DataFrame) -> DataFrame:
    """Nest the policy-by-channel mart into one array of channel records per drill-down key."""
    fields = [f"{CHANNEL} AS val", *POLICY_BY_CHANNEL.measure_names]
    return nest_cells(
        mart_df, {"view_key": _view_key(POLICY_BY_CHANNEL)}, fields, "records"
    )


def build_segment_view(mart_df: DataFrame) -> DataFrame:
    """Nest the segment summary mart into one array of cohorts per segment."""
    return nest_cells(
        mart_df,
        {SEGMENT: [SEGMENT]},
        [COHORT, *SEGMENT_SUMMARY.measure_names],
        "cohorts",
    )


def with_channel_dimension(
    dimension_view: DataFrame, channel_view: DataFrame
) -> DataFrame:
    """Upsert a channel view into a dimension view as an additional attribute."""
    updates_df = channel_view.withColumn("dim_nome", lit(CHANNEL_DIMENSION))
    return upsert(dimension_view, updates_df, ["view_key", "dim_nome"])


def build_cohort_list(policy_mart: DataFrame) -> DataFrame:
    """Return the distinct cohorts of the policy summary, numbered from 0 in ascending order."""
    position = row_number().over(Window.orderBy(COHORT)) - 1
    return policy_mart.select(COHORT).distinct().withColumn("pos", position)


def policy_records(
    spark: SparkSession, source: Source, as_of: date = date(2026, 1, 14)
) -> DataFrame:
    """Return the dashboard's policy records, flagging cohorts that are partial on ``as_of``."""
    is_partial = is_partial_by_calendar(col(COHORT), as_of)
    return build_record_view(POLICY_SUMMARY.from_source(spark, source), is_partial)


def nest_policy_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return attribute records for drill-down by segment, policy and cohort."""
    return build_dimension_view(
        POLICY_BY_DIMENSION.from_source(spark, source), POLICY_BY_DIMENSION
    )


def nest_policy_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return attribute-pair tuples by segment, policy and cohort, with each pair in both orders."""
    return build_pair_view(POLICY_BY_PAIR.from_source(spark, source), POLICY_BY_PAIR)


def nest_policy_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return channel records for drill-down by segment, policy and cohort."""
    return build_channel_view(POLICY_BY_CHANNEL.from_source(spark, source))


def nest_channel_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return attribute records for drill-down by channel, cohort and segment."""
    return build_dimension_view(
        CHANNEL_BY_DIMENSION.from_source(spark, source), CHANNEL_BY_DIMENSION
    )


def nest_channel_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return attribute-pair tuples by channel, cohort and segment, with each pair in both orders."""
    return build_pair_view(CHANNEL_BY_PAIR.from_source(spark, source), CHANNEL_BY_PAIR)


def nest_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's cohort series, used for the dashboard's KPIs and curves."""
    return build_segment_view(SEGMENT_SUMMARY.from_source(spark, source))


def overlay_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the policy drill-down with the acquisition channel as a sixth attribute."""
    channel_view = checkpointed(nest_policy_channels(spark, source))
    return with_channel_dimension(nest_policy_dimensions(spark, source), channel_view)


def distinct_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohorts available in the dashboard, with their sort positions."""
    return build_cohort_list(POLICY_SUMMARY.from_source(spark, source))
