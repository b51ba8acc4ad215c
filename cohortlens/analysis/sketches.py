"""Approximate reports that use bounded-size sketches where exact results need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from cohortlens.functions.cohorts import cohort_month
from cohortlens.operators.attribution import (
    filter_joinable_events,
    fill_missing_channel,
)
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.prepare import with_utilization
from cohortlens.operators.skew import join_small, repartition_by_keys
from cohortlens.plans.base import load_base
from cohortlens.portfolio import CHANNEL, COHORT, CUSTOMER, LOG_DAY, SEGMENT, SPEND
from cohortlens.sources.readers import Source, read_channel_log
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import checkpointed, resolve_output_folder

# HyperLogLog sketches have 2^14 registers, for a standard error of about 0.8%.
HLL_PRECISION = 14

# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 90, 99)

# Pre-aggregate input partitions into salt buckets so that no single task merges all their sketches.
MERGE_SALT_BUCKETS = 256

# The channel self-join is split into tiles with roughly this many channels per side.
CHANNELS_PER_TILE = 128


def build_daily_sketches(channel_log: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL sketch of customers per day and channel."""
    return (
        filter_joinable_events(channel_log)
        .groupBy(LOG_DAY, CHANNEL)
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(CUSTOMER, HLL_PRECISION).alias("audience"),
        )
    )


def estimate_channel_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated customers per channel, by month and overall (``all``)."""
    return (
        daily_sketches.withColumn(
            "period", explode(array(cohort_month(LOG_DAY), lit("all")))
        )
        .groupBy(CHANNEL, "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("customers"),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the daily audience sketches and estimate each channel's reach from the stored table."""
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, target)}/daily_audiences"
    )
    sketch_table.replace(build_daily_sketches(read_channel_log(spark, source)))
    return estimate_channel_reach(sketch_table.read())


def approx_channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    The self-join runs on one sketch per channel rather than on customer rows. Each pair is one
    output row, and fixed-size tiles let parallelism scale with the number of pairs.
    """
    channel_sketches = (
        fill_missing_channel(read_channel_log(spark, source))
        .filter(f"{CUSTOMER} IS NOT NULL")
        .withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy(CHANNEL, "lane")
        .agg(hll_sketch_agg(CUSTOMER, HLL_PRECISION).alias("audience"))
        .groupBy(CHANNEL)
        .agg(hll_union_agg("audience").alias("audience"))
        .selectExpr(
            f"struct({CHANNEL}, hll_sketch_estimate(audience) AS size, audience) AS one"
        )
        .transform(checkpointed)
    )
    union_size = "greatest(a.size, b.size, hll_sketch_estimate(hll_union(a.audience, b.audience)))"
    return build_channel_pairs(channel_sketches).selectExpr(
        f"least(a.{CHANNEL}, b.{CHANNEL}) AS canal_a",
        f"greatest(a.{CHANNEL}, b.{CHANNEL}) AS canal_b",
        f"least(a.size + b.size, {union_size}) AS either_customers",
        "a.size + b.size - either_customers AS shared_customers",
    )


def build_channel_pairs(channels: DataFrame) -> DataFrame:
    """Return each unordered pair of ``one`` structs once, as ``a`` and ``b``, with its tile keys."""
    num_blocks = max(1, math.ceil(channels.count() / CHANNELS_PER_TILE))
    block_id = f"pmod(hash(one.{CHANNEL}), {num_blocks})"
    tile_keys = ["low", "high"]
    left = channels.selectExpr(
        "one AS a",
        f"{block_id} AS low",
        f"explode(sequence({block_id}, {num_blocks - 1})) AS high",
    )
    right = channels.selectExpr(
        "one AS b", f"{block_id} AS high", f"explode(sequence(0, {block_id})) low"
    )
    pairs = repartition_by_keys(left, tile_keys).join(
        repartition_by_keys(right, tile_keys), tile_keys
    )
    return pairs.filter(f"low < high OR a.{CHANNEL} < b.{CHANNEL}")


def approx_heavy_customers(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters with more than ``share`` of log events, such as shared or automated logins.

    A heavy hitter must exceed that share in at least one salt bucket, so it ranks near the top of
    that bucket's frequent-items sketch. Exact counts are then computed only for these candidates.
    """
    events = (
        read_channel_log(spark, source)
        .select(CUSTOMER)
        .filter(f"{CUSTOMER} IS NOT NULL")
    )
    top_k = math.ceil(2 / share)
    bucket_stats = checkpointed(
        events.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("lane")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k({CUSTOMER}, {top_k}, {8 * top_k}) AS frequent"),
        )
    )
    total_events = bucket_stats.agg(F.sum("events")).first()[0] or 0
    candidates = (
        bucket_stats.selectExpr("events", "inline(frequent)")
        .filter(f"count >= events * {share / 2}D")
        .selectExpr(f"item AS {CUSTOMER}")
        .distinct()
    )
    return (
        join_small(events, candidates, [CUSTOMER])
        .groupBy(CUSTOMER)
        .agg(count("*").alias("estimated_events"))
        .filter(col("estimated_events") > share * total_events)
        .withColumn("total_events", lit(total_events).cast("bigint"))
    )


def approx_utilization_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate utilization percentiles per cohort, segment and horizon."""
    percentile_args = (
        f"array({', '.join(f'{p / 100}D' for p in PERCENTILES)}), {QUANTILE_ACCURACY}"
    )
    quantiles = (
        with_utilization(load_base(spark, source))
        .groupBy(COHORT, SEGMENT)
        .agg(
            *(expr(f"count(pct_d{n}) AS n{n}") for n in SPEND),
            *(
                expr(f"percentile_approx(pct_d{n}, {percentile_args}) AS q{n}")
                for n in SPEND
            ),
        )
    )
    return (
        explode_variants(
            quantiles,
            ["horizon_days", "observed", "q"],
            [(n, f"n{n}", f"q{n}") for n in SPEND],
        )
        .filter("observed > 0")
        .selectExpr(
            COHORT,
            SEGMENT,
            "horizon_days",
            "observed",
            *(f"q[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)),
        )
    )
