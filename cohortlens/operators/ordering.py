"""Order-dependent calculations over groups that may be too large for one task.

A window function shuffles each entire group to one task. These operators split a group into
*blocks* of consecutive rows, apply the window within each block, and combine the results across
blocks using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    expr,
    lead,
    row_number,
    spark_partition_id,
)

from cohortlens.operators.skew import find_hot_keys, join_small
from cohortlens.sources.workspace import checkpointed

_BLOCK_COLUMN = "_block"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *tiebreakers: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, ranking nulls last.

    Spark keeps only the top row per key in each input partition before the shuffle, so a hot key
    does not overload a single task.
    """
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last(order_by), *tiebreakers)
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def magnitude_bucket(value_column: str, resolution: float = 1024) -> Column:
    """Return a log-scale block number that is non-decreasing in ``value_column``.

    Values in a block differ by about one part in ``resolution``, so the block count is bounded by
    the range of the data type for any distribution. The result is non-nullable; otherwise a join
    on it would push a null check of the whole expression down into one side's scan.
    """
    magnitude = f"signum({value_column}) * log1p(abs(double({value_column})))"
    return expr(f"coalesce(floor({magnitude} * {resolution}), 0)")


def with_running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Add ``<count>_before``, the sum over a key's smaller values, and ``<count>_total``.

    ``histogram`` must have one row per non-null key and numeric value.
    """
    blocked = histogram.withColumn(_BLOCK_COLUMN, magnitude_bucket(value_column))
    key_window = Window.partitionBy(*keys)
    offset_window = key_window.orderBy(_BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, 0
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        blocked.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*(F.sum(c).alias(c) for c in count_columns))
        .select(
            *keys,
            _BLOCK_COLUMN,
            *(
                (F.sum(c).over(offset_window) - col(c)).alias(f"_offset_{c}")
                for c in count_columns
            ),
            *(F.sum(c).over(key_window).alias(f"{c}_total") for c in count_columns),
        )
    )
    return (
        blocked.withColumns(
            {f"{c}_before": F.sum(c).over(block_window) - col(c) for c in count_columns}
        )
        .join(offsets, [*keys, _BLOCK_COLUMN])
        .withColumns(
            {f"{c}_before": expr(f"{c}_before + _offset_{c}") for c in count_columns}
        )
        .drop(_BLOCK_COLUMN, *(f"_offset_{c}" for c in count_columns))
    )


def with_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_through``, the inclusive cumulative sum per key, and ``<amount>_total``.

    Unlike :func:`with_running_totals`, this accepts any ``order_by`` without ties and produces
    balanced blocks for any distribution. Keys and amounts must be non-null.
    """
    blocked = _assign_range_blocks(df, *keys, *order_by)
    key_window = Window.partitionBy(*keys)
    block_sums = blocked.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(F.sum(a).alias(a) for a in amounts)
    )
    offsets = block_sums.select(
        *keys,
        _BLOCK_COLUMN,
        *(
            (F.sum(a).over(key_window.orderBy(_BLOCK_COLUMN)) - col(a)).alias(f"_{a}")
            for a in amounts
        ),
        *(F.sum(a).over(key_window).alias(f"{a}_total") for a in amounts),
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    return (
        blocked.join(offsets, [*keys, _BLOCK_COLUMN])
        .withColumns(
            {
                f"{a}_through": F.sum(a).over(block_window) + col(f"_{a}")
                for a in amounts
            }
        )
        .drop(_BLOCK_COLUMN, *(f"_{a}" for a in amounts))
    )


def _assign_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition into blocks, checkpointing because boundaries vary between evaluations."""
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn(_BLOCK_COLUMN, spark_partition_id())
    )


def sequence_events(
    events: DataFrame, keys: Sequence[str], time_column: str, tiebreaker: str
) -> DataFrame:
    """Deduplicate events and add their 1-based ``position`` and ``next_time`` within each key.

    Keys and times must be non-null, and ``time_column`` and ``tiebreaker`` together must uniquely
    order each key's events.
    """
    is_hot = find_hot_keys(events, keys)
    regular_events = events if is_hot is None else events.filter(~is_hot)
    # Repartition by key so that deduplication and the window share one shuffle.
    sequenced = _sequence_with_window(
        regular_events.repartition(*keys).distinct(), keys, time_column, tiebreaker
    )
    if is_hot is None:
        return sequenced
    hot_events = events.filter(is_hot).distinct()
    return sequenced.unionByName(
        _sequence_in_blocks(hot_events, keys, time_column, tiebreaker)
    )


def _sequence_with_window(
    events: DataFrame, keys: Sequence[str], time_column: str, tiebreaker: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_column, tiebreaker)
    return events.withColumns(
        {
            "position": row_number().over(window),
            "next_time": lead(time_column).over(window),
        }
    )


def _sequence_in_blocks(
    events: DataFrame, keys: Sequence[str], time_column: str, tiebreaker: str
) -> DataFrame:
    blocked = _assign_range_blocks(events, *keys, time_column, tiebreaker)
    offset_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    block_boundaries = (
        blocked.groupBy(*keys, _BLOCK_COLUMN)
        .agg(count("*").alias("_size"), F.min(time_column).alias("_start"))
        .select(
            *keys,
            _BLOCK_COLUMN,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_offset"),
            lead("_start").over(offset_window).alias("_next_start"),
        )
    )
    return (
        _sequence_with_window(blocked, [*keys, _BLOCK_COLUMN], time_column, tiebreaker)
        .join(block_boundaries, [*keys, _BLOCK_COLUMN])
        .selectExpr(
            *events.columns,
            "position + _offset AS position",
            "coalesce(next_time, _next_start) AS next_time",
        )
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, block_sizes: DataFrame
) -> DataFrame:
    """Compute the exact ``median`` of a numeric column for each non-null key that has values.

    Spark's built-in median collects all of a group's values in one task. This uses ``block_sizes``,
    the ``count`` of values per key and magnitude ``block``, to locate the one or two blocks that
    contain the median, then runs a distributed sort on only their distinct values. The caller
    supplies the sizes because it can usually compute them as part of an existing scan.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    contains_median = "2 * (before + count) >= total AND 2 * before <= total"
    median_blocks = checkpointed(
        block_sizes.selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY block) - count AS before",
            f"sum(count) OVER ({partition_by}) AS total",
        )
        .filter(contains_median)
        .selectExpr(*keys, "block", "before AS offset", "total")
    )
    blocked = df.filter(f"{value_column} IS NOT NULL").withColumn(
        "block", magnitude_bucket(value_column)
    )
    candidates = join_small(blocked, median_blocks, [*keys, "block"])
    histogram = candidates.groupBy(
        *keys, "block", "offset", "total", value_column
    ).count()
    return (
        with_cumulative_sums(histogram, [*keys, "block"], [value_column], ["count"])
        .selectExpr("*", "offset + count_through - count AS before")
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_column).alias("median"))
    )
