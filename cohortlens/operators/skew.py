"""Skew-resistant joins for tables where one key, such as a shared login, has a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from cohortlens.sources.workspace import checkpointed

# Approximate row count at which a key is hot, and the sample fraction used to estimate it.
HOT_KEY_ROWS = 20_000
PROBE_FRACTION = 0.001

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Config prefix: append a column name to declare that column's hot values and skip sampling.
HOT_KEYS_SETTING = "spark.cohortlens.hotKeys."

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class HotKeys(NamedTuple):
    """A precomputed :func:`find_hot_keys` result, which lets a join skip hot key detection."""

    test: Column | None


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate for rows with a null in any join key, which can never match."""
    return reduce(or_, map(isnull, keys))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], count: str | None = None
) -> Column | None:
    """Return a predicate for keys with too many rows for one task, or None if there are none.

    Rows with a null key are counted together as one key, which the predicate does not match. The
    key columns are scanned unless the session config declares the first key column's hot values.
    The result only affects how rows are routed, never the join output.

    If per-key row counts are already available, pass that table and name its ``count`` column.
    """
    first_key = col(keys[0])
    key_type = rows.schema[keys[0]].dataType
    if (
        configured := rows.sparkSession.conf.get(HOT_KEYS_SETTING + keys[0], None)
    ) is not None:
        return first_key.isin(
            [lit(value).cast(key_type) for value in configured.split(",") if value]
        )

    key_hash = when(~has_null_key(keys), xxhash64(*keys))
    # A filter on an integer key can be pushed down to the scan; a filter on a hash cannot.
    int_key = first_key if isinstance(key_type, IntegralType) else lit(0)
    weight = col(count) if count else lit(1 / PROBE_FRACTION)
    keys_df = rows.select(
        key_hash.alias("key"), int_key.alias("number"), weight.alias("rows")
    )
    top_keys = (
        (keys_df if count else keys_df.sample(fraction=PROBE_FRACTION, seed=0))
        .groupBy("key")
        .agg(F.min("number").alias("number"), F.sum("rows").alias("rows"))
        .filter(col("rows") >= HOT_KEY_ROWS)
        .orderBy(desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    non_null = [row for row in top_keys if row.key is not None]
    return int_key.isin([r.number for r in non_null]) & xxhash64(*keys).isin(
        [r.key for r in non_null]
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with unique keys and matching key types.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Adaptive query execution (AQE)
    cannot split a skewed join when the other side comes directly from an aggregation, as lookups
    do. Rows with a hot or null key therefore bypass the shuffle and are broadcast-joined to the few
    lookup rows they can match. The rest use a regular join, reusing any partitioning or bucketing.

    If ``lookup`` was aggregated from ``rows``, ``count`` can name its per-key row count column,
    which must also cover the null key. Passing either ``count`` or ``hot_keys`` avoids scanning
    ``rows`` for hot keys.
    """
    if hot_keys is not None:
        is_hot = hot_keys.test
    else:
        is_hot = (
            find_hot_keys(lookup, keys, count) if count else find_hot_keys(rows, keys)
        )
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    is_skewed = has_null_key(keys) | is_hot
    hot_lookup = checkpointed(lookup.filter(is_hot))
    skewed_df = rows.filter(is_skewed).join(
        broadcast(hot_lookup) if is_broadcastable(hot_lookup) else hot_lookup,
        list(keys),
        how,
    )
    return (
        rows.filter(~is_skewed)
        .join(lookup.filter(~is_hot), list(keys), how)
        .unionByName(skewed_df)
    )


def join_small(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Broadcast-join a lookup table if it is small enough, else fall back to :func:`lookup_join`.

    The size check evaluates ``lookup``, so it should be checkpointed. When it is broadcast,
    ``rows`` is not shuffled.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how, count, hot_keys)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the row count and estimated size in bytes are within the broadcast limits."""
    var_width_cols = [
        rows[i]
        for i, f in enumerate(rows.schema)
        if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    var_width_bytes = octet_length(
        concat_ws("", *(column.cast("string") for column in var_width_cols))
    )
    count, total_bytes = rows.agg(
        F.count("*"), F.sum(var_width_bytes + 8 * len(rows.columns))
    ).first()
    return count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of an expensive per-row step.

    The partition count is explicit because AQE sizes tasks by input bytes and would otherwise
    coalesce them into very few partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
