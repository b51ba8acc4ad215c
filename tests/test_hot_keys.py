"""Compare skew-aware operators with plain joins and windows when one key has a third of the rows."""

import pytest
from pyspark.sql.functions import expr, lit, median, spark_partition_id
from cohortlens.operators import skew
from cohortlens.operators.ordering import (
    sequence_events,
    with_cumulative_sums,
    compute_exact_medians,
    magnitude_bucket,
    with_running_totals,
)
from tests.support import assert_same_rows, values


def assert_equal_in_spark(actual, expected):
    actual = actual.select(*expected.columns)
    assert actual.exceptAll(expected).isEmpty()
    assert actual.count() == expected.count()


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id div 4 END AS key"
    )
    return spark.range(240_000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(1, 60_000, 2).selectExpr("id AS key", "id * 10 AS found")


def test_detects_hot_keys_including_null(spark, rows):
    is_hot = skew.find_hot_keys(rows, ["key"])
    skewed_df = rows.filter(is_hot | skew.has_null_key(["key"]))
    assert skew.find_hot_keys(rows.filter("NOT key <=> 7"), ["key"]) is not None
    assert values(skewed_df.select("key").distinct()) == [(None,), (7,)]
    assert skew.find_hot_keys(rows, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skewed_join_matches_plain_join(rows, lookup, how):
    joined = skew.lookup_join(rows, lookup, ["key"], how)
    assert_equal_in_spark(joined, rows.join(lookup, "key", how))


def test_detects_hot_keys_from_precomputed_counts(rows):
    key_counts = rows.groupBy("key").count()
    is_hot = skew.find_hot_keys(key_counts, ["key"], "count")
    assert values(key_counts.filter(is_hot), "key") == [(7,)]
    assert (
        skew.find_hot_keys(key_counts.filter("key IS NULL"), ["key"], "count")
        is not None
    )
    assert skew.find_hot_keys(key_counts.filter("key != 7"), ["key"], "count") is None
    joined = skew.lookup_join(rows, key_counts, ["key"], count="count")
    assert_equal_in_spark(joined, rows.join(key_counts, "key", "left"))


def test_duplicate_hot_key_rows_are_spread_across_partitions(rows, lookup):
    joined = skew.lookup_join(rows.select("key"), lookup.hint("merge"), ["key"])
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    rows.sparkSession.conf.set(conf_key, "false")
    try:
        per_partition = joined.groupBy(spark_partition_id()).agg(
            expr("count_if(key = 7) AS copies")
        )
        hot_row_counts = [count for (count,) in values(per_partition, "copies")]
    finally:
        rows.sparkSession.conf.unset(conf_key)
    assert max(hot_row_counts) <= 0.51 * sum(hot_row_counts)


def test_lookup_is_broadcast_only_within_size_limits(rows, lookup, monkeypatch, capsys):
    assert not skew.is_broadcastable(lookup.withColumn("note", lit("x" * 2_000)))
    rows = rows.filter("key != 7")
    for max_rows, expect_broadcast in [(30_000, True), (29_999, False)]:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
        joined = skew.join_small(rows, lookup, ["key"])
        joined.explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
        assert_equal_in_spark(joined, rows.join(lookup, "key"))


def test_hot_key_events_are_sequenced_across_blocks(rows):
    events = rows.dropna().selectExpr(
        "*", "if(id % 2 = 0, 500, hash(id) % 1000) AS time"
    )
    window = "OVER (PARTITION BY key ORDER BY time, id)"
    expected = events.selectExpr(
        "*", f"row_number() {window} AS position", f"lead(time) {window} AS next_time"
    )
    assert_equal_in_spark(sequence_events(events, ["key"], "time", "id"), expected)


def test_running_totals_match_plain_window(spark):
    histogram = spark.range(-9_000, 9_000).selectExpr(
        "id % 2 AS key",
        "CAST(id * abs(id) / 100 AS DECIMAL(18, 2)) AS value",
        "abs(id) % 5 AS n",
    )
    expected = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY key ORDER BY value) - n AS n_before",
        "sum(n) OVER (PARTITION BY key) AS n_total",
    )
    assert_equal_in_spark(
        with_running_totals(histogram, ["key"], "value", ["n"]), expected
    )


def test_blockwise_cumulative_sums_match_plain_window(rows):
    df = rows.dropna().selectExpr(
        "least(key, 9) AS key", "string(id) AS name", "id % 7 AS n"
    )
    expected = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY key ORDER BY name) AS n_through",
        "sum(n) OVER (PARTITION BY key) AS n_total",
    )
    assert_equal_in_spark(with_cumulative_sums(df, ["key"], ["name"], ["n"]), expected)


def test_exact_medians_match_builtin_median(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 0, int(sqrt(id))) AS key",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN id % 3 ELSE 1 + hash(id) / 1e12 END AS value",
    )
    expected = df.groupBy("key").agg(median("value").alias("median")).dropna()
    block_counts = (
        df.dropna().groupBy("key", magnitude_bucket("value").alias("block")).count()
    )
    assert_same_rows(
        compute_exact_medians(df, ["key"], "value", block_counts),
        expected,
        tolerance=1e-15,
    )
