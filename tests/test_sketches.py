"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest

from cohortlens.analysis import sketches
from cohortlens.sources.readers import read_channel_log
from tests.support import assert_same_rows, collect_records, run_sql, values

FILLED_LOG_SQL = """(SELECT *, coalesce(flag_canal_aquisicao_simp, 'N/D') AS canal FROM channel_log
                WHERE cus_cust_id IS NOT NULL)"""


@pytest.fixture(params=["large", "messy"])
def source(request, data_dir, messy):
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def exact(source, sql):
    return sorted(tuple(row.values()) for row in collect_records(run_sql(source, sql)))


def test_reach_is_within_five_percent(spark, source):
    exact_rows = exact(
        source,
        f"""SELECT canal, period, count(*), count(DISTINCT cus_cust_id)
            FROM {FILLED_LOG_SQL}, unnest([strftime(data_aquisicao, '%Y-%m'), 'all']) p(period)
            WHERE data_aquisicao IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=1)) for row in exact_rows
    ]
    assert values(sketches.approx_distinct_customers(spark, source)) == expected


def test_daily_sketches_merge_across_batches(spark, messy):
    log_df = read_channel_log(spark, messy)
    timestamped_df = log_df.filter("dt_congrats IS NOT NULL")
    null_timestamp_df = log_df.filter("dt_congrats IS NULL")
    merged_df = sketches.build_daily_sketches(timestamped_df).union(
        sketches.build_daily_sketches(null_timestamp_df)
    )
    single_batch_df = sketches.approx_distinct_customers(spark, messy)
    assert_same_rows(sketches.estimate_channel_reach(merged_df), single_batch_df)


def test_overlap_error_is_within_five_percent_of_union(spark, source):
    audiences = exact(
        source, f"SELECT canal, list(cus_cust_id) FROM {FILLED_LOG_SQL} GROUP BY ALL"
    )
    customers = {channel: set(customer_ids) for channel, customer_ids in audiences}
    actual = values(sketches.approx_channel_overlap(spark, source))
    assert [row[:2] for row in actual] == [
        (a, b) for a in customers for b in customers if a < b
    ]
    for a, b, approx_union, approx_intersection in actual:
        exact_union = len(customers[a] | customers[b])
        assert 0 <= approx_intersection <= approx_union
        assert abs(approx_union - exact_union) <= 0.05 * exact_union
        assert (
            abs(approx_intersection - len(customers[a] & customers[b]))
            <= 0.05 * exact_union
        )


@pytest.mark.parametrize(("channels", "tiles"), [(100, 1), (1_000, 36)])
def test_pair_tile_count_scales_with_channel_count(spark, channels, tiles):
    pairs_df = sketches.build_channel_pairs(
        spark.range(channels).selectExpr("struct(id AS canal) AS one")
    )
    count_exprs = [
        "count(*)",
        "count(DISTINCT array_sort(array(a, b)))",
        "count(DISTINCT low, high)",
    ]
    assert values(pairs_df.selectExpr(*count_exprs)) == [
        (*[channels * (channels - 1) // 2] * 2, tiles)
    ]


@pytest.mark.parametrize("layout", ["as stored", "by customer"])
def test_heavy_hitters_are_found_regardless_of_partitioning(spark, source, layout):
    log_df = read_channel_log(spark, source)
    if layout == "by customer":
        log_df = log_df.repartitionByRange(13, "cus_cust_id", "dt_congrats")
    expected = exact(
        source,
        f"""SELECT cus_cust_id, count(*) AS n, (sum(n) OVER ())::BIGINT AS total FROM {FILLED_LOG_SQL}
            GROUP BY cus_cust_id QUALIFY n > 0.002 * total""",
    )
    assert (
        values(sketches.approx_heavy_customers(spark, {"channel_log": log_df}))
        == expected
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    exact_rows = exact(
        source,
        """SELECT safra, segmento, horizon_days, list_sort(list(spend / credit * 100))
           FROM ({{horizon_spend}}) WHERE spend IS NOT NULL GROUP BY ALL""",
    )
    actual = values(sketches.approx_utilization_quantiles(spark, source))
    for row, (*key, sorted_values) in zip(actual, exact_rows, strict=True):
        n = len(sorted_values)
        assert row[:4] == (*key, n)
        for percentile, estimate in zip(sketches.PERCENTILES, row[4:], strict=True):
            min_rank = max(math.floor((percentile - 0.5) * n / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * n / 100) + 1, n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
