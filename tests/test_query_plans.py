"""Tests for the physical plan properties that keep the jobs fast at scale."""

import re

import pytest

from cohortlens.operators import skew
from cohortlens.operators.prepare import (
    enrich_accounts,
    is_in_cohorts,
    filter_known_outcome,
)
from cohortlens.plans.base import load_base
from cohortlens.plans.marts import (
    CHANNEL_BY_PAIR,
    MARTS,
    POLICY_BY_CHANNEL,
    POLICY_SUMMARY,
    SEGMENT_SUMMARY,
    materialize_shared_cells,
    aggregate_cells,
)
from cohortlens.sources.readers import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_scans_each_table_once_with_predicate_pushdown(spark, sample, plan, mart):
    plan_text = plan(mart.from_source(spark, sample))
    assert parse_plan_operators(plan_text).count("Scan") == 1 + ("canal" in mart.groups)
    assert "GreaterThanOrEqual(fecha_conversao,2025-04-01)" in plan_text
    assert "GreaterThan(ccard_global_limit_amt_lc,0.00)" in plan_text
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan_text
    )


def test_all_marts_share_one_scan_of_each_table(spark, sample, plan):
    cells_df = aggregate_cells(
        load_base(spark, sample, policy=True, channel=True), MARTS
    )
    assert parse_plan_operators(plan(cells_df)).count("Scan") == 2


def test_shared_cells_are_partitioned_by_cohort_and_segment(spark, messy):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cells_df = materialize_shared_cells(
        load_base(session, messy, policy=True, channel=True), MARTS
    )
    partitions_df = cells_df.selectExpr(
        "safra", "segmento", "spark_partition_id() AS task"
    ).distinct()
    assert partitions_df.select("task").distinct().count() > 1
    assert partitions_df.count() == partitions_df.drop("task").distinct().count()


def test_segment_summary_shuffles_once_and_prunes_columns(spark, sample, plan):
    plan_text = plan(SEGMENT_SUMMARY.from_source(spark, sample))
    assert parse_plan_operators(plan_text).count("Exchange") == 1
    assert not re.search("cus_cust_id|nise_tag|tpv_pix|deuda_mob1", plan_text)


def test_log_is_reduced_before_shuffle_and_pairs_explode_after_aggregation(
    spark, sample, plan
):
    plan_text = plan(CHANNEL_BY_PAIR.from_source(spark, sample))
    assert "GreaterThanOrEqual(data_aquisicao,2025-04-01)" in plan_text
    assert "row_number(), 1, Partial" in plan_text
    assert parse_plan_operators(plan_text).index(
        "HashAggregate"
    ) < parse_plan_operators(plan_text).index("Generate")


def test_log_date_filter_is_pushed_down(spark, sample, plan):
    accounts_df, log_df = (
        read_table(spark, sample, table) for table in ("accounts", "channel_log")
    )
    date_filter = is_in_cohorts("data_aquisicao", ["2026-01", "2025-11"])
    plan_text = plan(enrich_accounts(accounts_df, log=log_df, log_days=date_filter))
    assert "GreaterThanOrEqual(data_aquisicao,2025-11-01)" in plan_text


def test_each_rule_is_evaluated_once(spark, sample, plan):
    assert plan(POLICY_SUMMARY.from_source(spark, sample)).count(r"9A(?!\w)") == 1


@pytest.fixture(params=["probed", "declared"])
def skewed(request, spark, monkeypatch):
    """Return a session with auto-broadcast disabled and customer 7 in `messy` as a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if request.param == "declared":
        session.conf.set(f"{skew.HOT_KEYS_SETTING}cus_cust_id", "7")
    else:
        monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    return session


def test_skew_join_adds_no_shuffle_and_preserves_predicate_pushdown(
    skewed, messy, plan
):
    plan_text = plan(
        filter_known_outcome(load_base(skewed, messy, policy=True, channel=True))
    )
    assert parse_plan_operators(plan_text).count("BroadcastHashJoin") == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan_text)
    assert [
        ("dt_congrats" in columns, "grupo_especial" in columns)
        for columns in shuffle_inputs
    ] == [
        (False, False),
        (True, False),
    ]
    scans = re.findall("PushedFilters.*fecha_conversao.*", plan_text)
    assert ["IsNotNull(deuda_over30_mob3)" in scan for scan in scans] == [True, True]


def test_accounts_without_policy_are_filtered_before_join(skewed, messy, plan):
    plan_text = plan(POLICY_BY_CHANNEL.from_source(skewed, messy))
    assert plan_text.index("isnotnull(politica") < plan_text.index(") Exchange\n")


def test_bucketed_sources_are_joined_without_shuffle(spark, sample, plan):
    spark.sql("CREATE DATABASE bucketed")
    for table, date_column in {
        "accounts": "fecha_conversao",
        "channel_log": "data_aquisicao",
    }.items():
        writer = read_table(spark, sample, table).write.bucketBy(
            4, "cus_cust_id", date_column
        )
        writer.saveAsTable(f"bucketed.{table}")
    tables = {
        t: spark.table(f"bucketed.{t}").hint("merge")
        for t in ("accounts", "channel_log")
    }
    operators = parse_plan_operators(plan(load_base(spark, tables, channel=True)))
    assert "SortMergeJoin" in operators
    assert "Exchange" not in operators
