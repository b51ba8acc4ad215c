"""Tests for publishing marts to the Spark catalog."""

import pytest
from pyspark.errors import AnalysisException

from cohortlens.operators import skew
from cohortlens.plans.catalog import publish_catalog_marts
from cohortlens.sources.readers import read_table
from tests.support import (
    account,
    assert_same_rows,
    with_read_counter,
    make_revision,
    run_sql,
    values,
    write_source,
)


def test_catalog_reflects_each_stage_and_preserves_other_tables(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        accounts=[account(1, tpv_d30=10)],
        account_revisions=[make_revision(1, "2026-06-01", account(2, tpv_d30=30))],
    )
    spark.sql(f"CREATE DATABASE cards LOCATION '{tmp_path}/cards'")
    spark.read.parquet(f"{source}/accounts.parquet").write.saveAsTable(
        "cards.conversions"
    )
    for _ in range(2):
        totals = publish_catalog_marts(spark, source, "cards", "cards.conversions")
        segment_totals = totals.filter("mart = 'segment_summary'")
        assert values(segment_totals, "stage", "cl_total", "d30_total") == [
            ("initial", 1, 10.0),
            ("revised", 2, 20.0),
        ]
        assert len(list(tmp_path.glob("cards/*/segment_summary/data/*"))) == 1
    assert values(spark.table("cards.segment_summary"), "cl") == [(2,)]
    assert values(spark.table("cards.conversions"), "cus_cust_id") == [(1,)]


def test_missing_source_table_fails_before_any_write(spark, empty):
    with pytest.raises(AnalysisException, match="no_such_log"):
        publish_catalog_marts(spark, empty, "unmade", log_table="no_such_log")
    assert not spark.catalog.databaseExists("unmade")


@pytest.mark.parametrize("has_hot_keys", [False, True])
def test_both_stages_share_one_channel_log_scan(
    spark, messy, monkeypatch, has_hot_keys
):
    if has_hot_keys:
        monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    log_df = read_table(spark, messy, "channel_log")
    counted_df, read_counter = with_read_counter(log_df)
    counted_df.createOrReplaceTempView("counted_log")
    totals = publish_catalog_marts(spark, messy, log_table="counted_log")
    assert_same_rows(totals, run_sql(messy, "{{publish_catalog_marts}}"))
    assert read_counter.value == log_df.count()


def test_both_stages_share_one_accounts_probe(spark, messy):
    accounts_df = read_table(spark, messy, "accounts")
    counted_df, read_counter = with_read_counter(accounts_df)
    counted_df.createOrReplaceTempView("counted_accounts")
    totals = publish_catalog_marts(spark, messy, accounts_table="counted_accounts")
    assert_same_rows(totals, run_sql(messy, "{{publish_catalog_marts}}"))
    assert read_counter.value == 3 * accounts_df.count()
