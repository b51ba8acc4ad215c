"""Tests for failure recovery, restarts and reruns of the daily refresh job."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from cohortlens.audits.reconciliation import reconcile
from cohortlens.plans import publish, refresh
from cohortlens.plans.marts import (
    CHANNEL_BY_PAIR,
    MARTS,
    SEGMENT_SUMMARY,
    rebuild_mart,
    write_mart,
)
from cohortlens.plans.refresh import RefreshJob, refresh_marts
from cohortlens.plans.revisions import incremental_mart_refresh, revise_marts
from cohortlens.sources.readers import read_table
from cohortlens.sources.schemas import SchemaError
from tests.support import (
    account,
    assert_same_rows,
    with_read_counter,
    run_sql,
    values,
    write_source,
)

YESTERDAY = date(2026, 5, 19)
TODAY = date(2026, 5, 20)


@pytest.fixture(scope="module")
def one_account(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("one"), accounts=[account(day="2025-06-01")]
    )


@pytest.fixture(scope="module")
def two_accounts(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("two"), accounts=[account(1), account(2)]
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def run_with_a_failing_mart(job, source, rebuild=False):
    def failing_write_mart(df, location, mart, **kwargs):
        if mart is CHANNEL_BY_PAIR:
            df = df.withColumn("cl", expr("if(cl > 0, raise_error('disk full'), cl)"))
        write_mart(df, location, mart, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(refresh, "write_mart", failing_write_mart)
        job.run(source, rebuild)


def test_failed_run_publishes_nothing_and_resumes(
    spark, one_account, two_accounts, tmp_path
):
    target = str(tmp_path)
    yesterday_report = values(refresh_marts(spark, one_account, target, YESTERDAY))
    snapshot_mtimes = get_file_mtimes(tmp_path / "snapshot")

    run_with_a_failing_mart(RefreshJob(spark, target, TODAY), two_accounts)
    assert get_file_mtimes(tmp_path / "snapshot") == snapshot_mtimes
    with pytest.raises(publish.MixedRunsError):
        publish.read_marts(spark, f"{target}/marts")
    stale_df = reconcile(spark, two_accounts, f"{target}/marts").filter("NOT balanced")
    assert values(stale_df, "mart", "safra", "expected_cl", "max_cl") == [
        ("channel_by_pair", "2025-04", 2, 0),
        ("channel_by_pair", "2025-06", 0, 1),
    ]

    completed_mart_mtimes = get_file_mtimes(tmp_path / "marts" / "policy_summary")
    restarted_job = RefreshJob(spark, target, TODAY)
    restarted_job.run(two_accounts)
    assert (
        get_file_mtimes(tmp_path / "marts" / "policy_summary") == completed_mart_mtimes
    )
    assert values(
        restarted_job.report(), "mart", "built_in_attempt", "published_in_attempt"
    ) == sorted((mart.name, 2 if mart is CHANNEL_BY_PAIR else 1, 2) for mart in MARTS)
    snapshot_df = publish.read_snapshot(spark, f"{target}/snapshot")
    assert values(snapshot_df.select("cl").distinct()) == [(None,), (2,)]

    final_mtimes = get_file_mtimes(tmp_path)
    refresh_marts(spark, one_account, target, TODAY)
    assert (
        values(refresh_marts(spark, two_accounts, target, YESTERDAY))
        == yesterday_report
    )
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_restart_does_not_reread_source_rows(spark, messy, tmp_path):
    RefreshJob(spark, str(tmp_path), TODAY).build(messy, [SEGMENT_SUMMARY])
    tables = {"policy_rules": read_table(spark, messy, "policy_rules")}
    tables["accounts"], accounts_read = with_read_counter(
        read_table(spark, messy, "accounts")
    )
    tables["channel_log"], events_read = with_read_counter(
        read_table(spark, messy, "channel_log")
    )
    restarted_job = RefreshJob(spark, str(tmp_path), TODAY)
    restarted_job.build(tables, [CHANNEL_BY_PAIR])
    assert (accounts_read.value, events_read.value) == (0, 0)
    stored_df = restarted_job.tables[CHANNEL_BY_PAIR].read()
    assert_same_rows(stored_df, run_sql(messy, "{{channel_by_pair}}"))
    with pytest.raises(SchemaError, match="dt_congrats"):
        restarted_job.run(
            tables | {"channel_log": tables["channel_log"].drop("dt_congrats")}
        )


def test_run_with_no_completed_marts_restarts_from_scratch(
    spark, one_account, two_accounts, tmp_path
):
    def failing_write_mart(*_args, **_kwargs):
        raise OSError("stopped on purpose")

    job = RefreshJob(spark, str(tmp_path), TODAY)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(refresh, "write_mart", failing_write_mart)
        job.build(one_account, [SEGMENT_SUMMARY])
    job.build(two_accounts, [SEGMENT_SUMMARY])
    assert values(job.tables[SEGMENT_SUMMARY].read(), "cl") == [(2,)]


def test_failed_rebuild_of_completed_date_resumes(
    spark, one_account, two_accounts, tmp_path
):
    job = RefreshJob(spark, str(tmp_path), TODAY)
    job.run(one_account)
    run_with_a_failing_mart(job, two_accounts, rebuild=True)
    job.run(two_accounts)
    totals = dict(values(job.report(), "mart", "cl_total"))
    assert (totals["segment_summary"], totals["channel_by_pair"]) == (2, 20)


def test_rejects_marts_built_separately_from_different_sources(
    spark, one_account, two_accounts, tmp_path
):
    for mart in MARTS:
        source = one_account if mart is SEGMENT_SUMMARY else two_accounts
        rebuild_mart(spark, source, str(tmp_path), mart)
    with pytest.raises(publish.MixedRunsError):
        publish.read_marts(spark, str(tmp_path))
    with pytest.raises(publish.MixedRunsError):
        revise_marts(spark, two_accounts, str(tmp_path))


def test_completed_target_with_diverged_marts_requires_rebuild(
    spark, one_account, tmp_path
):
    report = values(refresh_marts(spark, one_account, str(tmp_path)))
    incremental_mart_refresh(spark, one_account, f"{tmp_path}/marts")
    with pytest.raises(publish.MixedRunsError, match="--rebuild"):
        refresh_marts(spark, one_account, str(tmp_path))
    assert (
        values(refresh_marts(spark, one_account, str(tmp_path), rebuild=True)) == report
    )


def test_source_schemas_are_validated_before_any_write(spark, one_account, tmp_path):
    tables = {
        t: read_table(spark, one_account, t) for t in ("accounts", "policy_rules")
    }
    tables["channel_log"] = read_table(spark, one_account, "channel_log").drop(
        "dt_congrats"
    )
    with pytest.raises(SchemaError, match="dt_congrats"):
        refresh_marts(spark, tables, str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_empty_marts_are_reported_as_zeros(spark, empty):
    report_df = refresh_marts(spark, empty)
    assert values(report_df, "mart_rows", "cl_total", "entries") == [(0, 0, 0)] * 7
