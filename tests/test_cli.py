"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from cohortlens.cli import STREAMS, main
from cohortlens.jobs import JOBS
from cohortlens.plans.publish import read_marts, read_snapshot
from cohortlens.sources.store import Table
from tests.support import (
    account,
    make_event,
    make_revision,
    values,
    write_rows,
    write_source,
)


def run(command):
    return main(command.split())


def test_end_to_end_from_source_tables_to_dashboard(spark, tmp_path, capsys):
    source = write_source(tmp_path / "source", accounts=[account(tpv_d0=25)])
    updated_source = write_source(
        tmp_path / "grown",
        accounts=[account(1), account(2)],
        account_revisions=[make_revision(1, "2026-06-01", account(2))],
    )
    marts_arg = f"--marts {tmp_path}/marts"

    spark.sql("CREATE DATABASE dash")
    run(
        f"refresh --source {source} --target {tmp_path} --run-date 2026-05-20 --database dash"
    )
    assert values(spark.table("dash.policy_summary"), "pol", "d0") == [("BAU-", 25)]
    assert run(f"reconcile --source {source} {marts_arg}") == 0
    assert run(f"reconcile --source {updated_source} {marts_arg}") == 1

    run(f"snapshot {marts_arg} --output {tmp_path}/offline --as-of 2025-04-30")
    assert read_snapshot(spark, f"{tmp_path}/offline").filter("parcial").count() == 1

    run(f"payload {marts_arg} --output {tmp_path}/live --partial 2025-04")
    capsys.readouterr()
    run(f"document --payload {tmp_path}/live")
    [record] = json.loads(capsys.readouterr().out)["pol_data"]
    assert (record["d0"], record["parcial"]) == (25, True)

    run(f"revise --source {updated_source} {marts_arg}")
    assert run(f"reconcile --source {updated_source} {marts_arg}") == 0
    assert len(read_marts(spark, f"{tmp_path}/marts")) == 7
    assert values(spark.table("dash.policy_summary"), "cl") == [(2,)]

    run(
        f"snapshot {marts_arg} --output {tmp_path}/data.json --as-of 2025-04-30 --one-file"
    )
    assert json.loads((tmp_path / "data.json").read_text())["all_safras"] == ["2025-04"]
    capsys.readouterr()
    run(f"unused {tmp_path}/marts/policy_summary --keep 1")
    assert len(capsys.readouterr().out.split()) == 2


def test_source_table_names_can_be_overridden(spark, empty, tmp_path):
    source = write_source(tmp_path, accounts=[account()] * 3)
    spark.read.parquet(f"{source}/accounts.parquet").createOrReplaceTempView(
        "cards_issued"
    )
    source_args = f"--source {empty} --table accounts=cards_issued"
    run(f"run segment_summary {source_args} --output {tmp_path}/out")
    assert values(spark.read.parquet(f"{tmp_path}/out"), "cl") == [(3,)]


def test_job_accepts_parameters_and_writes_output(spark, tmp_path):
    log = [make_event(1, "2025-04-01", None, "app")]
    source = write_source(tmp_path, accounts=[account()], channel_log=log)
    run(
        f"run lookback_attribution --source {source} --set days=9 --output {tmp_path}/out"
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "canal", "lag_days") == [
        ("app", 9)
    ]


@pytest.mark.parametrize(
    ("setting", "message"), [("weeks=1", "has: days"), ("days=x", "like 7")]
)
def test_invalid_parameter_exits_with_helpful_message(setting, message):
    with pytest.raises(SystemExit, match=message):
        run(f"run lookback_attribution --source unread --set {setting}")


def test_live_stream_resumes_from_backfill(spark, tmp_path):
    source = write_source(tmp_path / "source", accounts=[account()] * 5)
    job_dir = tmp_path / "job"
    run(f"run stream_segment_summary --source {source} --target {job_dir}")
    write_rows(
        job_dir / "landing" / "accounts.parquet" / "new", "accounts", [account()]
    )
    run(
        f"stream maintain_segment_summary --landing {job_dir}/landing --target {job_dir}"
    )
    assert values(Table(spark, f"{job_dir}/segment_summary").read(), "cl") == [(6,)]


def test_list_prints_all_jobs_and_streams(capsys):
    run("list")
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        *JOBS,
        *STREAMS,
    ]
