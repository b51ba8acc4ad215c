"""Tests for revision merges, account history and incremental mart refreshes."""

from datetime import datetime

import pytest

from cohortlens.operators.revisions import get_accounts_as_of, apply_revisions
from cohortlens.plans import revisions
from cohortlens.plans.marts import (
    POLICY_BY_CHANNEL,
    POLICY_BY_DIMENSION,
    mart_table,
    rebuild_mart,
)
from cohortlens.sources.readers import read_accounts, read_revisions, read_table
from cohortlens.sources.store import Table
from tests.support import (
    account,
    assert_same_rows,
    with_read_counter,
    make_revision,
    values,
    write_source,
)

KEY_AND_LIMIT = ("cus_cust_id", "ccard_global_limit_amt_lc")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("source"),
        accounts=[
            *[account(1), account(None)] * 2,
            account(2, "2025-05-05"),
            account(3, "2025-06-06"),
        ],
        account_revisions=[
            make_revision(9, "2026-06-01", account(1, limit=900)),
            *[make_revision(4, "2026-06-02", account(1, limit=400))] * 2,
            make_revision(3, "2026-06-02", account(1, limit=300)),
            make_revision(5, "2026-06-03", account(2, "2025-05-05"), deleted=True),
            make_revision(6, "2026-06-03", account(8), deleted=True),
            make_revision(7, "2026-06-03", account(4, "2025-07-07", limit=700)),
            make_revision(8, "2026-06-03", account(None, "2025-06-06")),
        ],
    )


def test_latest_revision_replaces_all_rows_for_key(spark, source, tmp_path):
    merged_df = revisions.merge_revisions(spark, source, str(tmp_path))
    assert values(merged_df, *KEY_AND_LIMIT, "revision_id") == [
        *[(None, 100, None)] * 2,
        (1, 400, 4),
        (3, 100, None),
        (4, 700, 7),
    ]
    assert values(
        Table(spark, f"{tmp_path}/rejected_revisions").read(), "revision_id"
    ) == [(8,)]
    reapplied_df = apply_revisions(
        merged_df.drop("revision_id"), read_revisions(spark, source)
    )
    assert_same_rows(reapplied_df, merged_df)


def test_history_supports_point_in_time_queries(spark, source):
    history_df = revisions.account_history(spark, source)
    assert_same_rows(
        get_accounts_as_of(history_df, datetime(2026, 5, 31)),
        read_accounts(spark, source),
    )
    first_revision_df = get_accounts_as_of(history_df, datetime(2026, 6, 1)).filter(
        "cus_cust_id = 1"
    )
    assert values(first_revision_df, *KEY_AND_LIMIT) == [(1, 900)]
    merged_df = revisions.merge_revisions(spark, source).drop("revision_id")
    assert_same_rows(get_accounts_as_of(history_df, datetime(2027, 1, 1)), merged_df)


def test_only_affected_cohorts_are_rewritten(spark, source, tmp_path):
    mart_df = revisions.incremental_mart_refresh(spark, source, str(tmp_path))
    assert values(mart_df.select("safra", "cl", "rebuilt").distinct()) == [
        ("2025-04", 3, True),
        ("2025-06", 1, False),
        ("2025-07", 1, True),
    ]
    assert_same_rows(
        revisions.incremental_mart_refresh(spark, source, str(tmp_path)), mart_df
    )
    latest_version, _, first_version = mart_table(
        spark, str(tmp_path), POLICY_BY_DIMENSION
    ).versions()
    assert latest_version.parts["2025-06"] == first_version.parts["2025-06"]
    assert "2025-05" in first_version.parts.keys() - latest_version.parts.keys()


def test_revised_mart_matches_full_rebuild(spark, messy, tmp_path):
    rebuild_mart(spark, messy, str(tmp_path), POLICY_BY_CHANNEL)
    revisions.revise_marts(spark, messy, str(tmp_path), [POLICY_BY_CHANNEL])
    merged_tables = {
        table: read_table(spark, messy, table)
        for table in ("channel_log", "policy_rules")
    }
    merged_tables["accounts"] = revisions.merge_revisions(spark, messy)
    stored_df = mart_table(spark, str(tmp_path), POLICY_BY_CHANNEL).read()
    assert_same_rows(stored_df, POLICY_BY_CHANNEL.from_source(spark, merged_tables))


def test_revise_marts_scans_accounts_once_to_probe_and_once_to_merge(
    spark, source, tmp_path
):
    rebuild_mart(spark, source, str(tmp_path), POLICY_BY_CHANNEL)
    other_table_names = ("channel_log", "policy_rules", "account_revisions")
    tables = {table: read_table(spark, source, table) for table in other_table_names}
    accounts_df = read_accounts(spark, source)
    tables["accounts"], rows_read = with_read_counter(accounts_df)
    revisions.revise_marts(spark, tables, str(tmp_path), [POLICY_BY_CHANNEL])
    assert rows_read.value == 2 * accounts_df.count()
    stored_df = mart_table(spark, str(tmp_path), POLICY_BY_CHANNEL).read()
    assert values(stored_df, "safra", "cl") == [
        ("2025-04", 3),
        ("2025-06", 1),
        ("2025-07", 1),
    ]
