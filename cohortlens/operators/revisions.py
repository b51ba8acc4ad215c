"""Apply a change log of revisions to the accounts table.

Each revision contains the full new row for one customer and conversion date. Revisions are applied
in order of ``revised_at`` and then ``revision_id``, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cohortlens.functions.cohorts import cohort_month
from cohortlens.operators.ordering import sequence_events, get_latest_per_key
from cohortlens.operators.skew import HotKeys, lookup_join
from cohortlens.portfolio import ACCOUNT_KEY, CONVERSION_DATE, CUSTOMER
from cohortlens.sources.schemas import ACCOUNTS

_HAS_KEY = f"{CUSTOMER} IS NOT NULL AND {CONVERSION_DATE} IS NOT NULL"


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with rows replaced or inserted from ``updates``. Keys must be unique."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Keep accounts or revisions with a non-null customer and conversion date."""
    return df.filter(_HAS_KEY)


def filter_null_keys(df: DataFrame) -> DataFrame:
    """Keep accounts or revisions with a null customer or conversion date."""
    return df.filter(f"NOT ({_HAS_KEY})")


def get_affected_cohorts(revisions: DataFrame) -> list[str]:
    """Return the cohorts of revisions with complete keys. One per month is safe to collect."""
    cohorts = (
        filter_complete_keys(revisions).select(cohort_month(CONVERSION_DATE)).distinct()
    )
    return sorted(cohort for (cohort,) in cohorts.collect())


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each account key."""
    return get_latest_per_key(
        filter_complete_keys(revisions), ACCOUNT_KEY, "revised_at", desc("revision_id")
    )


def apply_revisions(
    accounts: DataFrame, revisions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the accounts with all revisions applied, and each row's source ``revision_id``.

    The latest revision for a key replaces all account rows with that key, or removes them if it
    is a deletion.
    """
    return (
        build_before_after_rows(accounts, revisions, hot_keys)
        .filter("after")
        .drop("before", "after")
    )


def build_before_after_rows(
    accounts: DataFrame, revisions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return original and revised rows, flagged as present ``before`` and ``after`` revision."""
    revised_keys = (
        filter_complete_keys(revisions)
        .selectExpr(*ACCOUNT_KEY, "true AS revised")
        .distinct()
    )
    originals = lookup_join(
        accounts, revised_keys, ACCOUNT_KEY, hot_keys=hot_keys
    ).selectExpr(*ACCOUNTS.names, "true AS before", "revised IS NULL AS after")
    upserts = (
        winning_revisions(revisions)
        .filter("NOT is_deleted")
        .selectExpr(*ACCOUNTS.names, "revision_id", "false AS before", "true AS after")
    )
    return originals.unionByName(upserts, allowMissingColumns=True)


def build_version_history(accounts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with versions valid over ``[valid_from, valid_to)``.

    Original rows are version 0 with a null ``valid_from``. Latest versions have no ``valid_to``.
    """
    valid_revisions = filter_complete_keys(revisions)
    first_revision_times = valid_revisions.groupBy(*ACCOUNT_KEY).agg(
        F.min("revised_at").alias("valid_to")
    )
    originals = lookup_join(accounts, first_revision_times, ACCOUNT_KEY).selectExpr(
        *ACCOUNTS.names, "0 AS version", "valid_to", "false AS is_deleted"
    )
    changes = sequence_events(
        valid_revisions, ACCOUNT_KEY, "revised_at", "revision_id"
    ).selectExpr(
        *ACCOUNTS.names,
        "int(position) AS version",
        "revision_id",
        "revised_at AS valid_from",
        "next_time AS valid_to",
        "is_deleted",
    )
    return changes.unionByName(originals, allowMissingColumns=True)


def get_accounts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the accounts table at the local time ``as_of``."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of}'"
    return history.filter(
        f"NOT is_deleted AND (valid_from IS NULL OR valid_from <= {as_of_sql}) "
        f"AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    ).select(*ACCOUNTS.names)
