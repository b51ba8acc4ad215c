"""The account-level base dataset from which every mart is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.prepare import enrich_accounts, with_utilization
from cohortlens.operators.skew import HotKeys
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    CHANNEL,
    COHORT,
    DEBT,
    LIMIT,
    OVERDUE,
    POLICY,
    SEGMENT,
    SPEND,
)
from cohortlens.sources.readers import (
    Source,
    read_accounts,
    read_channel_log,
    read_rules,
)


def load_base(
    spark: SparkSession,
    source: Source,
    *,
    policy: bool = False,
    channel: bool = False,
    drop_copies: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Load and enrich accounts, reading the policy rules and channel log only when requested.

    ``drop_copies`` deduplicates source rows that are identical in every column. ``hot_keys``
    is passed to :func:`enrich_accounts`.
    """
    accounts = read_accounts(spark, source)
    return enrich_accounts(
        accounts.distinct() if drop_copies else accounts,
        read_rules(spark, source) if policy else None,
        read_channel_log(spark, source) if channel else None,
        hot_keys=hot_keys,
    )


def prepare_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per eligible account with the marts' grouping columns and measure inputs."""
    return with_utilization(
        load_base(spark, source, policy=True, channel=True)
    ).selectExpr(
        *ACCOUNT_KEY,
        COHORT,
        SEGMENT,
        POLICY,
        CHANNEL,
        *ATTRIBUTES,
        LIMIT,
        *(f"pct_d{horizon}" for horizon in SPEND),
        *DEBT.values(),
        *OVERDUE.values(),
    )
