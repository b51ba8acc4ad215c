"""Batch ingestion of the raw feeds, quarantining records that fail schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.marts import policy_by_channel
from cohortlens.sources.feeds import (
    accepted,
    parse_account_lines,
    parse_channel_messages,
    rejected,
    with_status,
)
from cohortlens.sources.readers import Source, read_table
from cohortlens.sources.schemas import ACCOUNT_LINES, ACCOUNTS, CHANNEL_MESSAGES
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import cached, resolve_output_folder


def load_account_lines(lines: DataFrame, accounts: Table, quarantine: Table) -> None:
    """Append new lines to the accounts table if valid, or to the quarantine table otherwise.

    Lines whose ``line_id`` is already in either table are skipped. The load is therefore
    idempotent, even after a failure between the two writes.
    """
    for table in (accounts, quarantine):
        if table.latest():
            lines = lines.join(table.read(), "line_id", "left_anti")
    with cached(parse_account_lines(lines)) as parsed:
        accounts.append(accepted(parsed).select(*ACCOUNTS.names, "line_id"))
        quarantine.append(rejected(parsed).select(*ACCOUNT_LINES.names, "status"))


def ingest_account_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the text exports, and return every loaded line with its status and typed values."""
    output_dir = resolve_output_folder(spark, target)
    accounts = Table(spark, f"{output_dir}/accounts")
    quarantine = Table(spark, f"{output_dir}/rejected_lines")
    load_account_lines(read_table(spark, source, "account_lines"), accounts, quarantine)
    loaded = with_status(accounts.read(), quarantine.read())
    return loaded.select("line_id", "status", *ACCOUNTS.names)


def raw_feeds_to_channel_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the policy-by-channel mart directly from export lines and queue messages.

    A redelivered message cannot change a day's latest event, so only the small set of rejected
    messages is shuffled for deduplication.
    """
    output_dir = resolve_output_folder(spark, target)
    rules = read_table(spark, source, "policy_rules")
    with (
        cached(
            parse_account_lines(read_table(spark, source, "account_lines"))
        ) as lines,
        cached(
            parse_channel_messages(read_table(spark, source, "channel_messages"))
        ) as messages,
    ):
        rejected_lines = rejected(lines).select(*ACCOUNT_LINES.names, "status")
        rejected_messages = (
            rejected(messages).select(*CHANNEL_MESSAGES.names, "status").distinct()
        )
        Table(spark, f"{output_dir}/rejected_lines").replace(rejected_lines)
        Table(spark, f"{output_dir}/rejected_messages").replace(rejected_messages)
        tables = {
            "accounts": accepted(lines),
            "channel_log": accepted(messages),
            "policy_rules": rules,
        }
        return policy_by_channel(spark, tables, f"{output_dir}/marts")
