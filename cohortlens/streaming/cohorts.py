"""Streaming jobs that incrementally maintain cohort aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.prepare import enrich_accounts
from cohortlens.operators.revisions import filter_complete_keys, winning_revisions
from cohortlens.plans.marts import SEGMENT_SUMMARY, mart_table, write_mart
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    COHORT,
    CONVERSION_DATE,
    DEBT,
    LABEL,
    LIMIT,
    OVERDUE,
    SEGMENT,
)
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import cached
from cohortlens.streaming.runner import start
from cohortlens.streaming.upserts import PeriodTable, has_batch

# Total column -> SQL expression for one account's contribution to it.
_TOTAL_EXPRS = {
    "cl": "1L",
    "limit_total": LIMIT,
    "debt_total": f"coalesce({DEBT[3]}, 0)",
    "overdue_total": f"coalesce({OVERDUE[3]}, 0)",
}


def maintain_segment_summary(
    accounts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the main mart, ``segment_summary``, to match a full rebuild from all accounts so far.

    The streaming state holds exact totals per cohort and segment, never rounded values.
    """

    def write_batch(mart: DataFrame, batch_id: int) -> None:
        write_mart(mart, folder, SEGMENT_SUMMARY, batch=batch_id)
        mart_table(mart.sparkSession, folder, SEGMENT_SUMMARY).expire()

    return start(
        SEGMENT_SUMMARY.from_base(enrich_accounts(accounts)),
        folder,
        write_batch,
        every,
        "complete",
    )


def maintain_revised_totals(
    accounts: DataFrame,
    revisions: DataFrame,
    folder: str,
    every: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain ``revised_totals`` (exposure and debt per cohort and segment) from a revision stream.

    ``accounts`` is the initial batch snapshot that the revisions apply to. It is only read on the
    first run.
    """
    _CohortState(accounts.sparkSession, folder, period).open(accounts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _CohortState(batch.sparkSession, folder, period).apply(batch, batch_id)

    columns = [
        "revision_id",
        "revised_at",
        "is_deleted",
        LABEL,
        LIMIT,
        DEBT[3],
        OVERDUE[3],
    ]
    return start(
        filter_complete_keys(revisions).select(*ACCOUNT_KEY, *columns),
        folder,
        write_batch,
        every,
    )


class _CohortState:
    """The stored totals and the two state tables that track each key's contribution to them."""

    def __init__(self, spark: SparkSession, folder: str, period: str) -> None:
        self.totals = Table(spark, f"{folder}/revised_totals")
        self.originals = PeriodTable(
            Table(spark, f"{folder}/original_accounts"), CONVERSION_DATE, period
        )
        revisions_table = Table(spark, f"{folder}/winning_revisions")
        self.winners = PeriodTable(
            revisions_table, CONVERSION_DATE, period, winning_revisions
        )

    def open(self, accounts: DataFrame) -> None:
        """Initialize the state from the accounts snapshot, unless a previous run already did."""
        if self.originals.table.latest() is None:
            self.originals.append(_account_contributions(accounts))
        if self.totals.latest() is None:
            self.totals.replace(_sum_totals(self.originals.table.read()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """For each key in a micro-batch, retract its previous contribution and add the new one.

        The totals are committed first. If the job fails between the two writes, the replayed batch
        is detected by its id in the totals table, and appending its revisions is idempotent.
        """
        if not has_batch(self.totals, batch_id):
            partitions = self.winners.touched(batch)
            keys = batch.select(*ACCOUNT_KEY).distinct()
            with cached(keys), cached(
                self.winners.look_up(keys, partitions, batch)
            ) as prior_revisions:
                newly_revised_keys = keys.join(
                    prior_revisions, list(ACCOUNT_KEY), "left_anti"
                )
                additions = _active_contributions(
                    winning_revisions(prior_revisions.unionByName(batch))
                )
                retractions = (
                    self.originals.look_up(newly_revised_keys, partitions, additions)
                    .unionByName(_active_contributions(prior_revisions))
                    .withColumns({name: -col(name) for name in _TOTAL_EXPRS})
                )
                self.totals.replace(
                    _sum_totals(self.totals.read(), additions, retractions),
                    batch=batch_id,
                )
            self.totals.expire()
        self.winners.append(winning_revisions(batch))


def _account_contributions(accounts: DataFrame) -> DataFrame:
    amount_exprs = (f"{sql} AS {name}" for name, sql in _TOTAL_EXPRS.items())
    return enrich_accounts(accounts).selectExpr(
        *ACCOUNT_KEY, COHORT, SEGMENT, *amount_exprs
    )


def _active_contributions(latest_revisions: DataFrame) -> DataFrame:
    return _account_contributions(latest_revisions.filter("NOT is_deleted"))


def _sum_totals(*dfs: DataFrame) -> DataFrame:
    amount_cols = (name for name in _TOTAL_EXPRS if name != "cl")
    return (
        reduce(
            DataFrame.union, (df.select(COHORT, SEGMENT, *_TOTAL_EXPRS) for df in dfs)
        )
        .groupBy(COHORT, SEGMENT)
        .agg(
            F.sum("cl").alias("cl"),
            *(F.sum(c).cast("decimal(38, 2)").alias(c) for c in amount_cols),
        )
        .filter("cl > 0")
    )
