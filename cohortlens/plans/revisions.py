"""Jobs that apply revisions to the accounts and marts, or report their impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct

from cohortlens.functions.cohorts import cohort_month, is_partial_by_calendar
from cohortlens.operators.aggregate import totals
from cohortlens.operators.prepare import enrich_accounts, is_in_cohorts, filter_cohorts
from cohortlens.operators.revisions import (
    apply_revisions,
    build_before_after_rows,
    filter_complete_keys,
    filter_null_keys,
    get_affected_cohorts,
    build_version_history,
)
from cohortlens.operators.skew import HotKeys, find_hot_keys
from cohortlens.plans.late_events import read_log_with_applied_events
from cohortlens.plans.marts import (
    MARTS,
    POLICY_BY_DIMENSION,
    POLICY_SUMMARY,
    Mart,
    get_common_build_id,
    mart_table,
    get_next_run_id,
    replace_cohorts,
    materialize_shared_cells,
    write_mart,
)
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    CHANNEL,
    COHORT,
    CONVERSION_DATE,
    LOG_DAY,
    POLICY,
)
from cohortlens.sources.readers import Source, read_accounts, read_revisions, read_rules
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import checkpointed, resolve_output_folder


def merge_revisions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the accounts with all revisions applied, and quarantine revisions with null keys."""
    folder = resolve_output_folder(spark, target)
    accounts = read_accounts(spark, source)
    revisions = read_revisions(spark, source)
    Table(spark, f"{folder}/rejected_revisions").replace(
        filter_null_keys(revisions).distinct()
    )
    merged_table = Table(spark, f"{folder}/merged_accounts")
    merged_table.replace(apply_revisions(accounts, revisions))
    return merged_table.read()


def account_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every version of each account with its validity interval (SCD Type 2)."""
    history_table = Table(
        spark, f"{resolve_output_folder(spark, target)}/account_history"
    )
    history_table.replace(
        build_version_history(
            read_accounts(spark, source), read_revisions(spark, source)
        )
    )
    return history_table.read()


def policy_summary_as_of(
    spark: SparkSession, source: Source, moment: datetime = datetime(2026, 6, 10)
) -> DataFrame:
    """Return the point-in-time policy summary, applying only revisions up to ``moment``."""
    revisions = read_revisions(spark, source).filter(
        f"revised_at <= TIMESTAMP_NTZ '{moment}'"
    )
    accounts = apply_revisions(read_accounts(spark, source), revisions)
    return POLICY_SUMMARY.from_base(
        enrich_accounts(accounts, read_rules(spark, source))
    )


def revise_marts(
    spark: SparkSession,
    source: Source,
    location: str,
    marts: Sequence[Mart] = MARTS,
    hot_keys: HotKeys | None = None,
) -> list[str]:
    """Rebuild only the mart cohorts affected by revisions, and return those cohorts.

    A missing mart is first built from the unrevised accounts. All marts are written under one new
    run ID, so existing marts must derive from the same full build. Previously applied late events
    are preserved. ``hot_keys`` optionally supplies the precomputed skewed keys of the eligible
    accounts.
    """
    run_id = get_next_run_id(spark, location)
    build_id = get_common_build_id(spark, location, marts) or run_id
    revisions = read_revisions(spark, source)
    affected_cohorts = get_affected_cohorts(revisions)
    group_cols = {group for mart in marts for group in mart.groups}
    accounts = filter_cohorts(read_accounts(spark, source), affected_cohorts)
    # A revised key has at most one row and cannot become hot, so one skew check covers both joins.
    if hot_keys is None:
        hot_keys = HotKeys(find_hot_keys(accounts, ACCOUNT_KEY))
    merged_df = apply_revisions(accounts, revisions, hot_keys)
    rules = read_rules(spark, source) if POLICY in group_cols else None
    log = (
        read_log_with_applied_events(spark, source, location, build_id)
        if CHANNEL in group_cols
        else None
    )
    log_day_filter = is_in_cohorts(LOG_DAY, affected_cohorts)
    base_df = enrich_accounts(
        merged_df, rules, log, log_days=log_day_filter, hot_keys=hot_keys
    )
    cells = materialize_shared_cells(base_df, marts)

    for mart in marts:
        if not mart_table(spark, location, mart).latest():
            write_mart(
                mart.from_source(spark, source),
                location,
                mart,
                by_cohort=True,
                run=build_id,
            )
        rebuilt_df = mart.from_cells(cells)
        replace_cohorts(
            rebuilt_df,
            location,
            mart,
            affected_cohorts,
            run=run_id,
            build=build_id,
            revised=True,
        )
    return affected_cohorts


def incremental_mart_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply revisions to the policy-by-attribute mart and return it with rebuilt rows flagged."""
    location = resolve_output_folder(spark, target)
    affected_cohorts = revise_marts(spark, source, location, [POLICY_BY_DIMENSION])
    mart_df = mart_table(spark, location, POLICY_BY_DIMENSION).read()
    return mart_df.withColumn("rebuilt", col(COHORT).isin(affected_cohorts))


def restatement_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the policy summary rows that the revisions would add, remove or change."""
    revisions = read_revisions(spark, source)
    rules = read_rules(spark, source)
    accounts = filter_cohorts(
        read_accounts(spark, source), get_affected_cohorts(revisions)
    )
    enriched_df = enrich_accounts(build_before_after_rows(accounts, revisions), rules)
    grain = [*POLICY_SUMMARY.grain, "before", "after"]
    cells = checkpointed(totals(enriched_df, grain, POLICY_SUMMARY.measures))
    keys = list(POLICY_SUMMARY.keys)
    measures = sorted(POLICY_SUMMARY.measure_names)

    def summarize_side(side: str) -> DataFrame:
        mart_df = POLICY_SUMMARY.from_cells(cells.filter(side))
        return mart_df.select(*keys, struct(*measures).alias(side))

    changed_measures_sql = ", ".join(
        f"if(before.{m} <=> after.{m}, NULL, '{m}')" for m in measures
    )
    return (
        summarize_side("before")
        .join(summarize_side("after"), keys, "full")
        .filter("NOT (before <=> after)")
        .selectExpr(
            *keys,
            """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
               ELSE 'changed' END AS change""",
            f"if(change = 'changed', concat_ws(',', {changed_measures_sql}), NULL) AS changed_measures",
            *(
                f"{side}.{measure} AS {measure}_{side}"
                for measure in ("cl", "d30", "over30")
                for side in ("before", "after")
            ),
        )
    )


def late_revision_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count revisions per cohort, split by whether the cohort was partial on the revision date."""
    revisions = read_revisions(spark, source)
    accounts = filter_cohorts(
        read_accounts(spark, source), get_affected_cohorts(revisions)
    )
    revision_date = col("revised_at").cast("date")
    key_stats = (
        filter_complete_keys(revisions)
        .select(*ACCOUNT_KEY, "revision_id", "is_deleted", "revised_at")
        .distinct()
        .withColumn(
            "parcial",
            is_partial_by_calendar(cohort_month(CONVERSION_DATE), revision_date),
        )
        .groupBy(*ACCOUNT_KEY, "parcial")
        .agg(
            count("*").alias("revisions"),
            count_if("is_deleted").alias("deletions"),
            F.max(datediff(revision_date, CONVERSION_DATE)).alias("lag_days"),
        )
    )
    existing_keys = accounts.select(*ACCOUNT_KEY, lit(True).alias("known")).distinct()
    return (
        key_stats.join(existing_keys, list(ACCOUNT_KEY), "left")
        .groupBy(cohort_month(CONVERSION_DATE).alias(COHORT), "parcial")
        .agg(
            F.sum("revisions").alias("revisions"),
            F.sum("deletions").alias("deletions"),
            count("*").alias("revised_keys"),
            count_if(col("known").isNull()).alias("new_keys"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
