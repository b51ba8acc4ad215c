"""Incrementally update the stored channel marts with late-arriving log events."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cohortlens.operators.breakdown import DIMENSION_COLUMNS, PAIR_COLUMNS
from cohortlens.operators.prepare import (
    filter_eligible_accounts,
    enrich_accounts,
    filter_cohorts,
)
from cohortlens.operators.revisions import apply_revisions, get_affected_cohorts
from cohortlens.operators.skew import join_small
from cohortlens.plans.marts import (
    MARTS,
    POLICY_BY_CHANNEL,
    get_common_build_id,
    mart_table,
    read_mart,
    replace_cohorts,
    aggregate_cells,
)
from cohortlens.plans.refresh import store_marts
from cohortlens.portfolio import ACCOUNT_KEY, CHANNEL, COHORT, CUSTOMER, LOG_DAY
from cohortlens.sources.readers import (
    Source,
    read_accounts,
    read_channel_log,
    read_revisions,
    read_rules,
    read_table,
)
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import checkpointed, resolve_output_folder

CHANNEL_MARTS = tuple(mart for mart in MARTS if CHANNEL in mart.groups)


def apply_late_events(
    spark: SparkSession, source: Source, location: str, before: datetime | None = None
) -> list[str]:
    """Apply the new loads of ``late_channel_events``, and return the cohorts that were rebuilt.

    Loads at or after ``before`` are deferred to a later update. Missing marts are built first. The
    ``applied_loads`` table is written last, so an interrupted update can safely be retried. That
    table is scoped to one full build of the marts: after a rebuild, every load is treated as new.
    Revisions already applied to the marts are preserved.
    """
    tables = {mart: mart_table(spark, location, mart) for mart in CHANNEL_MARTS}
    if not all(table.latest() for table in tables.values()):
        store_marts(spark, source, location, CHANNEL_MARTS, by_cohort=True)
    build = get_common_build_id(spark, location, CHANNEL_MARTS)
    loads_table = _applied_loads_table(spark, location)
    notes_by_mart = {mart: table.current().notes for mart, table in tables.items()}
    lineage = {
        "build": build,
        "revised": any(notes.get("revised") for notes in notes_by_mart.values()),
    }
    prev_version = loads_table.latest(build=build)

    late_events = read_table(spark, source, "late_channel_events")
    events_in_scope = (
        late_events.filter(f"loaded_at < TIMESTAMP_NTZ '{before}'")
        if before
        else late_events
    )
    applied_loads = (
        loads_table.read(version=prev_version)
        if prev_version
        else late_events.select("loaded_at").limit(0)
    )
    loads = checkpointed(
        events_in_scope.select("loaded_at").union(applied_loads).distinct()
    )
    new_events = join_small(
        events_in_scope, applied_loads, ["loaded_at"], "left_anti"
    ).select(CUSTOMER, LOG_DAY)
    new_keys = checkpointed(new_events.toDF(*ACCOUNT_KEY).distinct())

    accounts = filter_cohorts(
        read_accounts(spark, source), get_affected_cohorts(new_keys)
    )
    if lineage["revised"]:
        accounts = apply_revisions(accounts, read_revisions(spark, source))
    affected_cohorts = get_affected_cohorts(
        join_small(
            filter_eligible_accounts(accounts), new_keys, ACCOUNT_KEY, "left_semi"
        )
    )
    if affected_cohorts:
        log = filter_cohorts(
            _union_late_events(spark, source, loads), affected_cohorts, LOG_DAY
        )
        base = enrich_accounts(
            filter_cohorts(accounts, affected_cohorts), read_rules(spark, source), log
        )
        cells = checkpointed(aggregate_cells(base, CHANNEL_MARTS))
        # Keep the existing run ID: the other marts do not depend on channel and remain consistent.
        for mart, notes in notes_by_mart.items():
            rebuilt_df = mart.from_cells(cells)
            replace_cohorts(
                rebuilt_df,
                location,
                mart,
                affected_cohorts,
                run=notes["run"],
                **lineage,
            )

    update_id = prev_version.notes["update"] + 1 if prev_version else 1
    last_update = (
        prev_version.notes["last_update"] if prev_version else {}
    ) | dict.fromkeys(affected_cohorts, update_id)
    loads_table.replace(loads, build=build, update=update_id, last_update=last_update)
    return affected_cohorts


def read_log_with_applied_events(
    spark: SparkSession, source: Source, location: str, build: int
) -> DataFrame:
    """Read the channel log, including the late events already applied to the given build."""
    loads_table = _applied_loads_table(spark, location)
    if version := loads_table.latest(build=build):
        return _union_late_events(spark, source, loads_table.read(version=version))
    return read_channel_log(spark, source)


def incremental_channel_mart_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    split: datetime = datetime(2026, 6, 1),
) -> DataFrame:
    """Apply the late events loaded before ``split``, then the rest, and return the channel marts.

    ``last_update`` is the ID of the last update that rebuilt the row's cohort, or 0 if none did.
    """
    location = resolve_output_folder(spark, target)
    for before in (split, None):
        apply_late_events(spark, source, location, before)

    column_mapping = dict(zip(DIMENSION_COLUMNS, PAIR_COLUMNS, strict=False))
    mart_dfs = (
        read_mart(spark, location, m)
        .withColumnsRenamed(column_mapping)
        .withColumn("mart", lit(m.name))
        for m in CHANNEL_MARTS
    )
    updates = (
        _applied_loads_table(spark, location).current().notes["last_update"].items()
    )
    last_update = coalesce(*(when(col(COHORT) == c, n) for c, n in updates), lit(0))
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), mart_dfs
    ).select(
        "mart",
        *POLICY_BY_CHANNEL.groups,
        *PAIR_COLUMNS,
        *POLICY_BY_CHANNEL.measure_names,
        last_update.alias("last_update"),
    )


def _union_late_events(
    spark: SparkSession, source: Source, loads: DataFrame
) -> DataFrame:
    log = read_channel_log(spark, source)
    late_events = read_table(spark, source, "late_channel_events")
    return log.union(
        join_small(late_events, loads, ["loaded_at"], "left_semi").select(*log.columns)
    )


def _applied_loads_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, f"{location}/applied_loads")
