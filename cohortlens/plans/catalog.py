"""Publish the seven marts to the catalog so that SQL clients can query them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cohortlens.operators.attribution import build_daily_touches
from cohortlens.operators.prepare import (
    filter_eligible_accounts,
    filter_eligible_events,
)
from cohortlens.operators.skew import HotKeys, find_hot_keys
from cohortlens.plans.marts import MARTS, mart_table, register_marts
from cohortlens.plans.refresh import store_marts
from cohortlens.plans.revisions import revise_marts
from cohortlens.portfolio import ACCOUNT_KEY, COHORT
from cohortlens.sources.readers import (
    NamedTables,
    Source,
    read_accounts,
    read_channel_log,
)
from cohortlens.sources.workspace import cached, checkpointed, resolve_output_folder


def publish_catalog_marts(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    accounts_table: str | None = None,
    log_table: str | None = None,
) -> DataFrame:
    """Publish the marts as ``<database>.<mart>``, apply revisions, and return control totals.

    The totals are queried through the catalog before and after the revisions. Accounts and the
    channel log are read from the fully qualified table names, if given, and everything else from
    ``source``. The marts are stored under the database location. If ``database`` is omitted, a new
    one is created.
    """
    source = NamedTables({"accounts": accounts_table, "channel_log": log_table}, source)
    database = database or f"cohortlens_{uuid.uuid4().hex}"
    is_new = not spark.catalog.databaseExists(database)
    db_location = (
        resolve_output_folder(spark)
        if is_new
        else spark.catalog.getDatabase(database).locationUri
    )
    location = f"{db_location}/cohortlens-marts"

    # Both stages attribute channels from these touches. Spark matches the cached plan in each
    # stage, so the log is read, shuffled and aggregated only once.
    touches = build_daily_touches(
        filter_eligible_events(read_channel_log(spark, source))
    )
    # The revision stage joins a subset of these accounts on the same key, so detect hot keys once.
    hot_keys = HotKeys(
        find_hot_keys(
            filter_eligible_accounts(read_accounts(spark, source)), ACCOUNT_KEY
        )
    )
    with cached(touches, StorageLevel.DISK_ONLY):
        store_marts(spark, source, location, hot_keys=hot_keys, by_cohort=True)
        if is_new:
            spark.sql(
                "CREATE DATABASE IDENTIFIER(:name) LOCATION :home",
                {"name": database, "home": db_location},
            )
        register_marts(spark, location, database)
        initial_totals = compute_control_totals(spark, database, "initial")
        revise_marts(spark, source, location, hot_keys=hot_keys)
    for mart in MARTS:
        mart_table(spark, location, mart).expire(keep=1)
    return initial_totals.union(compute_control_totals(spark, database, "revised"))


def compute_control_totals(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Materialize row counts and sums per mart and cohort from the current catalog tables."""
    mart_dfs = (
        spark.table(f"{database}.{mart.name}").selectExpr(
            f"'{mart.name}' AS mart", COHORT, "cl", "d30", "over30"
        )
        for mart in MARTS
    )
    decimal_sums = (
        f"double(sum(CAST({m} AS DECIMAL(38, 2)))) AS {m}_total"
        for m in ("d30", "over30")
    )
    return checkpointed(
        reduce(DataFrame.union, mart_dfs)
        .groupBy(lit(stage).alias("stage"), "mart", COHORT)
        .agg(
            *map(expr, ["count(*) AS mart_rows", "sum(cl) AS cl_total", *decimal_sums])
        )
    )
