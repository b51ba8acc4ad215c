"""Readers for the source tables.

Every job takes a *source*, which is one of:

* a folder containing ``<table>.parquet`` for each table, as a single file or a folder of files;
* ``"catalog:<database>"``, for tables registered in the session catalog;
* a mapping from table name to DataFrame, for other formats or data prepared elsewhere;
* :class:`NamedTables`, for tables registered in the catalog under different names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions.rules import PolicyRule
from cohortlens.sources.schemas import conform_to_schema


@dataclass(frozen=True)
class NamedTables:
    """Fully qualified catalog ``names`` for some tables, with ``others`` as the fallback source."""

    names: Mapping[str, str | None]
    others: Source


Source = str | Mapping[str, DataFrame] | NamedTables

CATALOG_PREFIX = "catalog:"

# Rules are hand-written configuration that is inlined into the query plan.
MAX_RULES = 5_000
MAX_RULES_SETTING = "spark.cohortlens.maxRules"


def parquet_path(source: Source, table: str) -> str | None:
    """Return the table's Parquet path, or None if the source is not a folder."""
    if isinstance(source, (Mapping, NamedTables)) or str(source).startswith(
        CATALOG_PREFIX
    ):
        return None
    return f"{source}/{table}.parquet"


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table and conform it to its declared schema."""
    if path := parquet_path(source, table):
        df = spark.read.parquet(path)
    elif isinstance(source, Mapping):
        df = source[table]
    elif isinstance(source, NamedTables):
        full_name = source.names.get(table)
        df = (
            spark.read.table(full_name)
            if full_name
            else read_table(spark, source.others, table)
        )
    else:
        df = spark.read.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return conform_to_schema(df, table)


def read_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the accounts table of card conversions."""
    return read_table(spark, source, "accounts")


def read_channel_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read the log of acquisition events."""
    return read_table(spark, source, "channel_log")


def read_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the change records for the accounts table."""
    return read_table(spark, source, "account_revisions")


def read_rules(
    spark: SparkSession, source: Source, table: str = "policy_rules"
) -> list[PolicyRule]:
    """Collect a rule table to the driver, sorted in evaluation order."""
    max_rules = int(spark.conf.get(MAX_RULES_SETTING, str(MAX_RULES)))
    rows = read_table(spark, source, table).take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"{table} holds more than {max_rules} rules; see {MAX_RULES_SETTING}"
        )
    return sorted(PolicyRule(*row) for row in rows)


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals via Arrow, so reading it needs no Python worker."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [list(values) for values in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, schema.names), schema)
