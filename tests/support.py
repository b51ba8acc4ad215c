"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cohortlens.definitions import expand
from cohortlens.portfolio import AMOUNTS, CONVERSION_DATE, CUSTOMER, LABEL, LIMIT
from cohortlens.sources.schemas import SCHEMAS

Record = dict[str, Any]

RULES = [
    (1, "equals", "BAU-", "BAU-"),
    (2, "word", "8A", "SELLERS"),
    (3, "like", "OPEN%", "OPEN"),
]


def account(
    customer: int | None = 1,
    day: str | None = "2025-04-10",
    label: str | None = "BAU-",
    limit: float | str | None = 100,
    **columns: Any,
) -> Record:
    """Build an account row. Columns with no value or default are written as null."""
    row = {
        CUSTOMER: customer,
        CONVERSION_DATE: day and date.fromisoformat(day),
        LABEL: label,
    }
    for name, value in {LIMIT: limit, **columns}.items():
        row[name] = (
            Decimal(str(value)) if name in AMOUNTS and value is not None else value
        )
    return row


def make_event(
    customer: int | None, day: str | None, time: str | None, channel: str | None
) -> tuple:
    """Build a channel log row. If ``time`` has no date part, ``day`` is used."""
    if time and "-" not in time:
        time = f"{day} {time}"
    return (
        customer,
        day and date.fromisoformat(day),
        time and datetime.fromisoformat(time),
        channel,
    )


def make_revision(
    revision_id: int, at: str, row: Record, deleted: bool = False
) -> Record:
    """Build a revision record from an account row."""
    return row | {
        "revision_id": revision_id,
        "revised_at": datetime.fromisoformat(at),
        "is_deleted": deleted,
    }


def write_rows(path: Path, table: str, rows: Iterable[Record | Sequence[Any]]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = SCHEMAS[table]
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_source(folder: Path, **tables: Iterable[Record | Sequence[Any]]) -> str:
    """Write all source tables. Rule tables default to ``RULES``; the others default to empty."""
    for table in SCHEMAS:
        rows = tables.get(table, RULES if table.endswith("_rules") else [])
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    """Expand named definitions in ``sql`` and run it in DuckDB against a source folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        return pa.table(connection.sql(expand(sql)))


def reference_accounts_pdf(source: str) -> pd.DataFrame:
    """Return the enriched accounts computed by DuckDB, with amounts cast to double."""
    amount_dtypes = dict.fromkeys([*AMOUNTS, "credit"], float)
    return run_sql(source, "{{cohort_accounts}}").to_pandas().astype(amount_dtypes)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator[int]]:
    """Return a pass-through DataFrame and an accumulator counting the rows all later jobs read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def collect_records(data: DataFrame | pa.Table) -> list[Record]:
    """Collect a DataFrame or Arrow table as a list of dictionaries."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (tuple(row.values()) for row in collect_records(df.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        from_arrow_schema(t.schema, prefer_timestamp_ntz=True) for t in tables
    )
    assert actual_schema.simpleString() == expected_schema.simpleString()
    assert tables[0].num_rows == tables[1].num_rows

    float_cols = [
        field.name for field in tables[0].schema if pa.types.is_floating(field.type)
    ]
    other_cols = [name for name in tables[0].column_names if name not in float_cols]

    def sort_key(row: Record) -> tuple:
        rounded = [
            math.inf if row[n] is None else float(f"{row[n]:.7g}") for n in float_cols
        ]
        return repr([row[name] for name in other_cols]), rounded

    for actual_row, expected_row in zip(
        *(sorted(t.to_pylist(), key=sort_key) for t in tables), strict=True
    ):
        for name in float_cols:
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name],
                expected_row[name],
                rel_tol=tolerance,
                abs_tol=tolerance / 100,
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[..., Any]
) -> Iterator[Callable[..., Any]]:
    """Submit ``compute`` for each selected test that uses the calling fixture, and yield a getter.

    Small jobs are dominated by single-threaded query planning, so several run concurrently. The
    getter takes a test's parameters and returns the matching result or re-raises its exception.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params for item in tests if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            frozenset(case.items()): pool.submit(compute, **case) for case in cases
        }
        yield lambda **case: futures.pop(frozenset(case.items())).result()
        pool.shutdown(cancel_futures=True)
