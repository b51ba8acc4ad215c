"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlens.definitions import load_sql_definition
from cohortlens.sources.readers import create_literal_df
from tests.support import collect_records

TABLE_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "...",
    "é",
    "😀 👩‍👩‍👧",
    "漢字かな交じり文。",
    "a\r\nb\tc\x0b d",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return create_literal_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    )


def column_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of one column, ordered by ``key``."""
    return [
        row[column] for row in sorted(collect_records(df), key=lambda row: row[key])
    ]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the folder. Omitted tables are written empty."""
    for table, columns in TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(table, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read a whole table with PyArrow, without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_query(folder: str, name: str) -> pa.Table:
    """Run a SQL definition against a corpus folder in DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_sql_definition(name)))


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, varied enough that no 5-gram repeats by chance."""
    return [
        "".join(rng.choices("aeioulnrstdé", k=rng.randint(2, 9))) for _ in range(count)
    ]


def random_concatenations(
    seed: int, fragments: Sequence[str], count: int, limit: int
) -> list[str]:
    """Generate ``count`` strings, each concatenating fewer than ``limit`` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(limit))) for _ in range(count)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
