"""Nest flat aggregate rows into sorted arrays grouped by lookup key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr
from pyspark.sql.types import DecimalType

# Delimiter the dashboard uses in composite lookup keys. It is not escaped.
KEY_SEPARATOR = "||"


def build_composite_key(columns: Sequence[str]) -> Column:
    """Concatenate non-null columns into a single lookup key."""
    return concat_ws(KEY_SEPARATOR, *columns)


def nest_cells(
    cells: DataFrame,
    keys: Mapping[str, Sequence[str]],
    fields: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Return one row per key, with its cells in an array of structs sorted ascending by ``fields``.

    ``keys`` maps each output key, outermost first, to its source columns. The result is
    partitioned by the outermost key, so further nesting needs no additional shuffle.

    Use this on aggregated rows only: each array must fit in a single task's memory.
    """
    return (
        cells.withColumns(
            {key: build_composite_key(columns) for key, columns in keys.items()}
        )
        .repartition(next(iter(keys)))
        .groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct({', '.join(fields)}))) AS {output_column}"
            )
        )
    )


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, since JSON readers are limited to double precision."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
