"""Unpivot wide rows to long format by attribute, attribute pair or period.

These operators multiply the row count, so jobs apply them after aggregation where possible.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cohortlens.portfolio import ATTRIBUTES, SPEND

DIMENSION_COLUMNS = ("dim_nome", "dim_val")
PAIR_COLUMNS = ("dim1", "val1", "dim2", "val2")


def explode_variants(
    rows: DataFrame, columns: Sequence[str], variants: Iterable[Sequence[object]]
) -> DataFrame:
    """Explode each row into one row per variant. A variant has one SQL expression per column."""
    structs = ", ".join(
        f"struct({', '.join(f'{sql} AS {name}' for sql, name in zip(v, columns, strict=True))})"
        for v in variants
    )
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(*passthrough_columns, f"inline(array({structs}))")


def unpivot_horizons(accounts: DataFrame) -> DataFrame:
    """Return one row per account and horizon, with ``horizon_days`` and its ``spend``."""
    return explode_variants(accounts, ["horizon_days", "spend"], SPEND.items())


def _name_and_value(attribute: str) -> tuple[str, str]:
    return f"'{attribute.upper()}'", f"string({attribute})"


def unpivot_dimensions(
    rows: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    columns: Sequence[str] = DIMENSION_COLUMNS,
) -> DataFrame:
    """Return one row per input row and attribute, with its uppercase name and its value."""
    return explode_variants(rows, columns, map(_name_and_value, attributes)).drop(
        *attributes
    )


def expand_dimension_pairs(
    rows: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    columns: Sequence[str] = PAIR_COLUMNS,
) -> DataFrame:
    """Return one row per input row and attribute pair, with each pair in ``attributes`` order."""
    pairs = (
        (*_name_and_value(a), *_name_and_value(b))
        for a, b in combinations(attributes, 2)
    )
    return explode_variants(rows, columns, pairs).drop(*attributes)


def mirror_pairs(cells: DataFrame, columns: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """Return each pair cell plus a copy with its attributes swapped and its measures unchanged."""
    swapped = (*columns[2:], *columns[:2])
    return explode_variants(cells, columns, [columns, swapped]).select(*cells.columns)
