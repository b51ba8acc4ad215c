"""Compute grouped measures from additive totals that can be re-aggregated."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.exact import Term
from cohortlens.functions.measures import Measure


def _distinct_terms(measures: Iterable[Measure]) -> list[Term]:
    """Deduplicate the measures' terms so that shared terms are summed only once."""
    terms: dict[str, Term] = {}
    for measure in measures:
        for term in measure.terms:
            if terms.setdefault(term.name, term) != term:
                raise ValueError(f"two different terms are both named {term.name}")
    return list(terms.values())


def term_sums(measures: Sequence[Measure]) -> list[Column]:
    """Return expressions that re-aggregate totals, for use with cubes and grouping sets."""
    return [
        expr(f"sum({part}) AS {part}")
        for term in _distinct_terms(measures)
        for part in term.parts
    ]


def totals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Group by ``keys`` and sum the measures' terms."""
    parts = (part for term in _distinct_terms(measures) for part in term.parts.items())
    return df.groupBy(*keys).agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in parts)
    )


def roll_up(
    totals_df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals_df.groupBy(*keys).agg(*term_sums(measures))


def finish(
    totals_df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute the final measures from totals. The result can no longer be re-aggregated."""
    return totals_df.selectExpr(*keys, *(f"{m.formula} AS {m.name}" for m in measures))


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return one row of measures for each key in ``df``."""
    return finish(totals(df, keys, measures), keys, measures)
