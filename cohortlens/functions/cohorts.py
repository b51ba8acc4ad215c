"""Expressions for deriving monthly cohorts and flagging partial (incomplete) ones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_sub, expr, lit

# A cohort stays partial through this day of the following month.
SETTLING_DAYS = 14


def cohort_month(date_col: Column | str) -> Column:
    """Return the ``yyyy-MM`` cohort of a date."""
    return date_format(date_col, "yyyy-MM")


def month_number(cohort: str) -> Column:
    """Convert a cohort to a month index, so that consecutive cohorts differ by one."""
    return expr(
        f"int(split_part({cohort}, '-', 1)) * 12 + int(split_part({cohort}, '-', 2))"
    )


def is_partial_by_calendar(cohort: Column, as_of: Column | date) -> Column:
    """Flag the cohort of ``as_of`` and, through day ``SETTLING_DAYS``, the previous cohort."""
    as_of_col = lit(as_of)
    return cohort.isin(
        cohort_month(as_of_col), cohort_month(date_sub(as_of_col, SETTLING_DAYS))
    )


def is_partial_by_list(cohort: Column, partial_cohorts: Iterable[str]) -> Column:
    """Flag cohorts that are explicitly listed as partial."""
    return cohort.isin(list(partial_cohorts))
