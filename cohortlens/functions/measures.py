"""Portfolio measures, each defined as additive terms plus a final formula over their sums.

Means, shares and rates are not additive, but their underlying sums are. Separating the two lets a
single pass over the accounts feed every mart, subtotal and stream. Terms and formulas are Spark SQL
strings, so measures can be defined as constants without a SparkSession.

Null handling intentionally differs by measure: means ignore accounts with null spend, threshold
shares count them as below the threshold, and rates ignore nulls in the numerator and denominator
independently. Pass ``digits=None`` to disable rounding.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from cohortlens.functions.exact import (
    BILLION,
    Billionths,
    Term,
    WideTerm,
    double_ratio,
    quotient,
    rounded_quotient,
)
from cohortlens.portfolio import (
    DEBT,
    HEAVY_USE_PCT,
    INSTANT_SPEND,
    LIMIT,
    OVERDUE,
    SPEND,
)


class Measure(NamedTuple):
    """An output column, defined as a SQL formula over the sums of its terms."""

    name: str
    terms: tuple[Term, ...]
    formula: str


ROWS = Term("n_rows", "1L")


def cents(column: str) -> Term:
    """Build a term for a monetary column in integer cents."""
    return WideTerm(f"cents_{column}", f"bigint({column} * 100)")


def indicator(name: str, condition: str) -> Term:
    """Build a term that is 1 where the condition is true and 0 where it is false or null."""
    return Term(f"n_{name}", f"if({condition}, 1L, 0L)")


def total(name: str, term: Term) -> Measure:
    """Build a measure that sums a single term."""
    return Measure(name, (term,), term.exact)


def count_where(name: str, condition: str) -> Measure:
    """Build a measure that counts the rows matching a condition."""
    return total(name, indicator(name, condition))


def money_total(name: str, column: str) -> Measure:
    """The exact sum of an amount as ``decimal(38,2)``, null if the group has no values."""
    return total(name, Term(f"sum_{column}", f"CAST({column} AS DECIMAL(38, 2))"))


def ratio_of_sums(
    name: str,
    numerator: Term,
    denominator: Term,
    digits: int | None = None,
    unit: int = 1,
) -> Measure:
    """Build a measure for one sum as a percentage of another.

    ``unit`` is the number of numerator units per denominator unit. The result is null if either
    side has no values or the denominator is zero.
    """
    scale = Fraction(100, unit)
    if digits is None:
        return Measure(
            name, (numerator, denominator), quotient(numerator, denominator, scale)
        )
    return Measure(
        name,
        (numerator, denominator),
        rounded_quotient(numerator, denominator, scale, digits),
    )


def utilization_pct(horizon: int) -> str:
    """Return SQL for spend at a horizon as a percentage of the limit, unrounded and uncapped."""
    return f"({double_ratio(SPEND[horizon], LIMIT)} * 100D)"


def clamped_utilization_pct(horizon: int) -> str:
    """Return SQL for an account's utilization clamped to [0, 100]; null if spend is null."""
    clamped = f"least(greatest({utilization_pct(horizon)}, 0D), 100D)"
    return f"if({SPEND[horizon]} IS NULL, NULL, {clamped})"


def utilization_billionths(spend: str) -> Billionths:
    """Build an eligible account's spend-to-limit ratio at the nine decimals used by the marts."""
    return Billionths.of(f"billionths_{spend}", spend, LIMIT)


def mean_utilization(name: str, horizon: int, digits: int | None = 1) -> Measure:
    """Build a measure for the unweighted mean of account utilization at a horizon."""
    spend = SPEND[horizon]
    has_spend = indicator(f"with_{spend}", f"{spend} IS NOT NULL")
    if digits is None:
        return ratio_of_sums(
            name, Term(f"ratio_{spend}", double_ratio(spend, LIMIT)), has_spend
        )
    return ratio_of_sums(
        name, utilization_billionths(spend), has_spend, digits, unit=BILLION
    )


def threshold_share(
    name: str, meets_threshold: Term, digits: int | None = 1
) -> Measure:
    """Build a measure for the percentage of all accounts that reach a threshold."""
    return ratio_of_sums(name, meets_threshold, ROWS, digits)


def payment_share(name: str, horizon: int, digits: int | None = 1) -> Measure:
    """Build a measure for instant payments as a percentage of total spend at a horizon."""
    return ratio_of_sums(
        name, cents(INSTANT_SPEND[horizon]), cents(SPEND[horizon]), digits
    )


def delinquency_rate(name: str, month: int, digits: int | None = 2) -> Measure:
    """Build a measure for overdue debt as a percentage of total debt at a month on book."""
    return ratio_of_sums(name, cents(OVERDUE[month]), cents(DEBT[month]), digits)


# The four heavy-use checks below differ only at the threshold boundary: 80.80 on a limit of 101
# fails the double-ratio check but passes the others. Each published mart keeps its own variant.

_HEAVY_RATIO = Decimal(HEAVY_USE_PCT) / 100


def is_heavy(horizon: int) -> str:
    """Return a SQL predicate for spend reaching the heavy-use threshold, compared exactly."""
    return f"{SPEND[horizon]} >= {LIMIT} * {_HEAVY_RATIO}BD"


def heavy_by_ratio(horizon: int) -> Term:
    """Build a heavy-use indicator from the double-precision spend-to-limit ratio."""
    ratio = double_ratio(SPEND[horizon], LIMIT)
    return indicator(f"heavy_ratio_d{horizon}", f"{ratio} >= {_HEAVY_RATIO}D")


def heavy_by_percent(horizon: int) -> Term:
    """Build a heavy-use indicator from the double-precision utilization percentage."""
    return indicator(
        f"heavy_pct_d{horizon}", f"{utilization_pct(horizon)} >= {HEAVY_USE_PCT}D"
    )


def heavy_by_rounded_ratio(horizon: int) -> Term:
    """Build a heavy-use indicator from the ratio rounded to nine decimal places."""
    min_ratio = _HEAVY_RATIO - Decimal("0.5") / BILLION
    return indicator(
        f"heavy_rounded_d{horizon}", f"{SPEND[horizon]} >= {LIMIT} * {min_ratio}BD"
    )


CLIENTS = total("cl", ROWS)
BADS = count_where("bads", f"{OVERDUE[3]} > 0")
DEBT_TOTAL = money_total("debt_total", DEBT[3])
OVERDUE_TOTAL = money_total("overdue_total", OVERDUE[3])
UNROUNDED_D30 = mean_utilization("d30", 30, digits=None)
UNROUNDED_OVER30 = delinquency_rate("over30", 3, digits=None)
