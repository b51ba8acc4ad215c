"""Spark SQL expression builders for exact sums and exactly rounded division on primitive types.

Published figures must not depend on partitioning, which rules out plain sums of doubles.
High-precision decimals would be correct, but Spark allocates several objects per decimal addition,
and decimal division is slower still. Sums therefore use 64-bit primitives, with a decimal fallback
only for the few quotients too close to a rounding tie to resolve in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

BILLION = 10**9

_LOW_BITS = 20

# Can be doubled without overflowing a bigint.
_MAX_MAGNITUDE = "4e18"


@dataclass(frozen=True)
class Term:
    """An additive per-row count or double, defined by ``sql`` and summed per group as ``name``."""

    name: str
    sql: str

    @property
    def parts(self) -> dict[str, str]:
        """Mapping of each partial-sum column to its per-row SQL expression."""
        return {self.name: self.sql}

    @property
    def exact(self) -> str:
        """SQL expression that reconstructs the total from its partial sums."""
        return self.name

    @property
    def approximate(self) -> str:
        """SQL expression for the total as a double."""
        return f"double({self.name})"


@dataclass(frozen=True)
class WideTerm(Term):
    """A per-row ``bigint`` whose sum may overflow 64 bits.

    The low bits are summed as an integer and the high bits as an integer-valued double. This is
    exact for groups of up to 2^43 rows and sums of up to 2^73; larger sums lose only their least
    significant digits.
    """

    @property
    def parts(self) -> dict[str, str]:
        return {
            f"{self.name}_high": f"double(({self.sql}) >> {_LOW_BITS})",
            f"{self.name}_low": f"({self.sql}) & {2**_LOW_BITS - 1}L",
        }

    @property
    def exact(self) -> str:
        return f"(CAST({self.name}_high AS DECIMAL(27, 0)) * {2**_LOW_BITS} + {self.name}_low)"

    @property
    def approximate(self) -> str:
        return f"({self.name}_high * {2**_LOW_BITS}D + {self.name}_low)"


@dataclass(frozen=True)
class Billionths(WideTerm):
    """A per-row fixed-point ratio in billionths.

    If the scaled ratio risks overflow, its integer part is stored separately in ``whole``.
    """

    whole: str

    @classmethod
    def of(cls, name: str, numerator: str, denominator: str) -> Billionths:
        """Build a term for the ratio of two amounts, rounded exactly to nine decimal places."""
        estimate = f"{double_ratio(numerator, denominator)} * {BILLION}D"
        in_range = f"abs(rint({estimate})) < {_MAX_MAGNITUDE}"
        dividend = f"if({in_range}, {numerator}, {numerator} % {denominator})"
        whole = f"if({in_range}, 0L, {numerator} div {denominator})"
        return cls(
            name,
            _rounded_divide(dividend, denominator, Fraction(BILLION), estimate),
            whole,
        )

    @property
    def value(self) -> str:
        """SQL expression for a single row's ratio in billionths, including the integer part."""
        return (
            f"if({self.whole} = 0, {self.sql}, {self.whole} * {BILLION}BD + {self.sql})"
        )

    @property
    def parts(self) -> dict[str, str]:
        return super().parts | {f"{self.name}_whole": f"double({self.whole})"}

    @property
    def exact(self) -> str:
        return (
            f"({super().exact} + CAST({self.name}_whole AS DECIMAL(26, 0)) * {BILLION})"
        )

    @property
    def approximate(self) -> str:
        return f"({super().approximate} + {self.name}_whole * {BILLION}D)"


def double_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a double-precision division; null for a zero divisor."""
    return f"try_divide(double({numerator}), double({denominator}))"


def quotient(numerator: Term, denominator: Term, scale: Fraction) -> str:
    """Return SQL for ``scale`` times the ratio of two sums as a double; null for a zero divisor."""
    return f"try_divide({numerator.approximate}, {denominator.approximate}) * {float(scale)}D"


def rounded_quotient(
    numerator: Term, denominator: Term, scale: Fraction, digits: int
) -> str:
    """Return SQL for ``quotient`` rounded exactly to ``digits`` decimals, half away from zero."""
    multiplier = scale * 10**digits
    estimate = quotient(numerator, denominator, multiplier)
    rounded = _rounded_divide(numerator.exact, denominator.exact, multiplier, estimate)
    return f"if(abs(rint({estimate})) < {_MAX_MAGNITUDE}, double({rounded}), {estimate}) / {10**digits}D"


def excess_over_share(amount: str, base: str, part: str, whole: str) -> str:
    """Return SQL for ``amount - base * part / whole`` on monetary sums, to the nearest cent.

    Ties round toward positive infinity, and ``whole`` must be positive. The product of two sums
    can overflow Spark's 38-digit decimal precision, so ``base`` is split into high and low parts
    that are multiplied separately, as in long division.
    """
    amount, base, part, whole = (
        _to_wide_decimal(f"{x} * 100") for x in (amount, base, part, whole)
    )
    high = f"({base} div {BILLION}) * {part}"
    low = f"pmod({high}, {whole}) * {BILLION} + ({base} % {BILLION}) * {part}"
    low_adjustment = _floor_divide(f"{whole} - 2 * ({low})", f"2 * {whole}")
    excess = f"{amount} - {_floor_divide(high, whole)} * {BILLION} + {low_adjustment}"
    return f"CAST(({excess}) * 0.01BD AS DECIMAL(38, 2))"


def ratio_order(numerator: str, denominator: str) -> str:
    """Return SQL for an exact sort key on the ratio of two monetary sums; null for a zero divisor.

    The key is the long division to 63 decimal places, enough to distinguish any two such ratios.
    """
    dividend = _to_wide_decimal(
        f"if({denominator} < 0, -{numerator}, {numerator}) * 100"
    )
    divisor = _to_wide_decimal(f"abs({denominator}) * 100")

    def divide_step(value: str, digits: str) -> str:
        next_digits = f"array_append({digits}, {_floor_divide(value, divisor)})"
        return f"struct({next_digits} AS digits, pmod({value}, {divisor}) AS rest)"

    initial = divide_step(dividend, "array()")
    merge = divide_step(f"done.rest * {BILLION}", "done.digits")
    division = f"aggregate(sequence(1, 7), {initial}, (done, n) -> {merge})"
    return f"if({denominator} = 0, NULL, {division}.digits)"


def _to_wide_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 0))"


def _floor_divide(dividend: str, divisor: str) -> str:
    return _to_wide_decimal(
        f"(({dividend}) - pmod({dividend}, {divisor})) / ({divisor})"
    )


def _rounded_divide(
    numerator: str, denominator: str, scale: Fraction, estimate: str
) -> str:
    """Return SQL for ``scale * numerator / denominator`` as a ``bigint``, half away from zero.

    Both operands must be exact numerics. ``estimate`` is the same value as a double, accurate to
    a few rounding errors, and is used as a fast path unless it is too close to a rounding tie.
    """
    rounded = f"rint({estimate})"
    is_unambiguous = f"abs({estimate} - {rounded}) + abs({rounded}) * 1e-15 < 0.499D"
    scale_num, scale_den = (2 * scale).as_integer_ratio()
    doubled_quotient = (
        f"{_multiply(numerator, scale_num)} div {_multiply(denominator, scale_den)}"
    )
    exact = f"({doubled_quotient} + if({estimate} < 0, -1L, 1L)) div 2L"
    return f"if({is_unambiguous}, bigint({rounded}), {exact})"


def _multiply(expr: str, factor: int) -> str:
    return f"({expr})" if factor == 1 else f"(({expr}) * {factor}L)"
