"""Tests for measure precision against exact rational arithmetic, and for partial cohorts."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from cohortlens.functions import measures
from cohortlens.functions.cohorts import is_partial_by_calendar
from cohortlens.functions.exact import Term, excess_over_share, ratio_order
from cohortlens.operators.aggregate import finish, roll_up, summarize, totals
from cohortlens.portfolio import LIMIT
from cohortlens.sources.readers import create_literal_df
from tests.support import values

SCHEMA = (
    f"cell int, {LIMIT} decimal(18,2), tpv_d0 decimal(18,2), tpv_pix_d0 decimal(18,2)"
)
MEASURES = [
    measures.mean_utilization("d0", 0),
    measures.payment_share("pix0", 0, digits=2),
    measures.money_total("spent", "tpv_d0"),
]


def round_half_up(value: Fraction) -> int:
    return (1 if value >= 0 else -1) * math.floor(abs(value) + Fraction(1, 2))


def make_df_from_cents(spark, rows):
    decimal_rows = [
        (cell, *(Decimal(amount).scaleb(-2) for amount in amounts))
        for cell, *amounts in rows
    ]
    return create_literal_df(spark, SCHEMA, decimal_rows)


def test_ratios_round_half_up_at_and_near_ties(spark):
    pairs = [
        (limit, sign * (half_units * limit // 2_000_000_000 + offset))
        for limit in (
            1024,
            5120,
            2 * 10**9,
            2 * 10**9 + 1,
            6 * 10**13,
            4 * 10**17,
            4 * 10**17 - 1,
        )
        for half_units in (1, 3, 1_953_125, 1_599_999_999, 3_999_999_999)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ] + [
        (7, 10**10),
        (1024, 10**12 + 1),
        (1024, 1 - 10**18),
        (3, 10**17),
        (1, 4 * 10**9),
    ]
    df = make_df_from_cents(
        spark, [(i, limit, spend, 0) for i, (limit, spend) in enumerate(pairs)]
    )
    result_df = df.selectExpr(
        "cell", f"{measures.utilization_billionths('tpv_d0').value} AS ratio"
    )
    assert [ratio for _, ratio in values(result_df)] == [
        round_half_up(Fraction(spend * 10**9, limit)) for limit, spend in pairs
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_rounded_measures_match_rational_arithmetic(spark, partitions):
    rng = random.Random(0)
    rows_by_cell = defaultdict(list)
    for _ in range(3_000):
        cell = rng.randrange(1_500)
        scale = 10 ** (0, 2, 9, 14)[cell % 4]
        limit, spend = rng.choice([3, 80, 400, 2000]), rng.choice(
            [-160, -7, 1, 32, 201, 800]
        )
        rows_by_cell[cell].append(
            (limit * scale, spend * scale, rng.randint(-9, 99) * scale)
        )
    for cell in range(0, 1_500, 10):
        rows_by_cell[cell].append(
            (rng.choice([1, 3, 7, 8]), rng.randint(-(10**12), 10**12), 0)
        )

    expected = []
    for cell, rows in sorted(rows_by_cell.items()):
        billionths = sum(
            round_half_up(Fraction(spend * 10**9, limit)) for limit, spend, _ in rows
        )
        _, total_spend, pix_spend = map(sum, zip(*rows, strict=True))
        mean = round_half_up(Fraction(billionths, len(rows) * 10**6)) / 10
        share = (
            round_half_up(Fraction(pix_spend * 10**4, total_spend)) / 100
            if total_spend
            else None
        )
        expected.append((cell, mean, share, Decimal(total_spend) / 100))

    accounts_df = make_df_from_cents(
        spark, [(cell, *row) for cell, rows in rows_by_cell.items() for row in rows]
    )
    assert (
        values(summarize(accounts_df.repartition(partitions), ["cell"], MEASURES))
        == expected
    )


def test_tie_rounding_is_exact_for_a_trillion_accounts(spark):
    single_account_df = totals(
        make_df_from_cents(spark, [(1, 20_000, 2_010, 201)]), ["cell"], MEASURES
    )
    billion_df = single_account_df.withColumns(
        {c: col(c) * (10**9 + 7) for c in single_account_df.columns[1:]}
    )
    trillion_df = roll_up(
        billion_df.selectExpr("*", "explode(sequence(1, 1000))"), ["cell"], MEASURES
    )
    total_spend = Decimal("20.10") * (10**9 + 7) * 1000
    assert values(finish(trillion_df, [], MEASURES)) == [(10.1, 10.0, total_spend)]


def test_max_amounts_do_not_overflow(spark):
    max_cents = 10**18 - 1
    accounts_df = make_df_from_cents(spark, [(1, 1, max_cents, max_cents)] * 50)
    [(mean, share, total_spend)] = values(summarize(accounts_df, [], MEASURES))
    assert (mean, share, total_spend) == (
        pytest.approx(1e20, rel=1e-15),
        100.0,
        Decimal(max_cents) / 2,
    )


def test_sum_of_many_large_amounts_is_exact(spark):
    amounts_df = spark.range(30_000).selectExpr(
        "CAST(9999999999999999.99 - id AS DECIMAL(18, 2)) tpv_d0"
    )
    expected = sum(Decimal("9999999999999999.99") - n for n in range(30_000))
    assert values(summarize(amounts_df, [], MEASURES[2:])) == [(expected,)]


def test_ratio_order_is_exact_beyond_double_precision(spark):
    large_amount = 10**25
    pairs = [
        (large_amount + 1, 3 * large_amount),
        (1, 3),
        (large_amount, 3 * large_amount + 1),
        (-1, 3),
        (1, -2),
        (7, 2),
        (-5, -2),
        (0, 1),
    ]
    decimal_rows = [[Decimal(cents) / 100 for cents in pair] for pair in pairs]
    df = create_literal_df(
        spark, "part decimal(38,2), whole decimal(38,2)", decimal_rows
    )
    actual = [
        list(row) for row in df.orderBy(expr(ratio_order("part", "whole"))).collect()
    ]
    assert actual == sorted(
        decimal_rows, key=lambda pair: Fraction(pair[0]) / Fraction(pair[1])
    )


def test_excess_over_share_is_exact_when_product_exceeds_decimal_precision(spark):
    magnitudes = [1, 2, 10**9 + 7, 3 * 10**17, 10**20 - 1]
    cases = [
        (5, b, sign * p, b + w)
        for b, p, w in product(magnitudes, repeat=3)
        for sign in (1, -1)
    ]
    columns = ["amount", "base", "part", "whole"]
    df = create_literal_df(
        spark,
        ", ".join(["i int", *(f"{name} decimal(38,2)" for name in columns)]),
        [
            (i, *(Decimal(cents) / 100 for cents in case))
            for i, case in enumerate(cases)
        ],
    )
    actual = values(df.selectExpr("i", f"{excess_over_share(*columns)} * 100 AS cents"))
    assert [cents for _, cents in actual] == [
        math.floor(amount - Fraction(base * part, whole) + Fraction(1, 2))
        for amount, base, part, whole in cases
    ]


def test_small_negative_mean_rounds_to_positive_zero(spark):
    [(mean,)] = values(
        summarize(make_df_from_cents(spark, [(1, 10**6, -1, 0)]), [], MEASURES[:1])
    )
    assert repr(mean) == "0.0"


def test_heavy_use_indicators_differ_only_near_threshold(spark):
    indicators = {
        "ratio": measures.heavy_by_ratio(0),
        "pct": measures.heavy_by_percent(0),
        "rounded": measures.heavy_by_rounded_ratio(0),
        "exact": measures.indicator("exact", measures.is_heavy(0)),
    }
    shares = [
        measures.threshold_share(name, indicator)
        for name, indicator in indicators.items()
    ]
    rows = [
        (1, 10_100, 8_080, 0),
        (2, 2 * 10**9, 16 * 10**8 - 1, 0),
        (3, 10_000, 7_999, 0),
    ]
    assert values(summarize(make_df_from_cents(spark, rows), ["cell"], shares)) == [
        (1, 0, 100, 100, 100),
        (2, 0, 0, 100, 0),
        (3, 0, 0, 0, 0),
    ]


def test_rejects_different_terms_with_same_name(spark):
    conflicting_measures = [
        measures.total("a", Term("n", "1")),
        measures.total("b", Term("n", "2")),
    ]
    with pytest.raises(ValueError, match="both named n"):
        summarize(spark.range(1), [], conflicting_measures)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2026, 1, 14), [("2025-12",), ("2026-01",)]),
        (date(2026, 1, 15), [("2026-01",)]),
    ],
)
def test_previous_cohort_is_partial_through_day_14(spark, as_of, expected):
    months = [("2025-11",), ("2025-12",), ("2026-01",), ("2026-02",)]
    cohorts_df = create_literal_df(spark, "c string", months)
    assert (
        values(cohorts_df.filter(is_partial_by_calendar(col("c"), as_of))) == expected
    )
