"""Out-of-time backtest of tighter credit policy cutoffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.functions.exact import double_ratio, ratio_order
from cohortlens.operators.ordering import with_cumulative_sums
from cohortlens.plans.base import load_base
from cohortlens.portfolio import CONVERSION_DATE, DEBT, OVERDUE, SEGMENT, SPEND
from cohortlens.sources.readers import Source

CELL_KEYS = ("rating_tc", "range_bureau")


def credit_cutoff_backtest(
    spark: SparkSession, source: Source, split: date = date(2025, 12, 1)
) -> DataFrame:
    """Compute approved accounts, spend and delinquency for each rating and bureau band cutoff.

    Within a segment, cells are ranked by delinquency rate before ``split``, ascending with
    undefined rates last. Each row reports on the holdout accounts (``split`` onward), assuming all
    cells up to that rank are approved and the rest declined. Only accounts with known month-three
    debt are included.
    """
    is_training = f"{CONVERSION_DATE} < DATE '{split}'"

    def sum_where(amount: str, condition: str) -> str:
        return f"sum(CAST(if({condition}, nvl({amount}, 0), 0) AS DECIMAL(38, 2)))"

    def to_percent(numerator: str, denominator: str) -> str:
        return f"100 * {double_ratio(numerator, denominator)}"

    holdout_amounts = {"spend": SPEND[30], "debt": DEBT[3], "overdue": OVERDUE[3]}
    cells = (
        load_base(spark, source)
        .filter(f"{DEBT[3]} IS NOT NULL AND {OVERDUE[3]} IS NOT NULL")
        .groupBy(SEGMENT, *CELL_KEYS)
        .agg(
            expr(f"count_if({is_training}) AS past_cl"),
            expr(f"{sum_where(DEBT[3], is_training)} AS past_debt"),
            expr(f"{sum_where(OVERDUE[3], is_training)} AS past_overdue"),
            expr(f"count_if(NOT {is_training}) AS cl"),
            *(
                expr(f"{sum_where(amount, f'NOT {is_training}')} AS {name}")
                for name, amount in holdout_amounts.items()
            ),
        )
        .withColumn("risk", expr(ratio_order("past_overdue", "past_debt")))
        .selectExpr("*", "past_debt = 0 AS unrated", "1 AS cells")
    )
    ranked = with_cumulative_sums(
        cells,
        [SEGMENT],
        ["unrated", "risk", *CELL_KEYS],
        ["cells", "cl", *holdout_amounts],
    )
    declined_delinquency = to_percent(
        "overdue_total - overdue_through", "debt_total - debt_through"
    )
    return ranked.selectExpr(
        SEGMENT,
        *CELL_KEYS,
        "past_cl",
        f"{to_percent('past_overdue', 'past_debt')} AS past_over30",
        "int(cells_through) AS cutoff_rank",
        "cl_through AS approved_cl",
        f"{to_percent('cl_through', 'cl_total')} AS approved_pct",
        "spend_through AS approved_spend",
        f"{to_percent('overdue_through', 'debt_through')} AS approved_over30",
        f"{declined_delinquency} AS declined_over30",
    )
