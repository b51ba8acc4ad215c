"""Delinquency reports by month on book, policy, attribute and debtor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from cohortlens.functions.exact import double_ratio, excess_over_share
from cohortlens.functions.measures import (
    BADS,
    CLIENTS,
    DEBT_TOTAL,
    OVERDUE_TOTAL,
    count_where,
    money_total,
)
from cohortlens.operators.aggregate import finish, roll_up, summarize, totals
from cohortlens.operators.breakdown import (
    DIMENSION_COLUMNS,
    PAIR_COLUMNS,
    expand_dimension_pairs,
    explode_variants,
    unpivot_dimensions,
)
from cohortlens.operators.ordering import with_running_totals
from cohortlens.operators.prepare import (
    drop_unclassified,
    fill_missing_policy,
    filter_known_outcome,
    filter_matured_debt,
)
from cohortlens.plans.base import load_base
from cohortlens.portfolio import (
    ATTRIBUTES,
    COHORT,
    CUSTOMER,
    DEBT,
    OVERDUE,
    POLICY,
    SEGMENT,
)
from cohortlens.sources.readers import Source


def _has_debt_data(month: int) -> str:
    """Return a SQL predicate that debt and overdue debt are both non-null for a month on book."""
    return f"({DEBT[month]} IS NOT NULL AND {OVERDUE[month]} IS NOT NULL)"


def vintage_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delinquency per cohort, policy and month on book, over the matured accounts."""
    account_months = explode_variants(
        drop_unclassified(load_base(spark, source, policy=True)),
        ["mob", "debt", "overdue"],
        [
            (
                m,
                f"if({_has_debt_data(m)}, {DEBT[m]}, NULL)",
                f"if({_has_debt_data(m)}, {OVERDUE[m]}, NULL)",
            )
            for m in DEBT
        ],
    )
    measures = [
        CLIENTS,
        count_where("matured", "debt IS NOT NULL"),
        money_total("debt_total", "debt"),
        money_total("overdue_total", "overdue"),
        count_where("late", "overdue > 0"),
    ]
    return summarize(account_months, [COHORT, POLICY, "mob"], measures).selectExpr(
        "* EXCEPT (late)",
        f"100 * {double_ratio('overdue_total', 'debt_total')} AS value_pct",
        "100 * try_divide(late, matured) AS account_pct",
    )


def delinquency_roll_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-to-month transition rates between the no-debt, current and overdue states."""

    def state_expr(month: int) -> str:
        return f"""CASE WHEN NOT {_has_debt_data(month)} THEN 'unknown'
                        WHEN {OVERDUE[month]} > 0 THEN 'overdue'
                        WHEN {DEBT[month]} > 0 THEN 'current' ELSE 'no_debt' END"""

    transitions = explode_variants(
        load_base(spark, source),
        ["from_mob", "from_state", "to_state", "debt"],
        [(m, state_expr(m), state_expr(m + 1), DEBT[m]) for m in DEBT if m + 1 in DEBT],
    )
    from_keys = [COHORT, SEGMENT, "from_mob", "from_state"]
    transition_totals = summarize(
        transitions,
        [*from_keys, "to_state"],
        [CLIENTS, money_total("debt_total", "debt")],
    )
    return transition_totals.selectExpr(
        "*",
        f"100 * cl / sum(cl) OVER (PARTITION BY {', '.join(from_keys)}) AS roll_pct",
    )


def riskiest_pair_cells(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each cohort's top attribute-pair cells by overdue debt in excess of the cohort rate."""
    measures = [CLIENTS, DEBT_TOTAL, OVERDUE_TOTAL]
    keys = [COHORT, *PAIR_COLUMNS]
    cells = totals(
        filter_matured_debt(load_base(spark, source)), [COHORT, *ATTRIBUTES], measures
    )
    pairs = finish(
        roll_up(expand_dimension_pairs(cells), keys, measures), keys, measures
    )
    # The cells of any one attribute pair sum to the cohort total.
    cohort_window = f"(PARTITION BY {COHORT}, dim1, dim2)"
    excess = excess_over_share(
        "overdue_total", "debt_total", "cohort_overdue", "cohort_debt"
    )
    rank_window = Window.partitionBy(COHORT).orderBy(
        desc("excess"), "dim1", "dim2", "val1", "val2"
    )
    return (
        pairs.selectExpr(
            "*",
            f"sum(debt_total) OVER {cohort_window} AS cohort_debt",
            f"sum(overdue_total) OVER {cohort_window} AS cohort_overdue",
        )
        .withColumn("excess", expr(excess))
        .withColumn("cell_rank", row_number().over(rank_window))
        .filter(f"cell_rank <= {top} AND excess > 0")
        .select(
            COHORT,
            "cell_rank",
            *PAIR_COLUMNS,
            "cl",
            "debt_total",
            "overdue_total",
            "excess",
        )
    )


def attribute_information_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weight of evidence per attribute value and information value per attribute.

    Additive smoothing of 0.5 per count keeps the result finite for values with no bad accounts.
    """
    measures = [count_where("goods", f"{OVERDUE[3]} <= 0"), BADS]
    keys = [SEGMENT, *DIMENSION_COLUMNS]
    cells = totals(
        filter_known_outcome(load_base(spark, source)), [SEGMENT, *ATTRIBUTES], measures
    )
    attribute_window = f"(PARTITION BY {SEGMENT}, dim_nome)"
    return (
        finish(roll_up(unpivot_dimensions(cells), keys, measures), keys, measures)
        .selectExpr(
            "*",
            f"(goods + 0.5D) / sum(goods + 0.5D) OVER {attribute_window} AS g",
            f"(bads + 0.5D) / sum(bads + 0.5D) OVER {attribute_window} AS b",
        )
        .selectExpr(
            "* EXCEPT (g, b)",
            "ln(g / b) AS woe",
            f"sum((g - b) * ln(g / b)) OVER {attribute_window} AS information_value",
        )
    )


def policy_excess_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual and expected overdue debt per policy, stratified by cohort, rating and band."""
    stratum_keys = [COHORT, SEGMENT, "rating_tc", "range_bureau"]
    base = fill_missing_policy(
        filter_matured_debt(load_base(spark, source, policy=True))
    )
    stratum_window = f"(PARTITION BY {', '.join(stratum_keys)})"
    stratum_rate = double_ratio(
        f"sum(overdue_total) OVER {stratum_window}",
        f"sum(debt_total) OVER {stratum_window}",
    )
    sum_columns = ["cl", "debt_total", "overdue_total", "expected_overdue"]
    return (
        summarize(base, [*stratum_keys, POLICY], [CLIENTS, DEBT_TOTAL, OVERDUE_TOTAL])
        .withColumn("expected_overdue", expr(f"debt_total * {stratum_rate}"))
        .groupBy(SEGMENT, POLICY)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .withColumn(
            "excess_ratio", expr(double_ratio("overdue_total", "expected_overdue"))
        )
    )


def overdue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the top 1% and 10% debtor shares and Gini coefficient of each cohort's overdue debt.

    All three metrics are derived from running totals over a histogram of debtors by amount.
    """
    histogram = (
        load_base(spark, source)
        .filter(f"{CUSTOMER} IS NOT NULL AND {OVERDUE[3]} > 0")
        .groupBy(COHORT, CUSTOMER)
        .agg(F.sum(OVERDUE[3]).alias("amount"))
        .groupBy(COHORT, "amount")
        .agg(count("*").alias("debtors"))
    )
    debtors_above = "(debtors_total - debtors_before - debtors)"

    def weighted_share(weight: str) -> str:
        return f"sum(double(amount) * ({weight})) / double(sum(amount * debtors))"

    def top_share_pct(percent: int) -> str:
        top_count = f"(debtors_total * {percent} + 99) div 100"
        return f"100 * {weighted_share(f'greatest(0, least(debtors, {top_count} - {debtors_above}))')}"

    return (
        with_running_totals(histogram, [COHORT], "amount", ["debtors"])
        .groupBy(COHORT)
        .agg(
            F.sum("debtors").alias("debtors"),
            expr("CAST(sum(amount * debtors) AS DECIMAL(38, 2)) AS overdue_total"),
            expr(top_share_pct(1)).alias("top1_pct"),
            expr(top_share_pct(10)).alias("top10_pct"),
            expr(
                weighted_share(
                    f"(debtors_before - {debtors_above}) / debtors_total * debtors"
                )
            ).alias("gini"),
        )
    )


def immature_cohort_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project month-three delinquency from month one, using matured accounts' development factors."""
    base = (
        load_base(spark, source)
        .filter(_has_debt_data(1))
        .withColumn("is_matured", expr(_has_debt_data(3)))
    )
    measures = [
        count_where("matured", "is_matured"),
        count_where("pending", "NOT is_matured"),
    ]
    segment_window = f"(PARTITION BY {SEGMENT})"
    factors, projected = [], {}
    for metric, columns in {"debt": DEBT, "overdue": OVERDUE}.items():
        amounts = {
            f"{metric}_start": f"if(is_matured, {columns[1]}, 0)",
            f"{metric}_end": f"if(is_matured, {columns[3]}, 0)",
            f"{metric}_pending": f"if(is_matured, 0, {columns[1]})",
        }
        base = base.withColumns({name: expr(sql) for name, sql in amounts.items()})
        measures += [money_total(name, name) for name in amounts]
        start, end = (
            f"sum({metric}_{suffix}) OVER {segment_window}"
            for suffix in ("start", "end")
        )
        factors.append(f"{double_ratio(end, start)} AS {metric}_factor")
        projected[metric] = (
            f"{metric}_end + if(pending = 0, 0, {metric}_pending * {metric}_factor)"
        )
    return (
        summarize(base, [COHORT, SEGMENT], measures)
        .selectExpr("*", *factors)
        .selectExpr(
            COHORT,
            SEGMENT,
            "matured",
            "pending",
            "debt_factor",
            "overdue_factor",
            f"100 * {double_ratio(projected['overdue'], projected['debt'])} AS projected_over30",
        )
    )
