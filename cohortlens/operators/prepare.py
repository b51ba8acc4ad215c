"""Filter and enrich raw accounts for aggregation in marts and analyses."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, explode, lit

from cohortlens.functions.cohorts import cohort_month
from cohortlens.functions.measures import utilization_pct
from cohortlens.functions.rules import PolicyRule, classify_policy, classify_segment
from cohortlens.operators.attribution import attribute_channel
from cohortlens.operators.skew import HotKeys
from cohortlens.portfolio import (
    ATTRIBUTE_DEFAULTS,
    COHORT,
    CONVERSION_DATE,
    DEBT,
    START_DATE,
    LABEL,
    LIMIT,
    LOG_DAY,
    NO_POLICY,
    OVERDUE,
    POLICY,
    SEGMENT,
    SPEND,
)


def filter_eligible_accounts(
    accounts: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    """Keep accounts that converted on or after ``start_date`` and have a positive limit."""
    return accounts.filter(f"{CONVERSION_DATE} >= DATE '{start_date}' AND {LIMIT} > 0")


def filter_eligible_events(log: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Keep events on or after ``start_date``, the earliest eligible conversion date."""
    return log.filter(f"{LOG_DAY} >= DATE '{start_date}'")


def is_in_cohorts(date_column: str, cohorts: Collection[str]) -> Column:
    """Return a predicate for dates in the cohort months, with a lower bound for file skipping."""
    first_day = array_min(lit(list(cohorts)).cast("array<date>"))
    return (col(date_column) >= first_day) & cohort_month(date_column).isin(
        list(cohorts)
    )


def filter_cohorts(
    df: DataFrame, cohorts: Collection[str], date_column: str = CONVERSION_DATE
) -> DataFrame:
    """Keep rows whose ``date_column`` falls in one of the cohort months."""
    if not cohorts:
        return df.limit(0)
    return df.filter(is_in_cohorts(date_column, cohorts))


def filter_known_outcome(accounts: DataFrame) -> DataFrame:
    """Keep accounts whose overdue status at month three is known."""
    return accounts.filter(f"{OVERDUE[3]} IS NOT NULL")


def filter_matured_debt(accounts: DataFrame) -> DataFrame:
    """Keep accounts with a known outcome and positive debt at month three."""
    return filter_known_outcome(accounts).filter(f"{DEBT[3]} > 0")


def with_policy(
    df: DataFrame, rules: Sequence[PolicyRule], output_column: str = POLICY
) -> DataFrame:
    """Add the policy that the rules assign to each row's label, or null if no rule matches.

    Exploding a single-element array acts as an optimizer barrier. With a plain column, Catalyst
    would inline the whole rule chain into any downstream filter on it and evaluate each rule twice.
    """
    return df.withColumn(
        output_column, explode(array(classify_policy(col(LABEL), rules)))
    )


def drop_unclassified(df: DataFrame) -> DataFrame:
    """Drop rows with a null policy."""
    return df.filter(f"{POLICY} IS NOT NULL")


def fill_missing_policy(df: DataFrame) -> DataFrame:
    """Replace null policies with ``NO_POLICY`` so that unclassified rows form their own group."""
    return df.fillna({POLICY: NO_POLICY})


def fill_dimensions(
    df: DataFrame, defaults: Mapping[str, str] = ATTRIBUTE_DEFAULTS
) -> DataFrame:
    """Replace null attributes with their defaults. Empty strings are preserved."""
    return df.fillna(
        {name: default for name, default in defaults.items() if name in df.columns}
    )


def with_utilization(accounts: DataFrame, horizons: Iterable[int] = SPEND) -> DataFrame:
    """Add ``pct_dN`` for each horizon: spend as a percentage of the limit, null without spend."""
    return accounts.selectExpr(
        "*", *(f"{utilization_pct(n)} AS pct_d{n}" for n in horizons)
    )


def enrich_accounts(
    accounts: DataFrame,
    rules: Sequence[PolicyRule] | None = None,
    log: DataFrame | None = None,
    start_date: date = START_DATE,
    *,
    log_days: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return eligible accounts with cohort and segment added and null attributes filled.

    If ``rules`` is given, add the policy, which is null if no rule matches. If ``log`` is given,
    add the channel and drop the label, which is costly to shuffle and already classified.
    ``log_days`` and ``hot_keys`` are passed to :func:`attribute_channel`.
    """
    base = filter_eligible_accounts(accounts, start_date).withColumn(
        SEGMENT, classify_segment(col(LABEL))
    )
    if rules is not None:
        base = with_policy(base, rules)
    if log is not None:
        base = attribute_channel(
            base.drop(LABEL),
            filter_eligible_events(log, start_date),
            log_days,
            hot_keys,
        )
    return fill_dimensions(base).withColumn(COHORT, cohort_month(CONVERSION_DATE))
