"""Data quality audits of the source tables, intended to run before a refresh."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit
from pyspark.sql.types import StringType

from cohortlens.functions.cohorts import cohort_month
from cohortlens.functions.measures import ROWS, money_total, total
from cohortlens.operators.aggregate import finish, term_sums, totals
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.prepare import with_policy
from cohortlens.operators.revisions import filter_complete_keys
from cohortlens.operators.skew import join_small
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    AMOUNTS,
    COHORT,
    CONVERSION_DATE,
    CUSTOMER,
    DEBT,
    START_DATE,
    INSTANT_SPEND,
    LIMIT,
    OVERDUE,
    POLICY,
    RUN_DATE,
    SPEND,
    UNKNOWN,
)
from cohortlens.sources.readers import (
    Source,
    create_literal_df,
    read_accounts,
    read_rules,
    read_table,
)
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import checkpointed, resolve_output_folder


def _with_default_cohort(accounts: DataFrame) -> DataFrame:
    """Add the cohort column, using ``UNKNOWN`` for null dates so that audits cover every row."""
    return accounts.withColumn(
        COHORT, coalesce(cohort_month(CONVERSION_DATE), lit(UNKNOWN))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and top-value counts for every column in a single scan."""
    unpivot_exprs = [(f"'{name}'", f"string({name})") for name in df.columns]
    column_stats = (
        explode_variants(df, ["column_name", "value"], unpivot_exprs)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    schema_df = create_literal_df(
        df.sparkSession,
        "column_name string, is_text boolean",
        [(field.name, isinstance(field.dataType, StringType)) for field in df.schema],
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        schema_df.join(column_stats, "column_name", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "column_name", *count_columns, "if(is_text, max_length, NULL) AS max_length"
        )
    )


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, cardinality, skew and maximum length for each column of both source tables."""

    def profile_table(table: str) -> DataFrame:
        column_stats = profile_columns(read_table(spark, source, table))
        return column_stats.select(lit(table).alias("table_name"), "*")

    return profile_table("accounts").unionByName(profile_table("channel_log"))


def quality_checks(run_date: date) -> dict[str, str]:
    """Return the checks the measures rely on, mapping each name to its SQL failure condition."""
    any_of = " OR ".join
    return {
        "null_customer": f"{CUSTOMER} IS NULL",
        "future_date": f"{CONVERSION_DATE} > DATE '{run_date}'",
        "bad_limit": f"({LIMIT} > 0) IS NOT TRUE",
        "negative_amount": f"least({', '.join(AMOUNTS)}) < 0",
        "spend_decreases": any_of(
            f"{b} < {a}" for a, b in combinations(SPEND.values(), 2)
        ),
        "pix_above_spend": any_of(
            f"{INSTANT_SPEND[n]} > {SPEND[n]}" for n in INSTANT_SPEND
        ),
        "overdue_above_debt": any_of(f"{OVERDUE[m]} > {DEBT[m]}" for m in DEBT),
        "one_sided_debt": any_of(
            f"isnull({OVERDUE[m]}) != isnull({DEBT[m]})" for m in DEBT
        ),
    }


def account_quality_checks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count failures per check and cohort, and write the failing rows to a review table.

    Failures are counted from the review table, so the wide source columns are scanned only once.
    """
    checks = quality_checks(run_date)
    accounts = read_accounts(spark, source)
    check_exprs = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in checks.items()
    )
    review_table = Table(
        spark, f"{resolve_output_folder(spark, target)}/accounts_to_review"
    )
    review_table.replace(
        accounts.filter(" OR ".join(checks.values())).selectExpr(
            "*", f"array_except(array({check_exprs}), array(NULL)) AS failed_checks"
        )
    )
    failure_counts = (
        _with_default_cohort(review_table.read())
        .select(COHORT, explode("failed_checks").alias("check_name"))
        .groupBy(COHORT, "check_name")
        .agg(count("*").alias("failed"))
    )
    return (
        _with_default_cohort(accounts)
        .groupBy(COHORT)
        .agg(count("*").alias("checked"))
        .withColumn("check_name", explode(lit(list(checks))))
        .join(failure_counts, [COHORT, "check_name"], "left")
        .fillna({"failed": 0})
    )


def eligibility_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all source rows by cohort and outcome: an exclusion reason, or ``classified``."""
    outcome = f"""CASE WHEN {CONVERSION_DATE} IS NULL THEN 'no_date'
                       WHEN {CONVERSION_DATE} < DATE '{START_DATE}' THEN 'before_cutoff'
                       WHEN ({LIMIT} > 0) IS NOT TRUE THEN 'no_limit'
                       WHEN {POLICY} IS NULL THEN 'no_policy'
                       ELSE 'classified' END"""
    accounts = with_policy(read_accounts(spark, source), read_rules(spark, source))
    outcomes_df = _with_default_cohort(accounts).withColumn("outcome", expr(outcome))
    keys = [COHORT, "outcome"]
    measures = [total("row_count", ROWS), money_total("limit_total", LIMIT)]
    aggregated_df = (
        totals(outcomes_df, [*keys, CUSTOMER], measures)
        .groupBy(*keys)
        .agg(count(CUSTOMER).alias("customers"), *term_sums(measures))
    )
    return finish(aggregated_df, [*keys, "customers"], measures).select(
        *keys, "row_count", "customers", "limit_total"
    )


def duplicate_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (customer, conversion date) keys and the columns in which their rows differ.

    Duplicates are detected on the key columns first, so full rows are compared only for those keys.
    """
    accounts = filter_complete_keys(read_accounts(spark, source))
    duplicate_keys = checkpointed(
        accounts.groupBy(*ACCOUNT_KEY).count().filter("count > 1")
    )
    diff_exprs = ", ".join(
        f"if(min({c}) < max({c}) OR count({c}) NOT IN (0, count(*)), '{c}', NULL)"
        for c in accounts.columns
        if c not in ACCOUNT_KEY
    )
    return (
        join_small(accounts, duplicate_keys, ACCOUNT_KEY, "left_semi")
        .groupBy(*accounts.columns)
        .count()
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
        )
    )
