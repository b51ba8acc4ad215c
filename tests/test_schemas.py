"""Tests that source columns are cast to their declared types only when the cast is lossless."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from cohortlens.portfolio import LIMIT
from cohortlens.sources.readers import MAX_RULES_SETTING, create_literal_df, read_rules
from cohortlens.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from tests.support import RULES, values


def conform_value(spark, column, value_expr):
    table = "channel_log" if column == "dt_congrats" else "accounts"
    null_row_df = create_literal_df(
        spark, SCHEMAS[table], [[None] * len(SCHEMAS[table])]
    )
    return values(
        conform_to_schema(null_row_df.withColumn(column, expr(value_expr)), table),
        column,
    )[0][0]


@pytest.mark.parametrize(
    ("column", "value", "expected"),
    [
        ("cus_cust_id", "7S", 7),
        ("cus_cust_id", "7D", 7),
        ("cus_cust_id", "double(NULL)", None),
        (LIMIT, "CAST(0.25 AS DECIMAL(38, 9))", Decimal("0.25")),
        (LIMIT, "0.1D", Decimal("0.10")),
        ("fecha_conversao", "TIMESTAMP_NTZ '2025-04-10 23:59:00'", date(2025, 4, 10)),
    ],
)
def test_accepts_lossless_cast(spark, column, value, expected):
    assert conform_value(spark, column, value) == expected


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("cus_cust_id", "1.9D"),
        ("cus_cust_id", "1e30"),
        (LIMIT, "CAST(0.004 AS DECIMAL(38, 9))"),
        (LIMIT, "double('NaN')"),
        (LIMIT, "100000000000000000L"),
    ],
)
def test_lossy_cast_fails_at_runtime(spark, column, value):
    with pytest.raises(SparkRuntimeException, match=f"accounts.{column} holds"):
        conform_value(spark, column, value)


@pytest.mark.parametrize(
    ("column", "value"), [("dt_congrats", "DATE '2025-04-10'"), (LIMIT, "'1'")]
)
def test_rejects_incompatible_type(spark, column, value):
    with pytest.raises(SchemaError, match=column):
        conform_value(spark, column, value)


def test_max_rules_is_configurable(spark, empty):
    session = spark.newSession()
    session.conf.set(MAX_RULES_SETTING, len(RULES) - 1)
    with pytest.raises(ValueError, match=MAX_RULES_SETTING):
        read_rules(session, empty)
