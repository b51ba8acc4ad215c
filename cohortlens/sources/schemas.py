"""Source table schemas and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortlens.portfolio import (
    AMOUNTS,
    ATTRIBUTES,
    CONVERSION_DATE,
    CUSTOMER,
    LABEL,
    LOG_CHANNEL,
    LOG_DAY,
    LOG_TIME,
    POLICY,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MONEY = DecimalType(18, 2)

ACCOUNTS = _build_schema(
    {
        CUSTOMER: LongType(),
        CONVERSION_DATE: DateType(),
        LABEL: StringType(),
        **dict.fromkeys(AMOUNTS, MONEY),
        **dict.fromkeys(ATTRIBUTES, StringType()),
    }
)
CHANNEL_LOG = _build_schema(
    {
        CUSTOMER: LongType(),
        LOG_DAY: DateType(),
        LOG_TIME: TimestampNTZType(),
        LOG_CHANNEL: StringType(),
    }
)
REVISIONS = _build_schema(
    {
        "revision_id": LongType(),
        "revised_at": TimestampNTZType(),
        "is_deleted": BooleanType(),
        **{field.name: field.dataType for field in ACCOUNTS},
    }
)
LATE_EVENTS = _build_schema(
    {
        "delivery_id": LongType(),
        "loaded_at": TimestampNTZType(),
        **{field.name: field.dataType for field in CHANNEL_LOG},
    }
)
ACCOUNT_LINES = _build_schema(
    {"line_id": LongType(), "file_name": StringType(), "line_text": StringType()}
)
CHANNEL_MESSAGES = _build_schema(
    {"message_id": LongType(), "sent_at": TimestampNTZType(), "payload": StringType()}
)
RULES = _build_schema(
    {
        "rule_id": LongType(),
        "match_kind": StringType(),
        "match_text": StringType(),
        POLICY: StringType(),
    }
)

SCHEMAS = {
    "accounts": ACCOUNTS,
    "channel_log": CHANNEL_LOG,
    "account_revisions": REVISIONS,
    "late_channel_events": LATE_EVENTS,
    "account_lines": ACCOUNT_LINES,
    "channel_messages": CHANNEL_MESSAGES,
    "policy_rules": RULES,
    "draft_rules": RULES,
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in schema order and cast them to their types.

    Names are matched case-insensitively and extra columns are dropped. Timestamps can be cast to
    dates. Casts between numeric types and from TIMESTAMP to TIMESTAMP_NTZ are allowed, but fail the
    job at runtime if they would change a value. Any other mismatch raises :class:`SchemaError`.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif cast_sql := _cast_expr(table, field, actual_types[field.name]):
            select_exprs.append(f"{cast_sql} AS {field.name}")
        else:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table} does not fit its schema: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _cast_expr(table: str, field: StructField, actual: DataType) -> str | None:
    """Return SQL that casts a column to its declared type, or None if the cast is not allowed."""
    name, expected = field.name, field.dataType
    if _is_safe_cast(actual, expected):
        return f"CAST({name} AS {expected.simpleString()})"
    both_numeric = isinstance(actual, NumericType) and isinstance(expected, NumericType)
    if not both_numeric and (actual, expected) != (TimestampType(), TimestampNTZType()):
        return None
    cast = f"try_cast({name} AS {expected.simpleString()})"
    error_message = (
        f"'{table}.{name} holds ' || {name} || ', not a {expected.simpleString()}'"
    )
    is_lossless = f"try_cast({cast} AS {actual.simpleString()}) <=> {name}"
    return f"if({is_lossless}, {cast}, raise_error({error_message}))"


def _is_safe_cast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        extra_int_digits = (
            expected.precision - expected.scale - (actual.precision - actual.scale)
        )
        return actual.scale <= expected.scale and extra_int_digits >= 0
    if expected == DateType():
        return isinstance(actual, (DateType, TimestampType, TimestampNTZType))
    return actual == expected or (
        expected == LongType() and isinstance(actual, IntegralType)
    )
