"""Attribute accounts to channels by joining them to the acquisition log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortlens.operators.ordering import get_latest_per_key
from cohortlens.operators.skew import HotKeys, lookup_join
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    CHANNEL,
    CONVERSION_DATE,
    CUSTOMER,
    LOG_CHANNEL,
    LOG_DAY,
    LOG_TIME,
    UNKNOWN,
)

TOUCH_KEY = (CUSTOMER, LOG_DAY)


def fill_missing_channel(log: DataFrame) -> DataFrame:
    """Select the touch key, event time and channel, replacing null channels with ``UNKNOWN``."""
    channel_sql = f"coalesce({LOG_CHANNEL}, '{UNKNOWN}') AS {CHANNEL}"
    return log.selectExpr(*TOUCH_KEY, LOG_TIME, channel_sql)


def filter_joinable_events(log: DataFrame) -> DataFrame:
    """Return events with a non-null customer and day, with missing channels filled."""
    return fill_missing_channel(log).filter(
        f"{CUSTOMER} IS NOT NULL AND {LOG_DAY} IS NOT NULL"
    )


def get_latest_daily_events(events: DataFrame) -> DataFrame:
    """Return the latest event per customer and day, breaking ties by ascending channel."""
    return get_latest_per_key(events, TOUCH_KEY, LOG_TIME, CHANNEL)


def build_daily_touches(log: DataFrame) -> DataFrame:
    """Deduplicate the log into *touches*: one event per customer and day.

    A customer's touch count is bounded by the number of days, regardless of event volume.
    """
    return get_latest_daily_events(filter_joinable_events(log))


def join_same_day_touch(
    accounts: DataFrame, touches: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the channel of the conversion-day touch, and a ``matched`` flag set if one exists."""
    lookup = touches.selectExpr(
        CUSTOMER, f"{LOG_DAY} AS {CONVERSION_DATE}", f"{CHANNEL} AS _found"
    )
    return lookup_join(accounts, lookup, ACCOUNT_KEY, hot_keys=hot_keys).selectExpr(
        "* EXCEPT (_found)",
        f"coalesce(_found, '{UNKNOWN}') AS {CHANNEL}",
        "_found IS NOT NULL AS matched",
    )


def attribute_channel(
    accounts: DataFrame,
    log: DataFrame,
    log_days: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the last channel logged on the conversion day. No account is added or dropped.

    ``log_days`` is a predicate on the days to look up. It is applied to the touches so that cached
    touches for the full log can be reused. Without a cache, Spark pushes it down to the log scan.
    """
    touches = build_daily_touches(log)
    if log_days is not None:
        touches = touches.filter(log_days)
    return join_same_day_touch(accounts, touches, hot_keys).drop("matched")


def with_recent_touches(
    accounts: DataFrame, touches: DataFrame, lookback_days: int
) -> DataFrame:
    """Add ``path``: the touches 0 to ``lookback_days`` days before conversion, oldest first.

    Joining on customer alone would produce a cross product of a shared login's accounts and
    touches. Instead, time is binned and each touch is assigned to the one or two bins in which
    it can precede a conversion. Each account then joins to a single short array of touches.
    """

    def time_bin(day_sql: str) -> str:
        return f"floor(({day_sql}) / {4 * (lookback_days + 1)})"

    day_sql = f"unix_date({LOG_DAY})"
    binned_touches = (
        touches.selectExpr(
            CUSTOMER,
            f"explode(sequence({time_bin(day_sql)}, {time_bin(f'{day_sql} + {lookback_days}')})) AS _span",
            f"struct({LOG_DAY}, {LOG_TIME}, {CHANNEL}) AS touch",
        )
        .groupBy(CUSTOMER, "_span")
        .agg(expr("sort_array(collect_list(touch)) AS _nearby"))
    )
    binned_accounts = accounts.withColumn(
        "_span", expr(time_bin(f"unix_date({CONVERSION_DATE})"))
    )
    in_lookback = (
        f"t -> datediff({CONVERSION_DATE}, t.{LOG_DAY}) BETWEEN 0 AND {lookback_days}"
    )
    return lookup_join(binned_accounts, binned_touches, [CUSTOMER, "_span"]).selectExpr(
        "* EXCEPT (_span, _nearby)",
        f"coalesce(filter(_nearby, {in_lookback}), array()) AS path",
    )
