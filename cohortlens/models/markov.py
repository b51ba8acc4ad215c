"""Markov chain channel attribution, based on the drop in conversion when a channel is removed.

This is the removal effect of Anderl et al., "Mapping the customer journey", 2016.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from cohortlens.models.elimination import (
    BLOCK_STATES,
    GOAL,
    START,
    compute_absorption_probabilities,
)
from cohortlens.operators.attribution import build_daily_touches
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.skew import join_small
from cohortlens.portfolio import CHANNEL, CONVERSION_DATE, CUSTOMER, LOG_DAY
from cohortlens.sources.readers import Source, read_accounts, read_channel_log
from cohortlens.sources.workspace import checkpointed

# Channel states are prefixed so that they cannot collide with the three reserved states.
_CHANNEL_PREFIX = ">"
_START = "start"
_CONVERTED = "converted"
_LOST = "lost"

# Anything below this fraction of the base probability is rounding error and is treated as zero.
_ROUNDING_TOLERANCE = 1e-12


def markov_channel_attribution(
    spark: SparkSession, source: Source, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Compute each channel's removal effect in a first-order Markov chain of customer journeys.

    Journeys are aggregated into transition counts. Removing a channel loses exactly the conversions
    that pass through it, so solving the chain once gives the effect for all channels.
    """
    accounts = read_accounts(spark, source)
    channel_log = read_channel_log(spark, source)
    transition_counts = checkpointed(count_transitions(accounts, channel_log))
    state_totals = checkpointed(
        transition_counts.groupBy("state").agg(F.sum("count").alias("touches"))
    )
    transitions = join_small(
        transition_counts.filter(col("next") != _LOST), state_totals, ["state"]
    ).selectExpr(
        _state_id_expr("state"), _state_id_expr("next"), "count / touches AS amount"
    )
    channel_expr = f"substring(state, {len(_CHANNEL_PREFIX) + 1}) AS {CHANNEL}"
    removed_prob_expr = (
        f"if(through > overall * (1 - {_ROUNDING_TOLERANCE}), 0, overall - through)"
    )
    return (
        state_totals.selectExpr(channel_expr, "touches", _state_id_expr("state"))
        .join(compute_absorption_probabilities(transitions, block_states), "state")
        .selectExpr(
            CHANNEL,
            "touches",
            "overall AS base_probability",
            f"{removed_prob_expr} AS removed_probability",
            "1 - try_divide(removed_probability, base_probability) AS removal_effect",
        )
    )


def count_transitions(accounts: DataFrame, channel_log: DataFrame) -> DataFrame:
    """Count transitions from ``state`` to ``next``, up to each customer's first conversion."""
    first_conversions = accounts.groupBy(CUSTOMER).agg(
        F.min(CONVERSION_DATE).alias(CONVERSION_DATE)
    )
    journey_window = f"OVER (PARTITION BY {CUSTOMER} ORDER BY {LOG_DAY})"
    final_state_expr = f"if({CONVERSION_DATE} IS NULL, '{_LOST}', '{_CONVERTED}')"
    touches = (
        build_daily_touches(channel_log)
        .join(first_conversions, CUSTOMER, "left")
        .filter(f"{CONVERSION_DATE} IS NULL OR {LOG_DAY} <= {CONVERSION_DATE}")
        .withColumn("here", concat(lit(_CHANNEL_PREFIX), CHANNEL))
        .selectExpr(
            "here",
            f"coalesce(lag(here) {journey_window}, '{_START}') AS previous",
            f"if(lead(here) {journey_window} IS NULL, {final_state_expr}, NULL) AS ending",
        )
    )
    transitions = explode_variants(
        touches, ["state", "next"], [("previous", "here"), ("here", "ending")]
    )
    return transitions.filter("next IS NOT NULL").groupBy("state", "next").count()


def _state_id_expr(column: str) -> str:
    reserved_cases = f"WHEN '{_START}' THEN {START} WHEN '{_CONVERTED}' THEN {GOAL}"
    return f"CASE {column} {reserved_cases} ELSE xxhash64({column}) END AS {column}"
