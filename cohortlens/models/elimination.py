"""Exact solver for sparse absorbing Markov chains, using block elimination.

Matrices are DataFrames of ``state, next, amount``. Each round partitions the states into blocks and
eliminates those with no higher-priority neighbour in another block, preferring low-degree states.
Each block is inverted in a task, and paths through it become direct transitions between the
remaining states. Back substitution over the rounds then gives the expected visits for every
transition, the only entries of the inverse that are needed (Takahashi, Fagan and Chen, 1973).
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohortlens.models.kernels import expected_visits
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.skew import join_small
from cohortlens.sources.readers import create_literal_df
from cohortlens.sources.workspace import checkpointed

START, GOAL = 0, 1
BLOCK_STATES = 1_000

_MATRIX_COLUMNS = ["state", "next", "amount"]
_MATRIX_SCHEMA = "state bigint, next bigint, amount double"


class _EliminationRound(NamedTuple):
    """Matrices for the states eliminated in one round: internal transitions, expected visits within
    each block, expected visits after entering from outside, and exit probabilities."""

    inner: DataFrame
    visits: DataFrame
    entries: DataFrame
    exits: DataFrame


def compute_absorption_probabilities(
    transitions: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return the ``START`` to ``GOAL`` probability, ``through`` each ``state`` and ``overall``.

    ``transitions`` holds the transition probabilities. If a state's probabilities sum to less than
    one, the remainder never reaches ``GOAL``.
    """
    states = transitions.selectExpr("explode(array(state, next)) AS own").distinct()
    # Add zero-probability transitions so that their expected visits are computed too.
    zero_entries = [
        ("own", "own", "0D"),
        ("own", f"{START}L", "0D"),
        (f"{GOAL}L", "own", "0D"),
    ]
    zero_entries = explode_variants(
        states.where(_is_transient("own")), _MATRIX_COLUMNS, zero_entries
    )
    transitions = checkpointed(_sum_matrices(transitions, zero_entries))
    rounds = []
    while num_remaining := transitions.where(
        f"state = next AND {_is_transient('state')}"
    ).count():
        elimination, transitions = _eliminate_states(
            transitions,
            _select_independent_blocks(
                transitions, math.ceil(num_remaining / block_states)
            ),
        )
        rounds.append(elimination)

    start_to_goal = transitions.where(f"state = {START} AND next = {GOAL}").first()
    overall_prob = start_to_goal.amount if start_to_goal else 0.0
    endpoint_rows = [
        (START, START, 1.0),
        (GOAL, GOAL, 1.0),
        (GOAL, START, overall_prob),
    ]
    inverse = create_literal_df(transitions.sparkSession, _MATRIX_SCHEMA, endpoint_rows)
    for elimination in reversed(rounds):
        inverse = checkpointed(_back_substitute(elimination, inverse))

    # A state's hitting probability is its expected visits from START divided by those from itself.
    hitting_prob_expr = (
        f"max(if(next = {START}, amount, 0)) / max(if(next = state, amount, 1))"
    )
    return (
        inverse.groupBy(expr(f"if(state = {GOAL}, next, state) AS own"))
        .agg(
            expr(f"{hitting_prob_expr} * max(if(state = {GOAL}, amount, 0)) AS through")
        )
        .where(_is_transient("own"))
        .selectExpr("own AS state", "through", f"{overall_prob!r}D AS overall")
    )


def _is_transient(column: str) -> str:
    return f"{column} NOT IN ({START}, {GOAL})"


def _select_independent_blocks(transitions: DataFrame, num_blocks: int) -> DataFrame:
    """Return at least one ``state, block`` row, such that no transition connects two blocks."""
    transient = transitions.where(
        f"{_is_transient('state')} AND {_is_transient('next')}"
    )
    edges = explode_variants(
        transient, ["state", "next"], [("state", "next"), ("next", "state")]
    )
    rank_expr = f"struct(floor(log(4, count)) AS degree, pmod(state, {num_blocks}) AS block) AS rank"
    ranks = checkpointed(edges.groupBy("state").count().selectExpr("state", rank_expr))
    return checkpointed(
        _join_state_values(edges, ranks)
        .groupBy("state", col("of_state.block").alias("block"))
        .agg(
            expr(
                "max(of_next < of_state AND of_next.block != of_state.block) AS yields"
            )
        )
        .where("NOT yields")
        .drop("yields")
    )


def _eliminate_states(
    transitions: DataFrame, state_blocks: DataFrame
) -> tuple[_EliminationRound, DataFrame]:
    with_blocks = checkpointed(_join_state_values(transitions, state_blocks))

    def submatrix(from_eliminated: bool, to_eliminated: bool) -> DataFrame:
        condition = f"isnotnull(of_state) = {from_eliminated} AND isnotnull(of_next) = {to_eliminated}"
        return with_blocks.where(condition)

    inner = submatrix(True, True)
    outgoing = submatrix(True, False)
    visits = checkpointed(
        inner.groupBy("of_state").applyInPandas(expected_visits, _MATRIX_SCHEMA)
    )
    entries = checkpointed(
        _sum_matrices(_product_terms(submatrix(False, True), visits))
    )
    remaining = checkpointed(
        _sum_matrices(submatrix(False, False), _product_terms(entries, outgoing))
    )
    return (
        _EliminationRound(
            inner,
            visits,
            entries,
            checkpointed(_sum_matrices(_product_terms(visits, outgoing))),
        ),
        remaining,
    )


def _back_substitute(elimination: _EliminationRound, inverse: DataFrame) -> DataFrame:
    """Extend ``inverse`` (expected visits to ``state`` from ``next``) with one round's states."""
    indirect_paths = (
        elimination.entries.toDF("state", "via", "entering")
        .join(elimination.exits.toDF("via", "next", "leaving"), "via")
        .transform(join_small, inverse, ["state", "next"])
    )
    boundary_terms = [
        ("via", "next", "amount * entering"),
        ("state", "via", "leaving * amount"),
    ]
    boundary_visits = checkpointed(
        _sum_matrices(explode_variants(indirect_paths, _MATRIX_COLUMNS, boundary_terms))
    )
    reentry_visits = (
        elimination.inner.select("state", "next")
        .join(elimination.exits.toDF("next", "exit", "leaving"), "next")
        .join(boundary_visits.toDF("state", "exit", "coming_back"), ["state", "exit"])
        .withColumn("amount", expr("leaving * coming_back"))
    )
    return _sum_matrices(
        inverse,
        boundary_visits,
        reentry_visits,
        elimination.visits.toDF("next", "state", "amount"),
    )


def _join_state_values(transitions: DataFrame, state_values: DataFrame) -> DataFrame:
    """Left-join the second column of ``state_values`` as ``of_state`` and ``of_next``."""
    for join_key in ("state", "next"):
        transitions = join_small(
            transitions,
            state_values.toDF(join_key, f"of_{join_key}"),
            [join_key],
            "left",
        )
    return transitions


def _product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unaggregated terms of a matrix product."""
    left_entries = left.selectExpr("state", "next AS via", "amount AS factor")
    right_entries = right.selectExpr("state AS via", "next", "amount")
    return left_entries.join(right_entries, "via").withColumn(
        "amount", expr("factor * amount")
    )


def _sum_matrices(first: DataFrame, *others: DataFrame) -> DataFrame:
    terms = first.select(*_MATRIX_COLUMNS)
    for other in others:
        terms = terms.union(other.select(*_MATRIX_COLUMNS))
    return terms.groupBy("state", "next").agg(F.sum("amount").alias("amount"))
