"""Numeric kernels that run in Python on the executors, always on aggregated rows.

This module imports nothing from the package and is pickled by value, so executors need only NumPy,
pandas and Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Add ``fitted_rate``, the non-decreasing least-squares fit of ``bads / cl`` on ``use_pct``."""
    points = points.sort_values("use_pct")
    pools: list[tuple[int, int, int]] = []
    for bads, total in zip(points["bads"], points["cl"], strict=True):
        num_points = 1
        while pools and pools[-1][0] * total > bads * pools[-1][1]:
            prev_bads, prev_total, prev_num_points = pools.pop()
            bads, total, num_points = (
                bads + prev_bads,
                total + prev_total,
                num_points + prev_num_points,
            )
        pools.append((bads, total, num_points))
    rates = [
        bads / total for bads, total, num_points in pools for _ in range(num_points)
    ]
    return points.assign(fitted_rate=rates)


def bootstrap_rate_interval(
    bins: pd.DataFrame, keys: Sequence[str], resamples: int
) -> pd.DataFrame:
    """Return the 95% percentile bootstrap confidence interval for a group's delinquency rate."""
    bins = bins.sort_values(["debt_bin", "residual_bin"])
    counts = bins["accounts"].to_numpy()
    means = bins[["debt", "overdue"]].to_numpy() / counts[:, None]
    draws = np.random.default_rng(0).multinomial(
        counts.sum(), counts / counts.sum(), resamples
    )
    debt, overdue = (draws @ means).T
    low, high = np.percentile(100 * overdue / debt, [2.5, 97.5])
    return bins[list(keys)].head(1).assign(ci_low=low, ci_high=high)


def expected_visits(moves: pd.DataFrame) -> pd.DataFrame:
    """Return the expected visits to ``next`` from ``state`` within one block of a Markov chain."""
    states, state_indices = np.unique(
        moves[["state", "next"]].to_numpy(), return_inverse=True
    )
    src, dst = state_indices.reshape(-1, 2).T
    # Inverting the transpose of I - Q needs no row pivoting, so unreachable pairs stay exactly zero.
    system_matrix = np.eye(len(states))
    np.subtract.at(system_matrix, (dst, src), moves["amount"].to_numpy())
    visits = np.linalg.inv(system_matrix).T
    src, dst = np.nonzero(visits)
    return pd.DataFrame(
        {"state": states[src], "next": states[dst], "amount": visits[src, dst]}
    )


def summed_slots(
    batches: Iterable[pa.RecordBatch],
    levels: np.ndarray,
    contribution: Callable[..., np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum the ``contribution`` vectors over one partition of cells and yield the non-zero entries.

    ``contribution`` receives the index in ``levels`` of each cell's levels, and the remaining
    columns as keyword arguments.
    """
    total = np.zeros(1)
    for batch in batches:
        if len(batch):
            active = np.searchsorted(levels, batch["levels"].flatten()).reshape(
                len(batch), -1
            )
            other_columns = {
                name: batch[name].to_numpy()
                for name in batch.schema.names
                if name != "levels"
            }
            total = total + contribution(active, **other_columns)
    nonzero_indices = np.flatnonzero(total)
    yield pa.record_batch({"slot": nonzero_indices, "amount": total[nonzero_indices]})


def raked_margin(
    active: np.ndarray, cl: np.ndarray, scales: np.ndarray, factor: int
) -> np.ndarray:
    """Return one factor's marginal totals, weighting each row by the product of its scales."""
    return np.bincount(active[:, factor], cl * scales[active].prod(axis=1), len(scales))


def logistic_derivatives(
    active: np.ndarray,
    cl: np.ndarray,
    bads: np.ndarray,
    at: np.ndarray,
    common: np.ndarray,
) -> np.ndarray:
    """Concatenate the logistic loss, gradient, Hessian diagonal and ``common`` Hessian block."""
    log_odds = at[active].sum(axis=1)
    softplus = np.logaddexp(0, log_odds)
    gradient = cl * np.exp(log_odds - softplus) - bads
    curvature = cl * np.exp(log_odds - 2 * softplus)

    # Levels outside ``common`` share an extra row and column, which are dropped from the result.
    size = len(common) + 1
    block_index = np.full(len(at), size - 1)
    block_index[common] = np.arange(size - 1)
    pair_indices = (
        block_index[active][:, :, None] * size + block_index[active][:, None, :]
    ).reshape(len(cl), -1)
    block = _sum_per_level(pair_indices, curvature, size * size).reshape(size, size)[
        :-1, :-1
    ]
    level_sums = (
        _sum_per_level(active, values, len(at)) for values in (gradient, curvature)
    )
    return np.concatenate(
        [[(cl * softplus - bads * log_odds).sum()], *level_sums, block.ravel()]
    )


def logistic_curvature(
    active: np.ndarray, cl: np.ndarray, at: np.ndarray, along: np.ndarray
) -> np.ndarray:
    """Return the product of the logistic loss Hessian and the vector ``along``."""
    log_odds = at[active].sum(axis=1)
    curvature = cl * np.exp(log_odds - 2 * np.logaddexp(0, log_odds))
    return _sum_per_level(active, curvature * along[active].sum(axis=1), len(at))


def _sum_per_level(active: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(active.ravel(), np.repeat(values, active.shape[1]), size)
