"""Prediction and log-loss gradient for a factorization machine over sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortlens.llm.batches import expand, counts_to_offsets


class SparseRows(NamedTuple):
    """Sparse rows in CSR format.

    Row ``r`` is the slice ``bounds[r]:bounds[r + 1]`` of ``features`` and ``values``. Every row
    must have at least one feature and no duplicate features.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at ``indices``, in the given order."""
        sizes = np.diff(self.bounds)[indices]
        row_idx, offsets = expand(sizes)
        entry_idx = self.bounds[indices][row_idx] + offsets
        return SparseRows(
            counts_to_offsets(sizes), self.features[entry_idx], self.values[entry_idx]
        )


def predict_proba(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the sigmoid of ``sum w[i] x[i] + sum over i < j of <v[i], v[j]> x[i] x[j]`` per row.

    ``parameters`` has one row per feature: its weight ``w`` followed by its latent factors ``v``.
    The pairwise term is computed in linear time as ``(square of sum - sum of squares) / 2``.
    """
    return _forward(parameters, rows)[0]


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features in ``rows`` and the gradient of the mean log loss for each."""
    probabilities, terms, sums = _forward(parameters, rows)
    row_idx, _ = expand(np.diff(rows.bounds))
    gradients = sums[row_idx] - terms
    gradients[:, 0] = 1
    gradients *= ((probabilities - labels)[row_idx] * rows.values / len(labels))[
        :, None
    ]
    order = np.argsort(rows.features, kind="stable")
    starts = np.flatnonzero(np.diff(rows.features[order], prepend=-1))
    return rows.features[order[starts]], np.add.reduceat(gradients[order], starts)


def _forward(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, ...]:
    terms = parameters[rows.features] * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.bounds[:-1])
    sum_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
    )
    logits = (
        sums[:, 0] + (np.square(sums[:, 1:], dtype=float).sum(axis=1) - sum_squares) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, terms, sums
