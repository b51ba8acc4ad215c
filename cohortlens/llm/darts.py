"""DartMinHash (Christiani, 2020): signatures that estimate weighted Jaccard similarity.

Each element defines a region whose width is its weight and whose vertical axis is the rank, from
zero up. Hashing generates a Poisson process of points ("darts") in each unit cell of the plane,
shared by all sets. A dart hits a set if it falls within one of the set's regions. Each dart hashes
to a signature coordinate, which keeps its minimum-rank dart. The probability that two sets agree on
a coordinate equals their similarity.

Darts are generated in rank order until every coordinate is filled. For ``k`` coordinates this takes
about the total weight plus ``k log k`` darts, rather than ``k`` hashes per element.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.llm.batches import expand
from cohortlens.llm.words import splitmix64, mix64, hash_shingles, split_words

# Inverse CDF lookup table: maps the top 16 bits of a cell's hash to its Poisson(1) dart count.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Ranks are fixed-point with 48 fractional bits, and shingle hashes are truncated to 48 bits.
_FRACTION_BITS = np.uint64(48)
_FRACTION_MASK = np.uint64((1 << 48) - 1)
NO_DART = np.iinfo(np.uint64).max


class WeightedSets(NamedTuple):
    """``size`` sets stored as parallel arrays, sorted by set index (``owners``), then by element."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.size)


def weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return the word shingles of up to 65,536 texts, weighted by their frequency in each text."""
    words = split_words(texts)
    set_ids, hashes = hash_shingles(words.hashes(), words.counts(), shingle_size)
    keys = np.sort(
        set_ids.astype(np.uint64) << _FRACTION_BITS | hashes & _FRACTION_MASK
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return WeightedSets(
        len(texts),
        (keys >> _FRACTION_BITS).astype(np.int64),
        keys & _FRACTION_MASK,
        counts,
    )


def split_unit_columns(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split regions into unit-width columns and return each one's set index, hash and coverage."""
    element_idx, positions = expand(np.ceil(sets.weights).astype(np.int64))
    coverage = np.minimum(sets.weights[element_idx] - positions, 1)
    return (
        sets.owners[element_idx],
        splitmix64(sets.elements[element_idx], positions),
        coverage,
    )


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute the minimum dart rank per set and coordinate, or ``NO_DART`` for an empty set."""
    signatures = np.full((sets.size, num_hashes), NO_DART)
    set_ids, column_hashes, coverage = split_unit_columns(sets)
    # Cover enough rows of cells per iteration to fill most signatures in a single pass.
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    rows_per_iter = np.ceil(target_darts / np.maximum(sets.totals(), 1)).astype(
        np.int64
    )
    iteration = 0
    while len(set_ids):
        column_idx, row_offsets = expand(rows_per_iter[set_ids])
        rows = (
            row_offsets + iteration * rows_per_iter[set_ids][column_idx]
            if iteration
            else row_offsets
        )
        cell_hashes = splitmix64(column_hashes[column_idx], rows)
        cell_idx, dart_idx = expand(_POISSON_COUNT_TABLE[cell_hashes >> _FRACTION_BITS])
        darts = splitmix64(cell_hashes[cell_idx], dart_idx)
        if (coverage < 1).any():
            in_region = mix64(darts) < coverage[column_idx[cell_idx]] * 2.0**64
            cell_idx = cell_idx[in_region]
            darts = darts[in_region]

        coordinates = ((darts >> _FRACTION_BITS).astype(np.int64) * num_hashes) >> 16
        ranks = (
            rows[cell_idx].astype(np.uint64) << _FRACTION_BITS | darts & _FRACTION_MASK
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids[column_idx[cell_idx]] * num_hashes + coordinates,
            ranks,
        )

        incomplete = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        column_hashes = column_hashes[incomplete]
        coverage = coverage[incomplete]
        iteration += 1
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates, salted by position to distinguish bands."""
    num_sets, num_hashes = signatures.shape
    hashed = splitmix64(signatures, np.arange(num_hashes))
    return (
        hashed.reshape(num_sets, num_bands, num_hashes // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
