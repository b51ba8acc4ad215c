"""Cluster similar texts within a tile (a bounded candidate set) without materializing pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cohortlens.llm.batches import counts_to_offsets, iter_slices
from cohortlens.llm.darts import split_unit_columns, weighted_shingles


def link_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return ``node, root`` edges between the labels of directly or transitively similar texts.

    The tile has columns ``block, label, text``, and rows sharing a label are already connected.
    With one block, all pairs are candidates; with two blocks, only cross-block pairs are. At most
    one edge is emitted per label, regardless of how many texts are similar.
    """
    tile = tile.sort_by([("block", "ascending"), ("label", "ascending")])
    blocks = tile["block"].to_numpy()
    initial_labels = tile["label"].to_numpy()
    shingle_sets = _ShingleSets(tile["text"].combine_chunks(), width)
    labels = initial_labels.copy()
    last_block_start = np.searchsorted(blocks, blocks[-1])
    for row in range(last_block_start or len(labels)):
        first_candidate = max(row + 1, last_block_start)
        candidates = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[row]
        )
        for candidate in candidates[
            shingle_sets.upper_bounds(row, candidates) >= threshold
        ].tolist():
            if (
                labels[candidate] != labels[row]
                and shingle_sets.similarity(row, candidate) >= threshold
            ):
                min_label, max_label = sorted((labels[row], labels[candidate]))
                labels[labels == max_label] = min_label
    nodes, first_rows = np.unique(initial_labels, return_index=True)
    is_relabeled = nodes != labels[first_rows]
    return pa.table(
        {"node": nodes[is_relabeled], "root": labels[first_rows][is_relabeled]}
    )


class _ShingleSets:
    """Weighted shingle sets expanded into plain sets, with one element per shingle occurrence."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        batches = [
            weighted_shingles(texts[batch_slice], width)
            for batch_slice in iter_slices(texts)
        ]
        self._sizes = np.concatenate([batch.totals() for batch in batches]).astype(
            np.int64
        )
        elements = np.concatenate([split_unit_columns(batch)[1] for batch in batches])
        self._elements = np.split(elements, counts_to_offsets(self._sizes)[1:-1])

        # Each element flips one bit, so Hamming distance is at most the symmetric difference size.
        num_bits = 64 * (len(elements) // (16 * len(texts)) + 1)
        bit_positions = (elements % np.uint64(num_bits)).astype(np.int64)
        flip_counts = np.zeros(len(texts) * num_bits, np.uint8)
        np.add.at(
            flip_counts,
            np.repeat(np.arange(len(texts)) * num_bits, self._sizes) + bit_positions,
            np.uint8(1),
        )
        self._bitmaps = (
            np.packbits(flip_counts & 1).view(np.uint64).reshape(len(texts), -1)
        )

    def upper_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return similarity upper bounds, which prune most non-matches before the exact check."""
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        )
        hamming_distances = differing_bits.sum(axis=1, dtype=np.int64)
        total_sizes = self._sizes[candidates] + self._sizes[row]
        return (total_sizes - hamming_distances) / (total_sizes + hamming_distances)

    def similarity(self, row: int, candidate: int) -> float:
        """Return the weighted Jaccard similarity: sum(min count) / sum(max count) over shingles."""
        merged = np.sort(
            np.concatenate([self._elements[row], self._elements[candidate]])
        )
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size / (len(merged) - intersection_size)
