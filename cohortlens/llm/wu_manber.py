"""Wu-Manber multi-pattern search for fixed-length word sequences, using words as the alphabet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import expand
from cohortlens.llm.words import GOLDEN_GAMMA, Words, mix64

BLOCK_WORDS = 2

# Words per search lane. Each lane has one cursor, and all cursors advance in one vectorized step.
LANE_WORDS = 128

_SUFFIX_MASK = np.uint64(0xFFFFFF << 40)


class WuManber:
    """A matcher for the patterns of ``length`` words that begin at ``starts`` in ``source``.

    Identical patterns are deduplicated; ``pattern_of`` maps each start to its pattern id.
    """

    def __init__(self, source: Words, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._block = BLOCK_WORDS if length > BLOCK_WORDS else 1
        self._spellings = source.spellings()
        hashes = source.hashes()

        # Allocate several slots per block so that most non-matching blocks get the maximum shift.
        table_bits = min(max((16 * len(starts)).bit_length(), 16), 26)
        self._slot_shift = np.uint64(64 - table_bits)
        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            block_hashes = _hash_window(
                hashes.take, starts + length - shift, self._block
            )
            self._shifts[block_hashes >> self._slot_shift] = shift

        keys = self._bucket_keys(hashes.take, starts + length)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        is_new = np.ones(len(keys), bool)
        is_new[duplicate_idx] = ~self._equal(
            self._spellings, starts[duplicate_idx], starts[duplicate_idx - 1]
        )
        self._keys = keys[is_new]
        self._starts = starts[is_new]
        self.pattern_of = np.empty(len(order), np.int64)
        self.pattern_of[order] = np.cumsum(is_new) - 1

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of every match within a single text."""
        ends = self._possible_ends(words)
        text_starts = words.word_bounds[np.searchsorted(words.word_bounds, ends) - 1]
        ends = ends[ends - self.length >= text_starts]

        keys = self._bucket_keys(words.hashes, ends)
        first_pattern = np.searchsorted(self._keys, keys)
        candidate_idx, offsets = expand(
            np.searchsorted(self._keys, keys, "right") - first_pattern
        )
        starts = ends[candidate_idx] - self.length
        pattern_ids = first_pattern[candidate_idx] + offsets
        is_match = self._equal(words.spellings(), starts, self._starts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Return candidate end positions, where the shift is 0. Skipped words are never hashed."""
        cursors = np.arange(self.length, len(words.starts) + 1, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(words.starts) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                _hash_window(words.hashes, cursors, self._block) >> self._slot_shift
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, get_hashes, ends: np.ndarray) -> np.ndarray:
        """Build keys with the last block's hash in the high bits and the prefix hash in the rest.

        Sorting by this key groups patterns with the same suffix into a bucket, and the prefix
        narrows the search within it. Thousands of items from one template can share a suffix.
        """
        suffix_hash = _hash_window(get_hashes, ends, self._block)
        prefix_hash = _hash_window(
            get_hashes, ends - self._block, self.length - self._block
        )
        return (suffix_hash & _SUFFIX_MASK) | (prefix_hash & ~_SUFFIX_MASK)

    def _equal(
        self, tokens: pa.Array, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Compare the words at ``starts`` byte for byte with the patterns at ``pattern_starts``."""
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            actual = tokens.take(2 * (starts + offset))
            expected = self._spellings.take(2 * (pattern_starts + offset))
            is_equal &= pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        return is_equal


def _hash_window(get_hashes, ends: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash of the ``width`` words preceding each end position."""
    window_hashes = np.zeros(len(ends), np.uint64)
    for lag in range(width, 0, -1):
        window_hashes = mix64(window_hashes * GOLDEN_GAMMA + get_hashes(ends - lag))
    return window_hashes
