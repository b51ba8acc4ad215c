"""Tokenize batches of texts into arrays of word byte offsets, and hash words and shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import binary_array, expand, counts_to_offsets, utf8_bytes

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def splitmix64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at each zero-based index in the corresponding seed's random stream."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


class Words(NamedTuple):
    """Tokenized texts: runs of lowercased ASCII letters, digits and non-ASCII characters.

    Word ``w`` is ``data[starts[w]:ends[w]]``. The bytes of text ``t`` start at ``text_bounds[t]``
    and its words at ``word_bounds[t]``; both ranges end at the next offset.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.word_bounds)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, reading all its bytes in 8-byte chunks."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand(chunk_counts)
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = unaligned_view[starts[word_idx] + 8 * chunk_idx]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        return np.add.reduceat(
            splitmix64(chunks, chunk_idx), counts_to_offsets(chunk_counts)[:-1]
        )

    def spellings(self) -> pa.Array:
        """Return a binary array with words at even indices and separators at odd indices."""
        offsets = np.stack([self.starts, self.ends], axis=1).ravel()
        return binary_array(self.data, np.append(offsets, len(self.data)))


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into words. The input must not contain nulls."""
    data, text_bounds = utf8_bytes(pc.ascii_lower(texts))
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return Words(
        padded, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every ``width``-word shingle, given per-text word counts.

    A text with at least one but fewer than ``width`` words yields one shingle of all its words.
    """
    text_idx, positions = expand(word_counts)
    shingle_hashes = word_hashes.copy()
    for lag in range(1, width):
        lagged_hashes = mix64(word_hashes[:-lag] + np.uint64(lag))
        shingle_hashes[lag:] += lagged_hashes * (positions[lag:] >= lag)
    is_complete = positions >= np.minimum(word_counts, width)[text_idx] - 1
    return text_idx[is_complete], shingle_hashes[is_complete]
