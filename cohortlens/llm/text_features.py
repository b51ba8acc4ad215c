"""Sparse document features: hashed words, structural statistics and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import expand, utf8_bytes
from cohortlens.llm.factorization import SparseRows
from cohortlens.llm.words import hash_shingles, split_words

# Character classes whose relative frequencies are used as features.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#$%&*+=@^_~",
    "|<>/\\[]{}",
)
_KIND_OF_BYTE = np.array(
    [
        [c in kind for kind in (*CHARACTER_KINDS, c)].index(True)
        for c in map(chr, range(256))
    ]
)

# Feature index layout: bias term, bins for each statistic, metadata buckets, word buckets.
NUM_STATISTICS = len(CHARACTER_KINDS) + 5
NUM_BINS = 12
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 16
METADATA_OFFSET = 1 + NUM_STATISTICS * NUM_BINS
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = WORD_OFFSET + WORD_BUCKETS

_TEXT_SHIFT = np.uint64(40)


def extract_text_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one sparse feature row per text, given a list of hashed metadata values for each."""
    words = split_words(texts)
    word_hashes = words.hashes()
    word_counts = words.counts()
    all_rows = np.arange(len(texts))

    # Interpolate each statistic between its two nearest bins so that scores vary smoothly.
    bin_position = _compute_statistics(texts, word_hashes, word_counts) * (NUM_BINS - 1)
    lower_bin = np.minimum(bin_position.astype(np.int64), NUM_BINS - 2)
    bin_features = (1 + np.arange(NUM_STATISTICS) * NUM_BINS + lower_bin).ravel()
    bin_rows = np.repeat(all_rows, NUM_STATISTICS)
    upper_weight = (bin_position - lower_bin).ravel()

    parent_rows = pc.list_parent_indices(metadata).to_numpy()
    metadata_rows, metadata_buckets = _distinct_buckets(
        parent_rows, metadata.flatten().to_numpy(), METADATA_BUCKETS
    )
    word_rows, word_buckets = _distinct_buckets(
        expand(word_counts)[0], word_hashes, WORD_BUCKETS
    )

    feature_groups = [
        (all_rows, np.zeros_like(all_rows), np.ones(len(texts))),
        (bin_rows, bin_features, (1 - upper_weight) / 2),
        (bin_rows, bin_features + 1, upper_weight / 2),
        (
            metadata_rows,
            METADATA_OFFSET + metadata_buckets,
            np.full(len(metadata_buckets), 0.5),
        ),
        (
            word_rows,
            WORD_OFFSET + word_buckets,
            np.bincount(word_rows)[word_rows] ** -0.5,
        ),
    ]
    row_idx, features, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(row_idx, kind="stable")
    row_offsets = np.searchsorted(row_idx[order], np.arange(len(texts) + 1))
    return SparseRows(
        row_offsets, features[order].astype(np.int32), values[order].astype(np.float32)
    )


def _compute_statistics(
    texts: pa.Array, word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute character ratios, length, word length and repetition per text, scaled to [0, 1]."""
    data, offsets = utf8_bytes(texts)
    n = len(texts)
    byte_lengths = np.diff(offsets)
    num_kinds = len(CHARACTER_KINDS) + 1
    flat_idx = np.repeat(np.arange(n) * num_kinds, byte_lengths) + _KIND_OF_BYTE.take(
        data
    )
    kind_counts = np.bincount(flat_idx, minlength=n * num_kinds).reshape(n, num_kinds)

    def compute_repetition_ratio(width: int) -> np.ndarray:
        row_idx, shingle_hashes = hash_shingles(word_hashes, word_counts, width)
        total = np.bincount(row_idx, minlength=n)
        distinct = np.bincount(
            _distinct_buckets(row_idx, shingle_hashes, 1 << 40)[0], minlength=n
        )
        return (total - distinct) / np.maximum(total, 1)

    columns = [
        np.sqrt(kind_counts[:, :-1] / np.maximum(byte_lengths, 1)[:, None]),
        np.log2(word_counts + 1) / 14,
        kind_counts[:, [0, 1, -1]].sum(axis=1) / np.maximum(word_counts, 1) / 14,
        *map(compute_repetition_ratio, (1, 2, 5)),
    ]
    return np.minimum(np.column_stack(columns), 1)


def _distinct_buckets(
    row_idx: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hash bucket) pairs as two arrays."""
    mask = np.uint64(num_buckets - 1)
    pairs = np.sort(
        row_idx.astype(np.uint64) << _TEXT_SHIFT | hashes.astype(np.uint64) & mask
    )
    pairs = pairs[np.diff(pairs, prepend=~pairs[:1]) != 0]
    return (pairs >> _TEXT_SHIFT).astype(np.int64), (pairs & mask).astype(np.int64)
