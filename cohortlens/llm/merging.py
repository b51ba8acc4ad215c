"""Byte pair encoding (BPE) merges, applied lowest rank first and leftmost first on ties."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import expand, list_array, utf8_bytes

Ranks = Mapping[bytes, int]

# Vectorized merging takes one pass per merge, so it is only used for pieces up to this size.
SHORT_PIECE_BYTES = 64

_NO_RANK = (1 << 31) - 1


class PairMerger:
    """Apply BPE merges to a batch of pieces using a lookup from token pair to merged token."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = dict(ranks)
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(rank_by_pair), np.int64)
        self._made = np.array([*rank_by_pair.values(), _NO_RANK])

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the list of token IDs for each piece. Pieces must be non-empty."""
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        short_idx = np.flatnonzero(~is_long)
        results = [
            (short_idx[piece_idx], ids)
            for piece_idx, ids in self._in_step(pieces.take(short_idx))
        ]
        for i in np.flatnonzero(is_long):
            ids = merge_by_heap(pieces[i].as_py(), self._ranks)
            results.append((np.full(len(ids), i), ids))
        piece_idx, ids = map(
            np.concatenate, zip((short_idx[:0], short_idx[:0]), *results, strict=True)
        )
        order = np.argsort(piece_idx, kind="stable")
        offsets = np.searchsorted(piece_idx[order], np.arange(len(pieces) + 1))
        return list_array(ids[order].astype(np.int32), offsets)

    def _in_step(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per piece per pass, yielding (piece indices, IDs) of finished pieces."""
        data, offsets = utf8_bytes(pieces)
        piece_idx = expand(np.diff(offsets))[0]
        ids = self._of_byte[data]
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_idx, prepend=-1))
            pair_ranks = self._made[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            pair_ranks[starts - 1] = _NO_RANK
            best_idx = (
                np.minimum.reduceat(pair_ranks << 32 | np.arange(len(ids)), starts)
                & 0xFFFFFFFF
            )
            can_merge = pair_ranks[best_idx] != _NO_RANK
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            yield piece_idx[~active], ids[~active]
            best_idx = best_idx[can_merge]
            ids[best_idx], active[best_idx + 1] = pair_ranks[best_idx], False
            piece_idx, ids = piece_idx[active], ids[active]


def merge_by_heap(piece: bytes, ranks: Ranks) -> list[int]:
    """Return the token IDs for one piece of ``n`` bytes, using a heap for ``O(n log n)`` time."""
    size, get_rank = len(piece), ranks.get
    # Tokens form a doubly linked list indexed by start offset. An end of zero marks a token that
    # was merged into its predecessor.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
