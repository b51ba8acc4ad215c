"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from cohortlens.llm.batches import (
    binary_array,
    list_array,
    counts_to_offsets,
    make_text_udf,
    utf8_bytes,
)
from cohortlens.llm.columns import sanitize_text, with_struct_fields
from cohortlens.llm.merging import PairMerger, Ranks
from cohortlens.llm.pretokenizer import PreTokenizer

# Each task caches the tokens of its pieces. The cache resets once the added pieces exceed this size.
CACHE_BYTES = 4 << 20

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"
_DECODED_SCHEMA = "decoded binary"


def load_ranks(
    name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> dict[bytes, int]:
    """Load a file of ``<base64 token> <rank>`` lines from ``folder`` (default ``$TOKENIZER_DIR``)."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    entries = (line.rpartition(b" ") for line in lines if line)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{name} is not byte-level: some single bytes have no rank")
    return ranks


def encode(df: DataFrame, ranks: Ranks, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset at which each token starts.

    The ids match tiktoken's output without special tokens. Tokens ``i`` to ``j - 1`` decode to the
    bytes between offsets ``i`` and ``j``. Null and empty texts produce empty lists, texts are never
    truncated, and each row is encoded independently, including duplicates. Existing columns with
    the output names are replaced. No shuffle is required.
    """
    return with_struct_fields(
        df, make_text_udf(Encoder(ranks), _ENCODED_SCHEMA)(sanitize_text(text))
    )


def decode(df: DataFrame, ranks: Ranks, ids: str = "token_ids") -> DataFrame:
    """Decode lists of token ids to bytes, adding or replacing the ``decoded`` column.

    The result is binary because a slice of tokens may end in the middle of a character. A null list
    is treated as empty. A null or out-of-vocabulary id makes the result null.
    """
    id_lists = coalesce(col(ids), array().cast("array<int>"))
    return with_struct_fields(
        df, make_text_udf(Decoder(ranks), _DECODED_SCHEMA)(id_lists)
    )


def round_trip(df: DataFrame, ranks: Ranks, text: str = "text") -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder, decoder = Encoder(ranks), Decoder(ranks)

    def kernel(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids, offsets = encoder(texts)
        return ids, offsets, *decoder(ids)

    return with_struct_fields(
        df,
        make_text_udf(kernel, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}")(
            sanitize_text(text)
        ),
    )


class Encoder:
    """Encodes batches of texts, running BPE merges only on cache misses."""

    def __init__(self, ranks: Ranks) -> None:
        self._splitter = PreTokenizer()
        self._merger = PairMerger(ranks)
        self._lengths = (
            pc.binary_length(_build_vocabulary(ranks)).fill_null(0).to_numpy()
        )
        # Seed the cache with the vocabulary, since a piece that is already a token needs no merging.
        vocab_id_lists = list_array(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )
        self._cache = self._first_cache = (
            pa.array(list(ranks), pa.large_binary()),
            vocab_id_lists,
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, text_offsets = utf8_bytes(texts)
        piece_starts = self._splitter.piece_starts(data, text_offsets)
        ids = self._tokens(
            binary_array(data, np.append(piece_starts, len(data)))
        ).flatten()

        byte_offsets = counts_to_offsets(self._lengths[ids.to_numpy()])
        list_offsets = np.searchsorted(byte_offsets, text_offsets)
        token_offsets = byte_offsets[:-1] - np.repeat(
            text_offsets[:-1], np.diff(list_offsets)
        )
        return list_array(ids, list_offsets), list_array(
            token_offsets.astype(np.int32), list_offsets
        )

    def _tokens(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece and update the cache.

        Dictionary encoding preserves first-seen order, so new pieces come after the cached ones.
        """
        cached_pieces, tokens = self._cache
        dict_array = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        tokens = pa.concat_arrays(
            [tokens, self._merger(dict_array.dictionary[len(cached_pieces) :])]
        )
        fits_in_cache = (
            dict_array.dictionary.nbytes - self._first_cache[0].nbytes <= CACHE_BYTES
        )
        self._cache = (
            (dict_array.dictionary, tokens) if fits_in_cache else self._first_cache
        )
        return tokens.take(dict_array.indices[len(cached_pieces) :])


class Decoder:
    """Decodes batches of token id lists by concatenating the bytes of their tokens."""

    def __init__(self, ranks: Ranks) -> None:
        self._tokens = _build_vocabulary(ranks)

    def __call__(self, id_lists: pa.Array) -> tuple[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        list_offsets = counts_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return (pc.binary_join(list_array(tokens, list_offsets), b""),)


def _build_vocabulary(ranks: Ranks) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
