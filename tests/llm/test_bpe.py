"""Tests for byte-level BPE, using tiktoken and a pre-tokenizer regex as references."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from cohortlens.llm import bpe
from cohortlens.llm.batches import SLICE_BYTES, iter_slices, utf8_bytes
from cohortlens.llm.pretokenizer import PreTokenizer
from cohortlens.llm.queries import token_round_trip
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    physical_plan,
    read_rows,
    random_concatenations,
    sha256,
)
from tests.support import collect_records, values

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(t) for n in range(6) for t in itertools.product("'slre1! \n", repeat=n)
    ]
    data, offsets = utf8_bytes(pa.array(texts))
    pieces = np.split(data, PreTokenizer().piece_starts(data, offsets))[1:]
    assert [p.tobytes().decode() for p in pieces] == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_code_point_classification_matches_tiktoken(ranks):
    chars = [
        chr(code_point)
        for code_point in range(0x33000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction suffix is a separate token only after a letter, a number or whitespace.
    texts = [
        "".join(f"{c}'s  {c}" for c in batch)
        for batch in itertools.batched(chars, 5_000)
    ]
    assert bpe.Encoder(ranks)(pa.array(texts))[0].to_pylist() == list(
        map(reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = bpe.load_ranks(name)
    rng = random.Random(1)
    fragments = [
        "'",
        "s",
        "ll",
        " ",
        "  ",
        "\n",
        "12",
        "é",
        "!",
        "the",
        " ",
        "😀",
        "<|endoftext|>",
    ]
    long_pieces = ["a" * 20_001, " " * 5_000, "".join(rng.choices("etaoin", k=20_000))]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(2, fragments, 2_000, 30),
        *long_pieces,
        "word's 1 " * 200_000,
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks)
    rows = sorted(collect_records(decoded_df), key=lambda row: row["doc_id"])
    encode = reference_encoder(ranks)
    token_by_rank = {rank: token for token, rank in ranks.items()}
    for text, row in zip(texts, rows, strict=True):
        assert row["token_ids"] == encode(text or "")
        assert row["decoded"] == (text or "").encode()
        lengths = [len(token_by_rank[rank]) for rank in row["token_ids"]]
        assert row["token_offsets"] == [0, *itertools.accumulate(lengths)][:-1]


def test_full_cache_does_not_affect_encoding(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 500)
    encoder = bpe.Encoder(ranks)
    encode = reference_encoder(ranks)
    for seed in range(6):
        texts = random_concatenations(
            seed, ["in", "ter", "na", "tion", " ", "al"], 1 + 8 * (seed % 3), 40
        )
        assert encoder(pa.array(texts))[0].to_pylist() == list(map(encode, texts))


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_null_array(
    spark, ranks
):
    id_lists = [None, [], [64, 65], [64, 50_256], [-1], [None]]
    df = create_literal_df(
        spark, "doc_id int, token_ids array<int>", list(enumerate(id_lists))
    )
    assert column_by_id(bpe.decode(df, ranks), "decoded") == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_invalid_utf8_bytes_are_replaced(spark, ranks):
    invalid_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    decoded_df = bpe.decode(bpe.encode(invalid_df, ranks), ranks).drop("text")
    assert column_by_id(decoded_df, "decoded") == ["a�b".encode()]


def test_encode_handles_duplicates_column_collisions_and_empty_input(spark, ranks):
    docs = documents(spark, ["a b"]).withColumns(
        {"token_ids": lit(1), "_fields": lit(2)}
    )
    encoded_df = bpe.encode(docs.union(docs), ranks)
    assert values(encoded_df, "token_ids", "_fields") == [([64, 275], 2)] * 2
    assert "Exchange" not in physical_plan(encoded_df)
    assert (
        collect_records(bpe.decode(bpe.encode(documents(spark, []), ranks), ranks))
        == []
    )


def test_batches_split_into_bounded_slices_at_row_boundaries():
    texts = pa.array(["x" * size for size in (5, 3 * SLICE_BYTES, 0, *[40_000] * 90)])
    chunks = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= SLICE_BYTES for chunk in chunks)


def test_token_round_trip_matches_reference_hashes_on_sample_corpus(
    spark, sample, ranks
):
    encode = reference_encoder(ranks)
    expected = [
        (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(doc["text"]))
        for doc in read_rows(sample, "documents")
        for ids in [encode(doc["text"])]
    ]
    assert values(token_round_trip(spark, sample)) == sorted(expected)
