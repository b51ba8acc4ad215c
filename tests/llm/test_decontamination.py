"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortlens.llm.decontamination import drop_contaminated, find_contamination
from cohortlens.llm.queries import benchmark_overlap
from cohortlens.llm.tables import read_corpus
from cohortlens.llm.words import Words, split_words
from cohortlens.llm.wu_manber import WuManber
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    physical_plan,
    random_words,
    read_rows,
    random_concatenations,
    sha256,
    write_tables,
)
from tests.support import assert_same_rows, collect_records, values


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(data_dir):
    windows = {}
    for item in read_rows(data_dir, "benchmark"):
        item_id = "" if item["item_id"] is None else str(item["item_id"])
        words = tokenize_words(item["text"])
        for start in range(max(len(words) - 12, bool(words))):
            windows.setdefault(words[start : start + 13], set()).add(item_id)
    lengths = set(map(len, windows))
    for doc in read_rows(data_dir, "documents"):
        words = tokenize_words(doc["text"])
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := windows.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)))
        is_contaminated = 20 * len(hit_positions) >= max(len(words), 1)
        yield doc["doc_id"], len(words), len(hit_positions), len(
            item_ids
        ), digest, is_contaminated


def make_benchmark_df(spark, *texts):
    return create_literal_df(
        spark, "item_id bigint, text string", list(enumerate(texts))
    )


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Write tables whose tiny vocabulary yields matches of every length, overlaps and near misses."""
    parts = ["a ", "A,", "b_", "é ", "É ", "a-b ", "b\n", "b "]
    items = [
        *enumerate(random_concatenations(1, parts, 120, 30)),
        (3, "a b"),
        (None, "b a a"),
        (200, None),
    ]
    items = [item for item in items if len(tokenize_words(item[1])) != 1]
    long_text = " ".join(random_words(random.Random(2), 200_000)) + " " + items[7][1]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(3, parts, 300, 90),
        *(text for _, text in items[:30]),
        long_text,
    ]
    docs = [*enumerate(texts), (15, texts[15])]
    return write_tables(
        tmp_path_factory.mktemp("awkward"), documents=docs, benchmark=items * 2
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_search_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = sorted(brute_force_overlap(data_dir))
    assert {row[-1] for row in expected} == {True, False}
    assert values(benchmark_overlap(spark, data_dir)) == expected


def test_multi_pass_search_matches_single_pass(spark, awkward):
    docs, benchmark = (
        read_corpus(spark, awkward, table) for table in ("documents", "benchmark")
    )
    multi_pass_df = find_contamination(docs, benchmark, pass_bytes=2_000)
    assert "ExistingRDD" in physical_plan(multi_pass_df)
    assert_same_rows(multi_pass_df, find_contamination(docs, benchmark))


def test_hits_are_code_point_ranges_and_never_cross_documents(spark):
    texts = ["😀 Où est, LA gare? Ici; où est la gare", "où est", "la gare", "ici"]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), make_benchmark_df(spark, "Où est la gare")
    )
    first_hits, *other_hits = column_by_id(result_df, "hits")
    passages = [texts[0][hit["start"] : hit["end"]] for hit in first_hits]
    assert passages == ["Où est, LA gare", "où est la gare"]
    assert other_hits == [[], [], []]


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    docs = documents(spark, ["hit " + "word " * 19, "hit " + "word " * 20, None])
    docs = docs.withColumns(
        dict.fromkeys(["n_hit", "_found", "contaminated"], lit("mine"))
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, "HIT!"))
    assert re.findall("Exchange|ArrowEvalPython", physical_plan(clean_df)) == [
        "ArrowEvalPython"
    ]
    assert_same_rows(clean_df, docs.filter("doc_id > 0"))


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, ["one two"]), make_benchmark_df(spark)
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert (
        collect_records(
            find_contamination(documents(spark, []), make_benchmark_df(spark, "one"))
        )
        == []
    )


def test_search_skips_most_words(monkeypatch):
    rng = random.Random(4)
    matcher = WuManber(
        split_words(pa.array([" ".join(random_words(rng, 2_012))])),
        np.arange(2_000),
        13,
    )
    hashed_positions = []
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, at: hashed_positions.extend(at) or original_hashes(words, at),
    )
    matcher.search(split_words(pa.array([" ".join(random_words(rng, 50_000))])))
    assert len(hashed_positions) < 12_000


def test_hash_collisions_are_resolved_by_exact_comparison(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda w, at=...: np.zeros_like(w.starts[at], np.uint64)
    )
    matcher = WuManber(split_words(pa.array(["a b c d"])), np.arange(2), 3)
    starts, patterns = matcher.search(split_words(pa.array(["x b c d a b d"])))
    assert (starts.tolist(), patterns.tolist()) == ([1], [matcher.pattern_of[1]])
