"""Tests for near-duplicate clusters against brute force, and signatures against weighted Jaccard."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, udf

from cohortlens.llm.components import connected_components
from cohortlens.llm.darts import (
    NO_DART,
    WeightedSets,
    dart_signatures,
    weighted_shingles,
)
from cohortlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
    build_remaining_tiles,
)
from cohortlens.llm.queries import near_duplicate_classes
from cohortlens.llm.tiles import link_tile
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    random_words,
    read_rows,
)
from tests.support import collect_records, values


def shingle_counts(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(texts):
    texts = [text or "" for text in texts]
    counts, labels = list(map(shingle_counts, texts)), list(range(len(texts)))
    sets = list(map(frozenset, counts))
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = sum(min(counts[i][s], counts[j][s]) for s in sets[i] & sets[j])
        is_similar = overlap and 9 * overlap >= 4 * (
            counts[i].total() + counts[j].total()
        )
        if is_similar or texts[i] == texts[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = random_words(rng, 1)[0]
    return words


@pytest.fixture(scope="module")
def corpus():
    """Build exact duplicates, near-threshold variants, a chain and texts sharing only a long passage."""
    rng = random.Random(1)
    base = random_words(rng, 150)
    passage = random_words(rng, 100)
    chain_words = random_words(rng, 400)
    with_passage = [passage + random_words(rng, rng.randint(8, 40)) for _ in range(80)]
    texts = [
        *[base] * 70,
        *(apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)),
        *(chain_words[start : start + 100] for start in range(0, 300, 9)),
        *with_passage,
        *(apply_random_edits(rng, words, 1) for words in with_passage[:30]),
        *(random_words(rng, rng.randint(1, 60)) for _ in range(50)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "Two words",
        "two, WORDS!",
        "words two",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("either_join")
def test_classes_match_brute_force_when_candidate_groups_span_many_tiles(spark, corpus):
    expected = brute_force_clusters(corpus)
    classes = assign_duplicate_classes(
        documents(spark, corpus), SimilarityConfig(block_bytes=20_000)
    )
    assert values(classes) == [
        (doc_id, label, expected.count(label), doc_id == label)
        for doc_id, label in enumerate(expected)
    ]


def test_prunes_candidates_that_share_only_a_passage(spark):
    rng = random.Random(6)
    passage = random_words(rng, 100)
    texts = [passage + random_words(rng, 20 + n % 30) for n in range(500)]
    texts.append(apply_random_edits(rng, texts[7], 1))
    texts_df = documents(spark, map(" ".join, texts)).withColumnRenamed(
        "doc_id", "node"
    )
    candidates_df = texts_df.selectExpr(
        "0L AS pivot", "node", "node AS label", "2000 AS bytes"
    )
    tiles = build_remaining_tiles(
        candidates_df, texts_df, SimilarityConfig(block_bytes=20_000)
    )
    assert values(tiles, "node") == [(7,), (500,)]


def test_sample_classes_match_brute_force(spark, sample):
    docs = sorted(read_rows(sample, "documents"), key=lambda doc: doc["doc_id"])
    expected = [
        docs[n]["doc_id"] for n in brute_force_clusters([doc["text"] for doc in docs])
    ]
    assert column_by_id(near_duplicate_classes(spark, sample), "class_id") == expected


def test_keeps_one_row_per_class_with_duplicate_ids_null_ids_and_long_texts(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (
        " ".join(random_words(rng, 100_000)) for _ in range(3)
    )
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (1, "another"),
        (None, "alone"),
        (2, None),
    ]
    rows += [
        (3, ""),
        (4, f"{prefix} {suffix}"),
        (5, f"{prefix} {other_suffix}"),
        (6, f"{suffix} {prefix}"),
    ]
    docs = create_literal_df(spark, "doc_id bigint, text string", rows)
    docs = docs.withColumns(
        dict.fromkeys(["_document", "digest", "row", "kept"], lit("mine"))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df) == [
        (*rows[n], *["mine"] * 4) for n in (4, 3, 0, 5, 7, 8)
    ]


def test_identical_rows_are_deduplicated_before_tile_comparison(spark, monkeypatch):
    rows_compared = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, width, threshold):
        rows_compared.add(len(tile))
        return link_tile(tile, width, threshold)

    monkeypatch.setattr("cohortlens.llm.near_duplicates.link_tile", link_tile_spy)
    text = " ".join(random_words(random.Random(12), 80))
    rows = [*[(1, text)] * 50, (2, f"{text} again")]
    classes = assign_duplicate_classes(
        create_literal_df(spark, "doc_id bigint, text string", rows)
    )
    assert set(values(classes, "class_id", "class_size")) == {(1, 51)}
    assert rows_compared.value == 2


def test_empty_input_returns_no_rows(spark):
    assert collect_records(drop_near_duplicates(documents(spark, []))) == []


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count():
    words = random_words(random.Random(3), 104)
    texts = [words, words[:84], words[25:], ["la"] * 104, ["la"] * 84, ["la"] * 20]
    tile = pa.table({"block": [0] * 6, "label": range(6), "text": map(" ".join, texts)})
    assert link_tile(tile, 5, 0.8).to_pydict() == {"node": [1, 4], "root": [0, 3]}


@pytest.mark.parametrize("scale", [0.05, 1, 40])
def test_signature_agreement_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(4)
    weights = rng.exponential(scale, (3, 60))
    weights[2] = weights[0] * 0.8
    elements = np.tile(rng.integers(1 << 48, size=60, dtype=np.uint64), 3)
    sets = WeightedSets(3, np.repeat(np.arange(3), 60), elements, weights.ravel())
    signatures = dart_signatures(sets, 4_096)
    for i, j in itertools.combinations(range(3), 2):
        pair = weights[[i, j]]
        agreement = np.mean(signatures[i] == signatures[j])
        assert agreement == pytest.approx(
            pair.min(axis=0).sum() / pair.max(axis=0).sum(), abs=0.03
        )


def test_signatures_are_fully_populated_and_independent_of_batch(corpus):
    texts = ["", "one", *filter(None, corpus[:40])]
    batch_signatures = dart_signatures(weighted_shingles(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            dart_signatures(weighted_shingles(pa.array([text]), 5), 125) == signature
        ).all()
        assert (signature != NO_DART).all() == bool(shingle_counts(text))


def test_connected_components_on_shuffled_chain_and_large_star(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((n, 999) for n in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    roots = connected_components(
        create_literal_df(spark, "node bigint, root bigint", edges)
    )
    assert values(roots) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]


def test_scans_texts_three_times_even_with_skewed_duplicates(spark, either_join):
    rng = random.Random(11)
    originals = [" ".join(random_words(rng, 80)) for _ in range(6)]
    texts = [*originals, *(f"{text} again" for text in originals), *originals[:1] * 88]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text, "string")
    docs = documents(spark, texts).withColumn("text", count_reads_udf("text"))
    assert column_by_id(drop_near_duplicates(docs), "text") == originals
    assert read_count.value == 3 * len(texts)
