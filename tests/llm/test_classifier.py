"""Tests for the factorisation machine's reference equivalence and accuracy on held-out labels."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from cohortlens.llm.classifier import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    is_held_out,
)
from cohortlens.llm.factorization import SparseRows, compute_gradient, predict_proba
from cohortlens.llm.queries import train_quality_model, quality_scores
from cohortlens.llm.tables import read_corpus
from cohortlens.llm.text_features import NUM_FEATURES, extract_text_features
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    physical_plan,
    random_words,
    read_rows,
)
from tests.support import collect_records, values

ROWS = SparseRows(
    np.array([0, 3, 4, 8]), np.array([0, 2, 5, 1, 0, 1, 2, 4]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.4, (6, 4))


def make_labels_df(spark, rows):
    return create_literal_df(spark, "doc_id bigint, quality int", list(rows))


@pytest.fixture(scope="module")
def tables(spark, sample):
    return read_corpus(spark, sample, "documents"), read_corpus(spark, sample, "labels")


@pytest.fixture(scope="module")
def model(tables):
    return train_quality_model(*tables)


def test_linear_time_score_matches_pairwise_sum():
    logits = []
    for start, end in itertools.pairwise(ROWS.bounds):
        terms = PARAMETERS[ROWS.features[start:end]] * ROWS.values[start:end, None]
        pairs = sum(
            left[1:] @ right[1:] for left, right in itertools.combinations(terms, 2)
        )
        logits.append(terms[:, 0].sum() + pairs)
    assert predict_proba(PARAMETERS, ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1.0, 0.0, 0.5])

    def log_loss(parameters):
        probs = predict_proba(parameters, ROWS)
        return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    features, gradients = compute_gradient(PARAMETERS, ROWS, labels)
    assert features.tolist() == [0, 1, 2, 4, 5]
    for (row_idx, factor), gradient in np.ndenumerate(gradients):
        perturbation = np.zeros_like(PARAMETERS)
        perturbation[features[row_idx], factor] = 1e-6
        loss_delta = log_loss(PARAMETERS + perturbation) - log_loss(
            PARAMETERS - perturbation
        )
        assert gradient == pytest.approx(loss_delta / 2e-6, abs=1e-6)


def test_text_features_are_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a a a a a a a",
        "a",
        "Some more, and more.",
    ]

    def featurize(batch):
        return extract_text_features(pa.array(batch), pa.array([[7, -7]] * len(batch)))

    for idx, text in enumerate(texts):
        batched = featurize(texts).take(np.array([idx]))
        single = featurize([text])
        assert all(map(np.array_equal, batched, single))
        assert (
            len(set(single.features)) == len(single.features)
            and single.features.max() < NUM_FEATURES
        )


def test_predicts_held_out_labels(spark, sample):
    scores = {
        row["doc_id"]: row for row in collect_records(quality_scores(spark, sample))
    }
    assert len(scores) == len(read_rows(sample, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())
    for quality in (0, 1):
        rows = [
            scores[r["doc_id"]]
            for r in read_rows(sample, "labels")
            if r["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in rows if row["held_out"]])
            >= 0.9
        )


def test_training_ignores_held_out_labels_extra_columns_and_partitioning(tables, model):
    docs, labels = tables
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    modified_df = docs.withColumns(
        dict.fromkeys(["lang", "source", "label", "shard"], lit("x"))
    )
    retrained = train_quality_model(
        modified_df.union(modified_df).repartition(5),
        labels.withColumn("quality", flipped),
    )
    assert np.array_equal(retrained.parameters, model.parameters)


def test_save_and_load_preserves_scores(spark, sample, tables, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    scores = [column_by_id(m.score(tables[0]), "score") for m in (model, loaded)]
    assert scores[0] == scores[1]
    with pytest.raises(ValueError, match="holds no model"):
        QualityModel.load(spark, f"{sample}/labels.parquet")


def test_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["tide", "dune"]), rng.choice(["coast", "desert"]))
        for _ in range(600)
    ]
    docs = create_literal_df(
        spark,
        "doc_id bigint, text string, site string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    labels = [int((word == "tide") == (site == "coast")) for word, site in pairs]
    config = TrainingConfig(max_rows=400, shard_rows=200, steps=200)
    fitted = fit_quality_model(
        docs, make_labels_df(spark, enumerate(labels)), ("site",), config
    )
    assert column_by_id(fitted.score(docs, threshold=0.5), "predicted") == labels


def test_scores_edge_cases_and_long_texts_without_truncation(spark, sample, model):
    good_id = next(
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]
    )
    good_text = next(
        row["text"]
        for row in read_rows(sample, "documents")
        if row["doc_id"] == good_id
    )
    # Synthetic low-quality text.
    junk = " ".join(f"{word}$$$" for word in random_words(random.Random(2), 200_000))
    docs = documents(spark, [*EDGE_CASE_TEXTS, good_text, f"{good_text} {junk}"])
    docs = docs.withColumns({"score": lit("x"), "n_chars": lit(None).cast("long")})
    scores = column_by_id(model.score(docs), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-1] < 0.3 < scores[-2]
    filtered_df = model.keep_good(docs)
    assert "Exchange" not in physical_plan(filtered_df)
    assert values(filtered_df, "doc_id", "score") == [
        (n, "x") for n, s in enumerate(scores) if s >= 0.3
    ]


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = documents(spark, ["text", None])
    untrained = fit_quality_model(
        docs, make_labels_df(spark, [(0, None), (None, 1), (9, 0)])
    )
    assert values(untrained.score(docs), "score", "predicted") == [(0.5, 1)] * 2
    empty_df = documents(spark, [])
    assert (
        collect_records(
            fit_quality_model(empty_df, make_labels_df(spark, [])).score(empty_df)
        )
        == []
    )
