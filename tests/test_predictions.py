"""Tests for the predictive models, evaluated on holdout accounts."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cohortlens.models import predictions
from cohortlens.models.bayes import with_predicted_class
from cohortlens.models.segments import risk_segment_discovery
from cohortlens.plans.marts import segment_summary
from cohortlens.sources.readers import create_literal_df, read_table
from tests.support import (
    account,
    assert_same_rows,
    reference_accounts_pdf,
    make_event,
    collect_records,
    values,
    write_source,
)

PREDICTIONS = [
    predictions.early_default_score,
    predictions.day30_utilization_forecast,
    predictions.impute_missing_channel,
]


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def auc(scores, is_bad):
    bad_count = is_bad.sum()
    return (
        (scores.rank()[is_bad].sum() - bad_count * (bad_count + 1) / 2)
        / bad_count
        / (~is_bad).sum()
    )


def transform_accounts(spark, source, transform):
    tables = {
        t: read_table(spark, source, t)
        for t in ("accounts", "channel_log", "policy_rules")
    }
    return tables | {"accounts": transform(tables["accounts"])}


def test_default_score_is_calibrated_and_beats_day7_utilization_baseline(spark, large):
    scored_pdf = predictions.early_default_score(spark, large).toArrow().to_pandas()
    holdout_pdf = reference_accounts_pdf(large).query("safra >= '2025-12'")
    assert len(scored_pdf) == len(holdout_pdf)
    assert scored_pdf.probability.between(0, 1).all()

    labeled_pdf = scored_pdf.dropna(subset="is_bad")
    matured_pdf = holdout_pdf.dropna(subset="deuda_over30_mob3")
    is_bad = labeled_pdf.is_bad.astype(bool)
    baseline_auc = auc(
        (matured_pdf.tpv_d7 / matured_pdf.credit).fillna(0),
        matured_pdf.deuda_over30_mob3 > 0,
    )
    assert auc(labeled_pdf.probability, is_bad) > baseline_auc + 0.02
    assert labeled_pdf.probability.mean() == pytest.approx(is_bad.mean(), rel=0.15)


def test_saved_model_scores_without_training_data_or_post_day7_amounts(
    spark, messy, tmp_path
):
    def keep_holdout_first_week(accounts_df):
        future_columns = [
            c
            for c in accounts_df.columns
            if c.startswith("deuda") or c.endswith(("d14", "d30"))
        ]
        null_columns = dict.fromkeys(future_columns, lit(None).cast("decimal(18, 2)"))
        return accounts_df.where("fecha_conversao >= '2025-12-01'").withColumns(
            null_columns
        )

    scored_df = predictions.early_default_score(spark, messy, str(tmp_path))
    first_week_tables = transform_accounts(spark, messy, keep_holdout_first_week)
    rescored_df = predictions.early_default_score(
        spark, first_week_tables, str(tmp_path)
    )
    assert_same_rows(rescored_df.drop("is_bad"), scored_df.drop("is_bad"))
    assert all(
        0 < probability < 1 for (probability,) in values(scored_df, "probability")
    )


def test_new_model_scores_after_mart_write_in_same_session(spark, tmp_path):
    train_accounts = [
        account(tpv_d7=spend, deuda_over30_mob3=spend) for spend in (0, 100) * 10
    ]
    holdout_accounts = [
        account(1, "2026-01-05", tpv_d7=0),
        account(2, "2026-01-05", tpv_d7=100),
    ]
    source = write_source(
        tmp_path / "source", accounts=[*train_accounts, *holdout_accounts]
    )
    segment_summary(spark, source, str(tmp_path / "marts"))
    scored_df = predictions.early_default_score(spark, source, str(tmp_path / "models"))
    (_, dormant_score), (_, maxed_out_score) = values(
        scored_df, "cus_cust_id", "probability"
    )
    assert 0 < dormant_score < 0.1
    assert 0.9 < maxed_out_score < 1


def test_forecast_beats_day7_carry_forward_baseline(spark, sample):
    forecast_pdf = (
        predictions.day30_utilization_forecast(spark, sample).toArrow().to_pandas()
    )
    holdout_pdf = (
        reference_accounts_pdf(sample)
        .query("safra >= '2026-02'")
        .dropna(subset="tpv_d7")
    )
    for n in (7, 30):
        expected = (100 * holdout_pdf[f"tpv_d{n}"] / holdout_pdf.credit).clip(0, 100)
        np.testing.assert_allclose(
            np.sort(forecast_pdf[f"pct_d{n}"]), np.sort(expected)
        )
    rmse = (
        forecast_pdf[["forecast_d30", "pct_d7"]].sub(forecast_pdf.pct_d30, axis=0) ** 2
    ).mean() ** 0.5
    assert rmse.forecast_d30 < 0.55 * rmse.pct_d7


def test_forecast_has_no_target_leakage(spark, messy):
    def mask_holdout_target(accounts_df):
        masked_target = expr("if(fecha_conversao < '2026-02-01', tpv_d30, 0)")
        return accounts_df.withColumn("tpv_d30", masked_target)

    forecast_df = predictions.day30_utilization_forecast(spark, messy)
    masked_df = predictions.day30_utilization_forecast(
        spark, transform_accounts(spark, messy, mask_holdout_target)
    )
    assert_same_rows(masked_df.drop("pct_d30"), forecast_df.drop("pct_d30"))
    assert all(0 <= value <= 100 for (value,) in values(forecast_df, "forecast_d30"))


@pytest.mark.parametrize(("tables", "gain"), [("sample", 0.12), ("messy", None)])
def test_channel_imputation_uses_training_labels_and_beats_majority_baseline(
    spark, request, tables, gain
):
    source = request.getfixturevalue(tables)
    imputed_pdf = (
        predictions.impute_missing_channel(spark, source).toArrow().to_pandas()
    )
    accounts_pdf = reference_accounts_pdf(source)
    train_labels = accounts_pdf.query("safra < '2026-02' and canal != 'N/D'").canal
    assert len(imputed_pdf) == len(accounts_pdf) - len(train_labels)
    assert set(imputed_pdf.predicted_canal) <= set(train_labels)
    if gain:
        labeled_pdf = imputed_pdf.query("canal != 'N/D'")
        baseline_accuracy = (labeled_pdf.canal == train_labels.mode()[0]).mean()
        assert (
            labeled_pdf.canal == labeled_pdf.predicted_canal
        ).mean() > baseline_accuracy + gain


@pytest.mark.parametrize("job", PREDICTIONS)
def test_duplicate_rows_do_not_affect_model_when_deduplicated(spark, messy, job):
    def duplicate_customer_rows(accounts_df):
        customer_df = accounts_df.where(
            "cus_cust_id = 7 AND fecha_conversao < '2025-12-01'"
        )
        return accounts_df.union(
            customer_df.selectExpr("*", "explode(sequence(1, 30)) AS n").drop("n")
        )

    sources = (messy, transform_accounts(spark, messy, duplicate_customer_rows))
    result_dfs = (job(spark, source, drop_copies=True) for source in sources)
    holdout_dfs = (df.where("fecha_conversao >= '2026-02-01'") for df in result_dfs)
    assert_same_rows(*holdout_dfs, tolerance=1e-6)


def test_duplicate_training_rows_are_counted_by_default(spark, tmp_path):
    train_accounts = [
        account(None, tpv_d7=0, tpv_d30=spend) for spend in [*[0] * 99, 100]
    ]
    source = write_source(
        tmp_path, accounts=[*train_accounts, account(day="2026-03-01", tpv_d7=0)]
    )
    forecast_df = predictions.day30_utilization_forecast(spark, source)
    assert values(forecast_df, "forecast_d30") == [(pytest.approx(1),)]


def test_predicts_all_separable_channels_at_high_cardinality(spark, tmp_path):
    days = ["2025-04-10"] * 3 + ["2026-03-01"]
    source = write_source(
        tmp_path,
        accounts=[
            account(n, day, rating_tc=f"r{n}") for n in range(300) for day in days
        ],
        channel_log=[make_event(n, "2025-04-10", None, f"c{n}") for n in range(300)],
    )
    actual = values(
        predictions.impute_missing_channel(spark, source),
        "cus_cust_id",
        "predicted_canal",
    )
    assert actual == [(n, f"c{n}") for n in range(300)]


def test_class_pruning_does_not_change_predictions(spark):
    rng = random.Random(0)

    def random_features():
        return [str(int(rng.expovariate(0.4))) for _ in range(4)]

    examples = [
        (f"c{int(rng.paretovariate(0.6))}", random_features()) for _ in range(800)
    ]
    class_counts = Counter(label for label, _ in examples)
    feature_counts = Counter(
        (label, *item) for label, features in examples for item in enumerate(features)
    )
    cardinalities = [len({features[i] for _, features in examples}) for i in range(4)]

    def likelihood(label, features):
        conditional_probs = (
            (feature_counts[label, i, v] + 0.1)
            / (class_counts[label] + 0.1 * cardinalities[i])
            for i, v in enumerate(features)
        )
        return class_counts[label] * math.prod(conditional_probs)

    predicted_df = with_predicted_class(
        create_literal_df(
            spark, "profile array<string>", [[random_features()] for _ in range(300)]
        ),
        create_literal_df(spark, "label string, profile array<string>", examples),
    )
    assert len({label for _, label in values(predicted_df)}) > 10
    for features, label in values(predicted_df):
        assert likelihood(label, features) == pytest.approx(
            max(likelihood(c, features) for c in class_counts), rel=1e-6, abs=0
        )


def test_new_cutoff_ignores_saved_model_and_scores_even_odds_without_training_data(
    spark, messy, tmp_path
):
    predictions.early_default_score(spark, messy, str(tmp_path))
    scored_df = predictions.early_default_score(
        spark, messy, str(tmp_path), cutoff=date(2025, 4, 1)
    )
    assert values(scored_df, "probability") == [(0.5,)] * len(
        reference_accounts_pdf(messy)
    )


def test_forecast_falls_back_to_day7_without_training_data(spark, tmp_path):
    source = write_source(tmp_path, accounts=[account(day="2026-03-01", tpv_d7=1)])
    (row,) = collect_records(predictions.day30_utilization_forecast(spark, source))
    assert row["forecast_d30"] == row["pct_d7"] > 0


def test_channel_imputation_raises_without_training_data(spark, tmp_path):
    source = write_source(tmp_path, accounts=[account(day="2026-03-01", tpv_d7=1)])
    with pytest.raises(ValueError, match="no accounts to learn from"):
        predictions.impute_missing_channel(spark, source)


def test_risk_segments_cover_all_accounts_and_generalize_to_holdout_cohorts(
    spark, large
):
    segments = collect_records(risk_segment_discovery(spark, large))
    assert 4 <= len(segments) <= 8
    assert (
        sum(segment["cl"] for segment in segments)
        == reference_accounts_pdf(large).deuda_over30_mob3.count()
    )
    riskiest, *_, safest = segments
    assert riskiest["holdout_bad_pct"] > 4 * safest["holdout_bad_pct"]
    assert all(
        segment["cohorts_apart"] >= segment["cohorts"] - 1
        for segment in (riskiest, safest)
    )


def test_single_cohort_effect_does_not_create_risk_segment(spark, tmp_path):
    accounts = [
        account(
            day=f"2025-{month:02}-01",
            limit=limit,
            rating_tc=rating,
            deuda_over30_mob3=int(
                n < (8 if limit < 500 else 1) or (month, rating) == (5, "B")
            ),
        )
        for month in range(4, 10)
        for limit in (100, 300, 700)
        for rating in "AB"
        for n in range(20)
    ]
    segments_df = risk_segment_discovery(
        spark, write_source(tmp_path, accounts=accounts)
    )
    assert values(segments_df, "definition", "cl") == [
        ("limit < 500", 480),
        ("limit >= 500", 240),
    ]
