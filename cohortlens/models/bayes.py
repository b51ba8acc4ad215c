"""Categorical naive Bayes using aggregations and joins, for any number of classes and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, zeroifnull

from cohortlens.operators.skew import join_small
from cohortlens.sources.workspace import checkpointed

SMOOTHING = 0.1

# Logarithms are stored as fixed-point integers so that sums do not depend on summation order.
_FIXED_POINT_SCALE = 10**9


def with_predicted_class(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the most likely training ``label`` for each ``profile``; ties go to the smallest label.

    A profile is an array with one non-null string per feature. A class's score is its ``base``
    plus a ``gain`` for each profile value observed with that class. Each distinct profile is first
    scored against the class with the highest base, then only against classes that could beat it.
    """
    gains = _compute_gains(train_df)
    baseline_class = gains.orderBy(desc("base"), "label").first()
    join_keys = ["feature", "value"]

    def explode_features(profiles: DataFrame) -> DataFrame:
        return profiles.selectExpr("*", "posexplode(profile) AS (feature, value)")

    baseline_gains = gains.filter(col("label") == baseline_class.label).select(
        *join_keys, "gain"
    )
    baseline_scores = checkpointed(
        join_small(
            explode_features(df.select("profile").distinct()),
            baseline_gains,
            join_keys,
            "left",
        )
        .groupBy("profile")
        .agg((zeroifnull(F.sum("gain")) + baseline_class.base).alias("score"))
    )
    candidate_scores = (
        explode_features(
            baseline_scores.selectExpr(
                "profile", f"explode(sequence(0, {_score_tier('score')})) AS tier"
            )
        )
        .join(gains, [*join_keys, "tier"])
        .groupBy("profile", "label")
        .agg(F.expr("max(base) + sum(gain) AS score"))
    )
    predictions = (
        candidate_scores.unionByName(
            baseline_scores.withColumn("label", lit(baseline_class.label))
        )
        .groupBy("profile")
        .agg(F.expr("min(struct(-score, label)).label AS label"))
    )
    return join_small(df, checkpointed(predictions), ["profile"])


def _compute_gains(train_df: DataFrame) -> DataFrame:
    """Compute ``gain`` per class and observed value, with each class's ``base`` and best ``tier``."""
    counts = checkpointed(
        train_df.selectExpr("label", "posexplode(profile) AS (feature, value)")
        .groupBy("label", "feature", "value")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr(f"{_fixed_point_log(f'1 + count(*) / {SMOOTHING}D')} AS gain"),
        )
    )
    cardinalities = (
        counts.groupBy("feature").agg(count_distinct("value").alias("values")).collect()
    )
    unseen_log_probs = [
        _fixed_point_log(f"{SMOOTHING}D / (size + {SMOOTHING * row['values']}D)")
        for row in cardinalities
    ]
    class_stats = (
        counts.groupBy("label", "feature")
        .agg(F.sum("seen").alias("size"), F.max("gain").alias("most"))
        .groupBy("label", "size")
        .agg(F.sum("most").alias("most"))
        .withColumn(
            "base",
            F.expr(
                " + ".join(
                    [_fixed_point_log(f"size / {train_df.count()}"), *unseen_log_probs]
                )
            ),
        )
        .selectExpr("label", "base", f"{_score_tier('base + most')} AS tier")
    )
    return checkpointed(join_small(counts, checkpointed(class_stats), ["label"]))


def _fixed_point_log(expr: str) -> str:
    return f"bigint(rint(ln({expr}) * {_FIXED_POINT_SCALE}))"


def _score_tier(score_expr: str) -> str:
    """Return SQL for a score's tier: 0 at the top, plus 1 per drop of 2 in log probability."""
    return f"(-({score_expr}) div {2 * _FIXED_POINT_SCALE})"
