"""Predictive models for new accounts, trained on older ones.

Each model is trained on conversions before a cutoff date and uses only features available in an
account's first days. Unseen categories are handled safely. Duplicate rows are counted, as they are
in the marts. After a faulty reload, ``drop_copies`` removes exact duplicates from the training
data; every duplicate still gets a prediction.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from cohortlens.functions.exact import double_ratio
from cohortlens.functions.measures import clamped_utilization_pct
from cohortlens.models.bayes import with_predicted_class
from cohortlens.operators.prepare import fill_missing_policy, filter_known_outcome
from cohortlens.plans.base import load_base
from cohortlens.portfolio import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    CHANNEL,
    CONVERSION_DATE,
    INSTANT_SPEND,
    LIMIT,
    OVERDUE,
    POLICY,
    SEGMENT,
    SPEND,
    UNKNOWN,
)
from cohortlens.sources import files
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed, resolve_output_folder

# Breakpoints of the piecewise linear forecast, as utilization fractions.
KNOTS = (0.005, 0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 1.0)

_PROFILE_FEATURES = {column: column for column in (SEGMENT, POLICY, *ATTRIBUTES)}
_FIRST_WEEK_HORIZONS = (0, 3, 7)


def _utilization_expr(horizon: int) -> str:
    """Return SQL for the fraction of the limit used by a horizon, forward-filling missing spend."""
    latest_first = ", ".join(
        clamped_utilization_pct(n) for n in reversed(SPEND) if n <= horizon
    )
    return f"coalesce({latest_first}, 0D) / 100"


def _sql_transformer(columns: Mapping[str, str]) -> Transformer:
    """Build a stage that adds columns, so that a saved model includes its feature definitions."""
    select_exprs = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__")


def _feature_hashing_stages(
    features: Mapping[str, str], num_features: int
) -> list[Transformer]:
    """Build stages that compute features and hash them into a vector; strings are categorical."""
    columns = {f"x_{name}": sql for name, sql in features.items()}
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=num_features
    )
    return [_sql_transformer(columns), hasher]


def train_default_model(train_df: DataFrame) -> PipelineModel:
    """Train a classifier for month-three delinquency on enriched accounts with a known outcome."""
    instant_share = double_ratio(INSTANT_SPEND[0], SPEND[0])
    features = {
        **_PROFILE_FEATURES,
        # Scale utilization up so that the shared penalty mostly affects the categorical features.
        **{f"used_d{n}": f"3 * {_utilization_expr(n)}" for n in _FIRST_WEEK_HORIZONS},
        "instant_share": f"2 * least(greatest({instant_share}, 0), 1)",
        "limit": f"log10(least({LIMIT}, 100000))",
    }
    regression = LogisticRegression(
        family="binomial", regParam=0.002, standardization=False, maxIter=50, tol=1e-4
    )
    input_columns = [
        *_PROFILE_FEATURES,
        LIMIT,
        INSTANT_SPEND[0],
        *(SPEND[n] for n in _FIRST_WEEK_HORIZONS),
    ]
    labelled_df = train_df.selectExpr(
        *input_columns, f"double({OVERDUE[3]} > 0) AS label"
    )
    return Pipeline(
        stages=[*_feature_hashing_stages(features, 2**15), regression]
    ).fit(labelled_df)


def score_accounts(model: PipelineModel | None, accounts: DataFrame) -> DataFrame:
    """Return each enriched account's probability of going overdue, and its outcome if known.

    The model must come from :func:`save_model` or :func:`load_model`. Without a model, every
    account gets a probability of 0.5.
    """
    probability = vector_to_array(col("probability"))[1] if model else lit(0.5)
    return (model.transform(accounts) if model else accounts).select(
        *ACCOUNT_KEY,
        (col(OVERDUE[3]) > 0).alias("is_bad"),
        probability.alias("probability"),
    )


def save_model(
    spark: SparkSession, model: PipelineModel, folder: str, training_config: dict
) -> PipelineModel:
    """Save a new model version, along with the config that selected its training data.

    Returns the reloaded model, which is the one to use for scoring. A freshly fitted model
    references the session in its training summary, and Spark cannot serialize a session that has
    used an ``Observation``, as writing a mart does. The reloaded model has no summary.
    """
    model_id = uuid.uuid4().hex
    model.save(f"{folder}/data/{model_id}")
    version = len(files.list_names(spark, f"{folder}/versions")) + 1
    metadata = json.dumps({"name": model_id, "training": training_config})
    files.create_text_file(
        spark, f"{folder}/versions", f"{version:010d}.json", metadata
    )
    return PipelineModel.load(f"{folder}/data/{model_id}")


def load_model(
    spark: SparkSession, folder: str, training_config: dict
) -> PipelineModel | None:
    """Load the latest fully saved model in ``folder`` with a matching training config, if any."""
    filenames = (
        n for n in files.list_names(spark, f"{folder}/versions") if n.endswith(".json")
    )
    for filename in sorted(filenames, reverse=True):
        metadata = json.loads(files.read_text(spark, f"{folder}/versions/{filename}"))
        if metadata["training"] == training_config:
            return PipelineModel.load(f"{folder}/data/{metadata['name']}")
    return None


def early_default_score(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 12, 1),
    retrain: bool = False,
    drop_copies: bool = False,
) -> DataFrame:
    """Score accounts converted on or after ``cutoff`` using their first week of activity.

    A model in ``target`` is reused if it was trained with the same ``cutoff`` and ``drop_copies``.
    Otherwise, or with ``retrain``, one is trained on the earlier accounts, if any, and saved there.
    """

    def load_accounts(deduplicate: bool) -> DataFrame:
        return fill_missing_policy(
            load_base(spark, source, policy=True, drop_copies=deduplicate)
        )

    folder = f"{resolve_output_folder(spark, target)}/default_model"
    training_config = {"cutoff": str(cutoff), "drop_copies": drop_copies}
    model = None if retrain else load_model(spark, folder, training_config)
    if model is None:
        train_df = filter_known_outcome(load_accounts(drop_copies)).filter(
            col(CONVERSION_DATE) < cutoff
        )
        if not train_df.isEmpty():
            model = save_model(
                spark, train_default_model(train_df), folder, training_config
            )
    return score_accounts(
        model, load_accounts(deduplicate=False).filter(col(CONVERSION_DATE) >= cutoff)
    )


def day30_utilization_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2026, 2, 1),
    drop_copies: bool = False,
) -> DataFrame:
    """Forecast day-30 utilization from the first week, for accounts on or after ``cutoff``.

    The forecast is a sum of piecewise linear functions of the three early utilizations, fitted in
    a single pass over the accounts. Without training data, the day-7 value is carried forward.
    """

    def load_features(deduplicate: bool) -> DataFrame:
        observed_df = load_base(spark, source, drop_copies=deduplicate).filter(
            f"{SPEND[7]} IS NOT NULL"
        )
        return observed_df.selectExpr(
            *ACCOUNT_KEY,
            *(f"{clamped_utilization_pct(n)} AS pct_d{n}" for n in (7, 30)),
            *(f"{_utilization_expr(n)} AS used_d{n}" for n in _FIRST_WEEK_HORIZONS),
        )

    train_df = load_features(drop_copies).filter(
        (col(CONVERSION_DATE) < cutoff) & isnotnull("pct_d30")
    )
    scoring_df = load_features(deduplicate=False).filter(col(CONVERSION_DATE) >= cutoff)
    if train_df.isEmpty():
        return scoring_df.selectExpr(
            *ACCOUNT_KEY, "pct_d7", "pct_d30", "pct_d7 AS forecast_d30"
        )
    ramp_features = {
        f"ramp_d{n}_{i}": f"least(used_d{n} / {knot}D, 1D)"
        for n in _FIRST_WEEK_HORIZONS
        for i, knot in enumerate(KNOTS)
    }
    stages = [
        _sql_transformer(ramp_features),
        VectorAssembler(inputCols=list(ramp_features), outputCol="features"),
        LinearRegression(labelCol="pct_d30", solver="normal", regParam=0.02),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    return model.transform(scoring_df).selectExpr(
        *ACCOUNT_KEY,
        "pct_d7",
        "pct_d30",
        "least(greatest(prediction, 0), 100) AS forecast_d30",
    )


def impute_missing_channel(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2026, 2, 1),
    drop_copies: bool = False,
) -> DataFrame:
    """Use naive Bayes to predict the channel of accounts that the log does not attribute.

    Accounts on or after ``cutoff`` are also scored, even with a known channel, for ongoing
    validation. Raises ``ValueError`` if there are accounts to score but none with a known channel
    before the cutoff.
    """
    features = [
        *_PROFILE_FEATURES,
        f"string(floor(log2({LIMIT})))",
        f"string(ceil(4 * {_utilization_expr(0)}))",
    ]

    def load_profiles(deduplicate: bool) -> DataFrame:
        base = load_base(
            spark, source, policy=True, channel=True, drop_copies=deduplicate
        )
        profile_expr = f"array({', '.join(features)}) AS profile"
        return checkpointed(
            fill_missing_policy(base).selectExpr(*ACCOUNT_KEY, CHANNEL, profile_expr)
        )

    accounts = load_profiles(deduplicate=False)
    is_training_row = (col(CONVERSION_DATE) < cutoff) & (col(CHANNEL) != UNKNOWN)
    train_df = (load_profiles(deduplicate=True) if drop_copies else accounts).filter(
        is_training_row
    )
    scoring_df = accounts.filter(~is_training_row)
    if train_df.isEmpty():
        if not scoring_df.isEmpty():
            raise ValueError("there are no accounts to learn from before the cutoff")
        return scoring_df.selectExpr(
            *ACCOUNT_KEY, CHANNEL, f"{CHANNEL} AS predicted_canal"
        )
    predictions_df = with_predicted_class(
        scoring_df, train_df.withColumnRenamed(CHANNEL, "label")
    )
    return predictions_df.selectExpr(*ACCOUNT_KEY, CHANNEL, "label AS predicted_canal")
