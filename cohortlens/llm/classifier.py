"""A factorization machine quality classifier, with training and inference on the executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from cohortlens.llm.batches import list_array, counts_to_offsets, make_text_udf
from cohortlens.llm.columns import sanitize_text
from cohortlens.llm.factorization import SparseRows, compute_gradient, predict_proba
from cohortlens.llm.text_features import NUM_FEATURES, extract_text_features
from cohortlens.operators.skew import join_small
from cohortlens.sources.workspace import cached, checkpointed

THRESHOLD = 0.3

# Initial sum of squared gradients for AdaGrad. Prevents a full-size update for a word seen once.
_INITIAL_ACCUMULATOR = 1e-3

_MODEL_SCHEMA = "parameters binary, features int, metadata array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_rows`` labelled documents are sampled by id hash and partitioned into shards of
    about ``shard_rows``. In each of the ``rounds``, every shard runs ``steps`` AdaGrad steps from
    the global model, and the resulting parameters are averaged.
    """

    max_rows: int = 20_000
    shard_rows: int = 2_500
    rank: int = 8
    rounds: int = 3
    steps: int = 100
    batch_rows: int = 32
    learning_rate: float = 0.3
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Per-feature weights and latent factors, and the metadata columns used alongside ``text``."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def probability(self) -> Column:
        """Return the probability that a row's full text is high quality. Null text scores as empty."""
        parameters = self.parameters

        def kernel(texts: pa.Array, tags: pa.Array) -> list[np.ndarray]:
            return [predict_proba(parameters, extract_text_features(texts, tags))]

        return make_text_udf(kernel, "score double")(*_input_columns(self.metadata))[
            "score"
        ]

    def score(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

        Each row is scored independently, including duplicates. No shuffle is required.
        """
        scored_df = df.withColumn("score", self.probability())
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_good(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that :meth:`score` predicts as high quality, leaving columns unchanged."""
        return df.filter(self.probability() >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that other corpora can be scored without labels."""
        row = (
            self.parameters.astype("<f4").tobytes(),
            len(self.parameters),
            list(self.metadata),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. Raises ``ValueError`` on a feature count mismatch."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if row is None or row.features != NUM_FEATURES:
            raise ValueError(f"{path} holds no model of {NUM_FEATURES} features")
        return cls(
            np.frombuffer(row.parameters, "<f4").reshape(NUM_FEATURES, -1),
            tuple(row.metadata),
        )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 20% of ids as the holdout set. Null ids are never held out."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata_cols: tuple[str, ...] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict the binary ``quality`` label from ``text`` and ``metadata_cols``.

    ``docs_df`` and ``labels_df`` are joined on ``doc_id``, and their other columns are ignored.
    Rows with a null id or label are dropped, multiple labels for an id are averaged, and documents
    are deduplicated by id, keeping the lexicographically smallest text. With no training examples,
    the model scores every text 0.5.
    """
    sample_df = checkpointed(
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_rows)
    )
    num_shards = max(1, round(sample_df.count() / config.shard_rows))
    rng = np.random.default_rng(config.seed)
    parameters = rng.normal(0, 0.02, (NUM_FEATURES, 1 + config.rank)).astype(np.float32)
    with cached(
        _build_training_examples(docs_df, sample_df, metadata_cols, num_shards)
    ) as examples_df:
        for round_index in range(config.rounds):
            results = _train_shards(
                examples_df, parameters, config, round_index
            ).collect()
            if not results:
                return QualityModel(np.zeros_like(parameters), metadata_cols)
            results.sort(key=lambda result: result.shard)
            weighted_sum = sum(
                r.examples * np.frombuffer(r.parameters, np.float32) for r in results
            )
            parameters = weighted_sum.reshape(parameters.shape) / sum(
                r.examples for r in results
            )
    return QualityModel(parameters, metadata_cols)


def _input_columns(metadata_cols: tuple[str, ...]) -> tuple[Column, Column]:
    """Return the text and hashed metadata columns. Numeric values are bucketed by log2 magnitude."""

    def hash_feature(name: str) -> Column:
        value = col(name).cast("string")
        magnitude = floor(log2(F.abs(value.try_cast("double")) + 1))
        return xxhash64(lit(name), coalesce(magnitude.cast("string"), value))

    tags = array(*map(hash_feature, metadata_cols)).cast("array<bigint>")
    return sanitize_text("text").alias("text"), tags.alias("tags")


def _build_training_examples(
    docs_df: DataFrame, sample_df: DataFrame, metadata_cols: tuple, num_shards: int
) -> DataFrame:
    def kernel(texts: pa.Array, tags: pa.Array) -> tuple[pa.Array, pa.Array]:
        rows = extract_text_features(texts, tags)
        return list_array(rows.features, rows.bounds), list_array(
            rows.values, rows.bounds
        )

    featurize = make_text_udf(kernel, "features array<int>, values array<float>")
    return (
        join_small(
            docs_df.select("doc_id", *_input_columns(metadata_cols)),
            sample_df,
            ["doc_id"],
        )
        .groupBy("doc_id", "label")
        .agg(F.min(struct("text", "tags")).alias("doc"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .withColumn("row", featurize(col("doc.text"), col("doc.tags")))
        .select("shard", "doc_id", "label", "row.*")
    )


def _train_shards(
    examples_df: DataFrame,
    initial_parameters: np.ndarray,
    config: TrainingConfig,
    round_index: int,
) -> DataFrame:
    """Return each shard's parameters after one AdaGrad round. The learning rate decays per round."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        rows = SparseRows(
            counts_to_offsets(pc.list_value_length(shard["features"]).to_numpy()),
            *(
                pc.list_flatten(shard[name]).to_numpy()
                for name in ("features", "values")
            ),
        )
        labels = shard["label"].to_numpy()
        parameters = initial_parameters.copy()
        accumulator = np.full_like(parameters, _INITIAL_ACCUMULATOR)
        learning_rate = config.learning_rate / (1 + round_index)
        rng = np.random.default_rng([config.seed, round_index])
        for batch in rng.integers(len(labels), size=(config.steps, config.batch_rows)):
            features, gradients = compute_gradient(
                parameters, rows.take(batch), labels[batch]
            )
            gradients += config.weight_decay * parameters[features]
            accumulator[features] += gradients**2
            parameters[features] -= (
                learning_rate * gradients / np.sqrt(accumulator[features])
            )
        result = [shard["shard"][:1], [len(labels)], [parameters.tobytes()]]
        return pa.table(result, ["shard", "examples", "parameters"])

    output_schema = "shard int, examples bigint, parameters binary"
    return examples_df.groupBy("shard").applyInArrow(train_shard, output_schema)
