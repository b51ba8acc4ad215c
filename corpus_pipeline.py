"""Turn raw documents into token ids: filter, deduplicate, decontaminate, mask secrets and encode.

Every stage takes a session, the previous stage's output and the folder of the corpus tables. All
but the last preserve their input columns. Each result is written to the cluster's shared storage
and read back, so losing an executor only causes recomputation within the current stage.

Every stage treats null text as empty, never truncates long texts, and returns no rows for empty
input. Duplicate rows are treated identically, except that deduplication keeps only one of them.
Extra columns pass through regardless of name; only the last stage overwrites the columns it adds.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from cohortlens.llm import bpe
from cohortlens.llm.columns import unique_column_name, sanitize_text
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.queries import train_quality_model
from cohortlens.llm.secret_scan import mask_secrets
from cohortlens.llm.tables import read_corpus
from cohortlens.session import build_session
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels. Without labels, keep all."""
    return train_quality_model(docs, read_corpus(spark, sf_dir, "labels")).keep_good(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near-duplicate texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows, recomputing ``n_chars`` where the text changed."""
    original_col = unique_column_name(docs, "_unmasked")
    masked = mask_secrets(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        new_length = when(col("text") != col(original_col), length("text"))
        masked = masked.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return masked.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag.

    The flag is true if the tokens decode back to the text. Null and empty texts have no tokens.
    """
    tokenized = bpe.round_trip(docs, bpe.load_ranks())
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": col("decoded") == sanitize_text("text").cast("binary"),
    }
    return tokenized.withColumns(derived_columns).drop(
        "text", "token_offsets", "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("byte_bpe", tokenize),
]


def run_stages(
    spark: SparkSession, sf_dir: str, target: str | None = None, rebuild: bool = False
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, which is stored as the table ``<target>/<name>``.

    Each table records its input paths in its commit metadata. A job restarted with the same target
    therefore resumes after the last completed stage and never mixes outputs from two runs. The
    corpus is identified only by its path, so pass ``rebuild`` after its tables have changed.
    """
    folder = resolve_output_folder(spark, target)
    docs = read_corpus(spark, sf_dir, "documents")
    input_paths = [str(sf_dir)]
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        version = table.latest()
        if rebuild or version is None or version.notes["input"] != input_paths:
            version = table.replace(stage(spark, docs, sf_dir), input=input_paths)
        docs = table.read(version=version)
        input_paths = table.folders(version)
        yield name, docs


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output; see :func:`run_stages`."""
    *_, (_, tokenized) = run_stages(spark, sf_dir, target, rebuild)
    return tokenized


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage has left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--target", required=True, help="the folder for the stages' tables"
    )
    parser.add_argument(
        "--rebuild", action="store_true", help="redo finished stages too"
    )
    args = parser.parse_args(arguments)
    for name, docs in run_stages(
        build_session(), args.source, args.target, args.rebuild
    ):
        print(name, docs.count(), flush=True)


if __name__ == "__main__":
    main()
