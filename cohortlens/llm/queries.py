"""Queries that run each operator on its full input table, with digests for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cohortlens.llm import bpe, chat, personal_data, warc
from cohortlens.llm.classifier import QualityModel, fit_quality_model, is_held_out
from cohortlens.llm.decontamination import find_contamination
from cohortlens.llm.main_text import extract_main_text
from cohortlens.llm.near_duplicates import assign_duplicate_classes
from cohortlens.llm.quality_rules import apply_quality_rules
from cohortlens.llm.secret_scan import SECRET_PATTERNS, find_secrets
from cohortlens.llm.tables import read_corpus
from cohortlens.sources.workspace import resolve_output_folder


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip(_texts(spark, folder), bpe.load_ranks()).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return digests of the turns and loss text parsed back from each formatted conversation.

    Hashing is sequential, so all segments of a conversation must be processed in one task. The
    turns are co-located up front to avoid shuffling both before and after formatting.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed_segment = struct(
        "segment",
        transform(chat.parse_turns(col("formatted")), serialize_turn).alias("turns"),
        chat.extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    serialized_turns = flatten("segments.turns")
    loss_text = array_join("segments.loss", "")
    return (
        chat.format_conversations(turns, keep_together=True)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_segment)).alias("segments"),
            F.sum(length("formatted")).alias("formatted_chars"),
            F.sum("n_messages").alias("n_messages"),
        )
        .select(
            "conv_id",
            _count(serialized_turns).alias("n_turns"),
            _sha256(array_join(serialized_turns, "")).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            _sha256(loss_text).alias("loss_sha256"),
            "formatted_chars",
            "n_messages",
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality flags and line cleaning metrics."""
    return apply_quality_rules(_texts(spark, folder)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        *(
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "lost_share",
        ),
        _sha256("clean_text").alias("clean_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, as counts of matched words and items."""
    contamination = find_contamination(
        _texts(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of ``SECRET_PATTERNS`` matches, plus all spans."""
    return find_secrets(_texts(spark, folder)).select(
        "doc_id",
        *(
            _count(_filter_by_kind("secrets", kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        _sha256(_format_spans(_filter_by_kind("secrets", *SECRET_PATTERNS))).alias(
            "base_sha256"
        ),
        _format_spans("secrets").alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive in ``target`` and read back each record's metadata."""
    archive_path = resolve_output_folder(spark, target)
    warc.write_archive(read_corpus(spark, folder, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the text and ``n_chars`` (if present), excluding held-out labels."""
    metadata_cols = tuple(name for name in docs.columns if name == "n_chars")
    return fit_quality_model(docs, labels.filter(~is_held_out()), metadata_cols)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's classifier score, prediction and held-out flag."""
    docs = read_corpus(spark, folder, "documents")
    scored = train_quality_model(docs, read_corpus(spark, folder, "labels")).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page."""
    return extract_main_text(read_corpus(spark, folder, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of ``PII_PATTERNS`` matches, plus all spans."""
    kinds = personal_data.PII_PATTERNS
    spans_by_kind = concat(*(_filter_by_kind("spans", kind) for kind in kinds))
    regex_spans = F.filter(spans_by_kind, lambda span: ~span["discovered"])
    return personal_data.find_personal_data(_texts(spark, folder)).documents.select(
        "doc_id",
        *(
            _count(_filter_by_kind(regex_spans, kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        _sha256(_format_spans(regex_spans)).alias("base_sha256"),
        _format_spans(spans_by_kind).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept by deduplication."""
    return assign_duplicate_classes(_texts(spark, folder))
