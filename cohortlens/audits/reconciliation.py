"""Reconciliation of stored marts against the source, to detect marts written by different runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.nesting import build_composite_key
from cohortlens.plans.base import load_base
from cohortlens.plans.marts import MARTS, Mart, read_mart
from cohortlens.plans.refresh import store_marts
from cohortlens.portfolio import COHORT, POLICY, SEGMENT
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import resolve_output_folder

_JOIN_KEYS = [COHORT, SEGMENT, "mart"]


def reconcile(spark: SparkSession, source: Source, location: str) -> DataFrame:
    """Compare each stored mart's client counts with the source's, per cohort and segment.

    Every *slice* of a mart (one attribute, one attribute pair, or otherwise the whole mart) must
    count each account exactly once. Cohorts that exist only in the mart are also reported.
    """
    source_counts = (
        load_base(spark, source, policy=True)
        .groupBy(COHORT, SEGMENT)
        .agg(count("*").alias("eligible"), count(POLICY).alias("classified"))
    )
    expected_counts = explode_variants(
        source_counts,
        ["mart", "expected_cl"],
        [
            (f"'{m.name}'", "classified" if POLICY in m.groups else "eligible")
            for m in MARTS
        ],
    )
    actual_counts = (
        reduce(
            DataFrame.union,
            (_select_slice_counts(read_mart(spark, location, m), m) for m in MARTS),
        )
        .groupBy(*_JOIN_KEYS, "slice")
        .agg(count("*").alias("mart_rows"), F.sum("cl").alias("cl"))
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.sum("mart_rows").alias("mart_rows"),
            count("*").cast("int").alias("slices"),
            F.min("cl").alias("min_cl"),
            F.max("cl").alias("max_cl"),
        )
    )
    return (
        expected_counts.select(*_JOIN_KEYS, "expected_cl")
        .join(actual_counts, _JOIN_KEYS, "full")
        .fillna(0)
        .selectExpr("*", "min_cl = expected_cl AND max_cl = expected_cl AS balanced")
    )


def _select_slice_counts(mart_df: DataFrame, mart: Mart) -> DataFrame:
    return mart_df.select(
        COHORT,
        col(mart.renamed.get(SEGMENT, SEGMENT)).alias(SEGMENT),
        lit(mart.name).alias("mart"),
        build_composite_key(mart.slice_columns[::2]).alias("slice"),
        "cl",
    )


def mart_reconciliation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the seven marts, read them back and reconcile them against the source."""
    location = f"{resolve_output_folder(spark, target)}/marts"
    store_marts(spark, source, location)
    return reconcile(spark, source, location)
