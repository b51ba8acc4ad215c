"""Read corpus tables and materialize intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.workspace import resolve_output_folder


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = resolve_output_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
