"""Checkpointing, caching and shared scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        str(target)
        if target
        else f"{get_checkpoint_folder(spark)}/cohortlens-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
