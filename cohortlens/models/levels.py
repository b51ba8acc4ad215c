"""Helpers for iteratively fitting one parameter per *level* (factor value) on aggregated cells.

Each cell stores the hashes of its levels in the array column ``levels``, and cells are never
shuffled or collected. Each pass only sends per-level vectors to the executors and returns their
sum to the driver. The levels' string values never leave Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.models.kernels import summed_slots


class LevelArrays:
    """Numeric columns of a per-level table, collected to the driver and sorted by ``level`` hash."""

    def __init__(self, table: DataFrame, *columns: str) -> None:
        self._spark = table.sparkSession
        self._columns = table.select("level", *columns).toArrow().sort_by("level")

    def __len__(self) -> int:
        return len(self._columns)

    def __getitem__(self, column: str) -> np.ndarray:
        return self._columns[column].to_numpy()

    def add_up(
        self,
        cells: DataFrame,
        contribution: Callable[..., np.ndarray],
        size: int | None = None,
    ) -> np.ndarray:
        """Sum a kernel's vectors over all cells. ``size`` defaults to the number of levels."""
        sum_partition = partial(
            summed_slots, levels=self["level"], contribution=contribution
        )
        partial_sums = cells.mapInArrow(sum_partition, "slot bigint, amount double")
        sparse_sums = (
            partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
        )
        total = np.zeros(size or len(self))
        total[sparse_sums["slot"].to_numpy()] = sparse_sums["amount"].to_numpy()
        return total

    def table(self, name: str, values: np.ndarray) -> DataFrame:
        """Convert a per-level vector to a DataFrame with columns ``level`` and ``name``."""
        return self._spark.createDataFrame(
            pa.table({"level": self["level"], name: values})
        )
