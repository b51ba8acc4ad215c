"""Reweighting cohorts to a common customer mix by iterative proportional fitting."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cohortlens.functions.measures import utilization_pct
from cohortlens.models.kernels import raked_margin
from cohortlens.models.levels import LevelArrays
from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.skew import join_small
from cohortlens.plans.base import load_base
from cohortlens.portfolio import ATTRIBUTES, COHORT, DEBT, OVERDUE, SPEND
from cohortlens.sources.readers import Source
from cohortlens.sources.workspace import checkpointed

# Each (cohort, attribute, value) combination is a separate level.
_LEVEL_HASH_EXPRS = [
    f"xxhash64({COHORT}, {attr_index}, {name})"
    for attr_index, name in enumerate(ATTRIBUTES)
]


def raked_cohort_measures(
    spark: SparkSession, source: Source, sweeps: int = 20
) -> DataFrame:
    """Compute each cohort's utilization and delinquency, raked to the portfolio's attribute mix.

    An account's weight is the product of its cohort's scale factors for its attribute values.
    Accounts are aggregated once into cells, one per cohort and attribute combination, and the
    iterations update only the scale factors.
    """
    cells = checkpointed(
        load_base(spark, source)
        .groupBy(COHORT, *ATTRIBUTES)
        .agg(
            expr("count(*) AS cl"),
            expr(f"sum({utilization_pct(30)}) AS used"),
            expr(f"count({SPEND[30]}) AS observed"),
            expr(f"sum(double({DEBT[3]} * 100)) AS debt"),
            expr(f"sum(double({OVERDUE[3]} * 100)) AS overdue"),
        )
        .selectExpr("*", f"array({', '.join(_LEVEL_HASH_EXPRS)}) AS levels")
    )
    scales = _fit_scale_factors(
        cells.select("cl", "levels"),
        LevelArrays(_compute_target_weights(cells), "place", "target"),
        sweeps,
    )
    weighted_df = cells.withColumn("weight", lit(1.0))
    for attr_index in range(len(ATTRIBUTES)):
        joined_df = join_small(
            weighted_df.withColumn("level", col("levels")[attr_index]),
            scales,
            ["level"],
        )
        weighted_df = joined_df.withColumn("weight", expr("weight * scale")).drop(
            "scale"
        )
    return weighted_df.groupBy(COHORT).agg(
        expr("sum(cl) AS cl"),
        expr("pow(sum(cl * weight), 2) / sum(cl * weight * weight) AS effective_cl"),
        expr("try_divide(sum(weight * used), sum(weight * observed)) AS d30"),
        expr("100 * try_divide(sum(weight * overdue), sum(weight * debt)) AS over30"),
    )


def _compute_target_weights(cells: DataFrame) -> DataFrame:
    """Return each level's ``target`` weight and its attribute index, ``place``."""
    columns = ["place", "value", "level"]
    margins = checkpointed(
        explode_variants(
            cells,
            columns,
            zip(range(len(ATTRIBUTES)), ATTRIBUTES, _LEVEL_HASH_EXPRS, strict=True),
        )
        .groupBy(COHORT, *columns)
        .agg(F.sum("cl").alias("cl"))
        .selectExpr("*", "sum(cl) OVER (PARTITION BY place, value) AS overall")
    )
    shares = margins.groupBy(COHORT, "place").agg(
        expr("sum(cl) / sum(overall) AS share")
    )
    targets = join_small(margins, shares, [COHORT, "place"])
    return targets.withColumn("target", expr("overall * share"))


def _fit_scale_factors(cells: DataFrame, levels: LevelArrays, sweeps: int) -> DataFrame:
    scales = np.ones(len(levels))
    for _ in range(sweeps):
        prev_scales = scales.copy()
        for attr_index in range(len(ATTRIBUTES)):
            current_margins = levels.add_up(
                cells, partial(raked_margin, scales=scales, factor=attr_index)
            )
            attr_mask = levels["place"] == attr_index
            scales[attr_mask] *= (
                levels["target"][attr_mask] / current_margins[attr_mask]
            )
        # Stop early once the scales change only by rounding error; later sweeps would do the same.
        if np.allclose(scales, prev_scales, rtol=1e-13, atol=0):
            break
    return levels.table("scale", scales)
