"""K-means clustering of first-month credit limit utilization curves."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor

from cohortlens.functions.measures import (
    CLIENTS,
    UNROUNDED_OVER30,
    clamped_utilization_pct,
)
from cohortlens.operators.aggregate import summarize
from cohortlens.operators.prepare import filter_eligible_accounts
from cohortlens.portfolio import ACCOUNT_KEY, DEBT, OVERDUE, SPEND
from cohortlens.sources.readers import Source, create_literal_df, read_accounts
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import resolve_output_folder

# Cell width of the initialization grid, in percentage points. The grid has at most 11^5 cells.
GRID_STEP = 10
NUM_RESTARTS = 8

# K-means has converged when every centre is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.5
_MAX_ITERATIONS = 100

_CURVE_COLUMNS = [f"pct_d{horizon}" for horizon in SPEND]
_MEAN_CURVE = f"array({', '.join(f'avg({column})' for column in _CURVE_COLUMNS)})"

Curve = Sequence[float]


def usage_curve_clusters(
    spark: SparkSession, source: Source, target: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster the utilization curves, write the assignments, and return a summary per cluster.

    Most k-means iterations run on a weighted grid whose size is independent of the number of
    accounts. The full dataset is then scanned only until the centres converge, which typically
    takes one or two passes.
    """
    curves = (
        filter_eligible_accounts(read_accounts(spark, source))
        .dropna(subset=list(SPEND.values()))
        .selectExpr(
            *ACCOUNT_KEY,
            *(f"{clamped_utilization_pct(n)} AS pct_d{n}" for n in SPEND),
            DEBT[3],
            OVERDUE[3],
        )
    )
    centres = _refine_centres(
        curves, _init_centres_from_grid(curves, clusters), clusters
    )
    assignments_table = Table(
        spark, f"{resolve_output_folder(spark, target)}/usage_clusters"
    )
    assignments_table.replace(assign_clusters(curves, centres).drop("distance"))
    schema = ", ".join(["cluster_no int", *(f"c{horizon} double" for horizon in SPEND)])
    centres_df = create_literal_df(
        spark, schema, [(i, *c) for i, c in enumerate(centres, start=1)]
    )
    stats_df = summarize(
        assignments_table.read(), ["cluster_no"], [CLIENTS, UNROUNDED_OVER30]
    )
    return centres_df.join(stats_df, "cluster_no")


def assign_clusters(curves: DataFrame, centres: Sequence[Curve]) -> DataFrame:
    """Add the nearest centre's 1-based ``cluster_no`` and the squared ``distance`` to it."""
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({column} - {coord}D, 2)"
            for column, coord in zip(_CURVE_COLUMNS, centre, strict=True)
        )
        for centre in centres
    )
    return curves.selectExpr(
        "*", f"CAST(array({distance_exprs}) AS ARRAY<DOUBLE>) AS _all"
    ).selectExpr(
        *curves.columns,
        "array_min(_all) AS distance",
        "int(array_position(_all, distance)) AS cluster_no",
    )


def _init_centres_from_grid(curves: DataFrame, clusters: int) -> list[Curve]:
    """Return the best centres of several k-means runs on grid cells weighted by account count."""
    cell_columns = [
        floor(col(column) / GRID_STEP).alias(f"cell_{column}")
        for column in _CURVE_COLUMNS
    ]
    grid = (
        curves.groupBy(*cell_columns)
        .agg(expr(f"{_MEAN_CURVE} AS mean"), count("*").alias("weight"))
        .toArrow()
        .sort_by([(f"cell_{column}", "ascending") for column in _CURVE_COLUMNS])
    )
    means = grid["mean"].to_pylist()
    if len(means) <= clusters:
        return means
    points = np.array(means)
    weights = grid["weight"].to_numpy()
    return min(
        _k_means(points, weights, clusters, seed) for seed in range(NUM_RESTARTS)
    )[1]


def _k_means(
    points: np.ndarray, weights: np.ndarray, clusters: int, seed: int
) -> tuple[float, list[Curve]]:
    """Run Lloyd's algorithm with k-means++ seeding; return the squared error and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centres, sampling_weights = points[:0], weights
    while len(centres) < clusters:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        prev_centres, centres = centres, member_weights @ points / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centres, centres):
            break
    return float(weights @ squared_distances(centres).min(axis=1)), centres.tolist()


def _refine_centres(
    curves: DataFrame, centres: list[Curve], clusters: int
) -> list[Curve]:
    """Run Lloyd's algorithm on all accounts, seeding a missing centre from the farthest curve."""
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres, key=lambda centre: centre[::-1])
        cluster_stats = (
            assign_clusters(curves, centres)
            .groupBy("cluster_no")
            .agg(expr(f"{_MEAN_CURVE} AS mean"), F.max("distance").alias("misfit"))
            .collect()
        )
        means = [row.mean for row in cluster_stats]
        if len(cluster_stats) < clusters and any(
            row.misfit > 1e-18 for row in cluster_stats
        ):
            farthest = (
                assign_clusters(curves, centres).orderBy(desc("distance")).first()
            )
            means.append([farthest[column] for column in _CURVE_COLUMNS])
        elif len(cluster_stats) == len(centres) and all(
            math.dist(row.mean, centres[row.cluster_no - 1]) <= CONVERGENCE_TOLERANCE
            for row in cluster_stats
        ):
            return centres
        centres = means
    raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")
