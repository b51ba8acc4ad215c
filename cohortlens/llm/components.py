"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from cohortlens.operators.skew import join_small
from cohortlens.sources.workspace import checkpointed


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node of undirected ``node, root`` edges to its component's minimum node, ``root``.

    The minimum node itself has no output row. The number of iterations is logarithmic even for a
    chain, every iteration is checkpointed, and adjacency lists are never collected in one place.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges_df = checkpointed(
        edges_df.filter("node != root").select(*endpoints).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_small(edges_df, min_neighbours_df, ["root"], "left")
    return checkpointed(
        joined_df.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_small(edges_df, _min_neighbours(edges_df), ["node"])
    return checkpointed(
        joined_df.select(source_node, "lowest").toDF("node", "root").distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return checkpointed(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        expr("max(is_upper) AND count(*) > 1 AS tangled")
    )
    return not node_flags_df.agg(F.max("tangled")).first()[0]
