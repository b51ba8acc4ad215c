"""Small-cell suppression for pair mart cells with too few accounts to publish."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from cohortlens.operators.breakdown import explode_variants
from cohortlens.plans.marts import POLICY_BY_PAIR, Mart
from cohortlens.sources.readers import Source
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import checkpointed, resolve_output_folder


def withhold(mart_df: DataFrame, mart: Mart, minimum: int) -> DataFrame:
    """Null out the measures of suppressed cells in a pair mart and add ``withheld_round``.

    Round 0 (primary suppression) suppresses cells with fewer than ``minimum`` accounts. Each row
    or column of a crosstab (a ``line``) sums to a published marginal total, from which a single
    suppressed cell could be derived. Each later round (complementary suppression) therefore
    suppresses the smallest visible cell of every line with exactly one suppressed cell.
    """
    name1, value1, name2, value2 = mart.slice_columns
    crosstab_keys = [*mart.groups, name1, name2]
    cells = checkpointed(
        mart_df.withColumn("withheld_round", when(col("cl") < minimum, 0))
    )
    for round_number in count(1):
        cells_to_suppress = checkpointed(
            explode_variants(cells, ["side", "line"], [(1, value1), (2, value2)])
            .groupBy(*crosstab_keys, "side", "line")
            .agg(
                expr("count(withheld_round) AS withheld"),
                expr(
                    f"min(if(isnull(withheld_round), (cl, {value1}, {value2}), NULL)) AS least"
                ),
            )
            .filter("withheld = 1 AND least IS NOT NULL")
            .selectExpr(
                *crosstab_keys,
                f"least.{value1}",
                f"least.{value2}",
                f"{round_number} AS chosen_in",
            )
            .distinct()
        )
        if cells_to_suppress.isEmpty():
            break
        flagged_df = cells.join(cells_to_suppress, list(mart.keys), "left")
        flagged_df = flagged_df.withColumn(
            "withheld_round", coalesce("withheld_round", "chosen_in")
        )
        cells = checkpointed(flagged_df.drop("chosen_in"))
    masked_measures = (
        f"if(isnull(withheld_round), {name}, NULL) AS {name}"
        for name in mart.measure_names
    )
    return cells.selectExpr(*mart.keys, "withheld_round", *masked_measures)


def suppress_small_cells(
    spark: SparkSession, source: Source, target: str | None = None, minimum: int = 5
) -> DataFrame:
    """Write a publishable policy-by-pair mart with primary and complementary suppression."""
    public_table = Table(
        spark, f"{resolve_output_folder(spark, target)}/public_{POLICY_BY_PAIR.name}"
    )
    public_table.replace(
        withhold(POLICY_BY_PAIR.from_source(spark, source), POLICY_BY_PAIR, minimum)
    )
    return public_table.read()
