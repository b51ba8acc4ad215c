"""Define, build, store and read the seven cohort marts.

A mart is built in two steps. Accounts are first pre-aggregated into *cells*, one per combination
of grouping columns and attributes. The cells are then exploded by attribute or attribute pair and
rolled up, so the 5x or 10x fan-out never applies to account rows, and all seven marts can share
one set of cells.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from cohortlens.functions.measures import (
    CLIENTS,
    Measure,
    delinquency_rate,
    heavy_by_percent,
    heavy_by_ratio,
    heavy_by_rounded_ratio,
    mean_utilization,
    payment_share,
    threshold_share,
)
from cohortlens.operators.aggregate import finish, roll_up, summarize, totals
from cohortlens.operators.breakdown import (
    DIMENSION_COLUMNS,
    PAIR_COLUMNS,
    expand_dimension_pairs,
    unpivot_dimensions,
)
from cohortlens.operators.prepare import drop_unclassified
from cohortlens.plans.base import load_base
from cohortlens.portfolio import (
    ATTRIBUTES,
    CHANNEL,
    COHORT,
    INSTANT_SPEND,
    POLICY,
    SEGMENT,
    SPEND,
)
from cohortlens.sources.readers import Source
from cohortlens.sources.store import Table, Version
from cohortlens.sources.workspace import checkpointed, resolve_output_folder


class Breakdown(NamedTuple):
    """A mart's breakdown: the expansion function, its attributes and output name/value columns."""

    expand: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]
    attributes: tuple[str, ...]
    columns: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Mart:
    """A table of measures per group. Marts grouped by policy exclude accounts with no policy."""

    name: str
    groups: tuple[str, ...]
    measures: tuple[Measure, ...]
    breakdown: Breakdown | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def slice_columns(self) -> tuple[str, ...]:
        """The breakdown columns, alternating between attribute name and attribute value."""
        return self.breakdown.columns if self.breakdown else ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns under their published names."""
        return (
            *(self.renamed.get(group, group) for group in self.groups),
            *self.slice_columns,
        )

    @property
    def measure_names(self) -> tuple[str, ...]:
        """The measure column names, in output order."""
        return tuple(measure.name for measure in self.measures)

    @property
    def grain(self) -> tuple[str, ...]:
        """The account columns that this mart's cells must be grouped by."""
        return self.groups + (self.breakdown.attributes if self.breakdown else ())

    def from_source(self, spark: SparkSession, source: Source) -> DataFrame:
        """Build the mart from a source, reading only the tables it needs."""
        needs_policy = POLICY in self.groups
        needs_channel = CHANNEL in self.groups
        return self.from_base(
            load_base(spark, source, policy=needs_policy, channel=needs_channel)
        )

    def from_base(self, base: DataFrame) -> DataFrame:
        """Build the mart from enriched accounts."""
        if self.breakdown:
            return self.from_cells(aggregate_cells(base, [self]))
        return self._published(summarize(base, self.groups, self.measures))

    def from_cells(self, cells: DataFrame) -> DataFrame:
        """Build the mart from pre-aggregated cells, which may be shared with other marts."""
        if self.breakdown:
            cells = self.breakdown.expand(
                cells, self.breakdown.attributes, self.slice_columns
            )
        keys = self.groups + self.slice_columns
        return self._published(
            finish(roll_up(cells, keys, self.measures), keys, self.measures)
        )

    def _published(self, rows: DataFrame) -> DataFrame:
        if POLICY in self.groups:
            rows = drop_unclassified(rows)
        return rows.withColumnsRenamed(dict(self.renamed)) if self.renamed else rows


def aggregate_cells(base: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    """Aggregate accounts to the coarsest grain from which all of the given marts can be built."""
    grain = list(dict.fromkeys(column for mart in marts for column in mart.grain))
    return totals(base, grain, [measure for mart in marts for measure in mart.measures])


def materialize_shared_cells(base: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    """Compute and checkpoint the cells shared by the given marts.

    Every mart groups by cohort and segment, so the cells are rebalanced once on those columns,
    with large cohorts split across tasks. Otherwise each task would aggregate and shuffle nearly
    every row of every mart. The extra shuffle is not worth it for a single mart.
    """
    cells = aggregate_cells(base, marts)
    return checkpointed(
        cells.hint("rebalance", COHORT, SEGMENT) if len(marts) > 1 else cells
    )


_UTILIZATION_CURVE = tuple(
    mean_utilization(f"d{horizon}", horizon) for horizon in SPEND
)

STANDARD_MEASURES = (
    CLIENTS,
    *(mean_utilization(f"d{horizon}", horizon) for horizon in (0, 7, 30)),
    *(
        threshold_share(f"u{horizon}", heavy_by_rounded_ratio(horizon))
        for horizon in (0, 30)
    ),
    delinquency_rate("over6", 1),
    delinquency_rate("over15", 2),
    delinquency_rate("over30", 3),
)

POLICY_SUMMARY = Mart(
    "policy_summary",
    (COHORT, SEGMENT, POLICY),
    (
        CLIENTS,
        *_UTILIZATION_CURVE,
        *(
            threshold_share(f"u{horizon}", heavy_by_ratio(horizon))
            for horizon in (0, 7, 30)
        ),
        *(payment_share(f"pix{horizon}", horizon) for horizon in INSTANT_SPEND),
        delinquency_rate("o6", 1),
        delinquency_rate("o15", 2),
        delinquency_rate("over30", 3),
    ),
    renamed={SEGMENT: "seg", POLICY: "pol"},
)
POLICY_BY_DIMENSION = Mart(
    "policy_by_dimension",
    (COHORT, SEGMENT, POLICY),
    STANDARD_MEASURES,
    Breakdown(unpivot_dimensions, ATTRIBUTES, DIMENSION_COLUMNS),
)
POLICY_BY_PAIR = Mart(
    "policy_by_pair",
    (COHORT, SEGMENT, POLICY),
    STANDARD_MEASURES,
    Breakdown(
        expand_dimension_pairs,
        ATTRIBUTES,
        ("dim1_nome", "dim1_val", "dim2_nome", "dim2_val"),
    ),
)
POLICY_BY_CHANNEL = Mart(
    "policy_by_channel", (COHORT, SEGMENT, POLICY, CHANNEL), STANDARD_MEASURES
)
CHANNEL_BY_DIMENSION = Mart(
    "channel_by_dimension",
    (COHORT, SEGMENT, CHANNEL),
    STANDARD_MEASURES,
    Breakdown(unpivot_dimensions, ATTRIBUTES, DIMENSION_COLUMNS),
)
CHANNEL_BY_PAIR = Mart(
    "channel_by_pair",
    (COHORT, SEGMENT, CHANNEL),
    STANDARD_MEASURES,
    Breakdown(
        expand_dimension_pairs,
        # Attribute order for this mart's published pairs; it differs from the policy mart's.
        ("range_bureau", "nise_tag", "flag_app_ativo", "flag_sellers", "rating_tc"),
        PAIR_COLUMNS,
    ),
)
SEGMENT_SUMMARY = Mart(
    "segment_summary",
    (COHORT, SEGMENT),
    (
        CLIENTS,
        *_UTILIZATION_CURVE,
        *(
            threshold_share(f"u80d{horizon}", heavy_by_percent(horizon))
            for horizon in (0, 7, 30)
        ),
        delinquency_rate("over30", 3),
    ),
)

MARTS = (
    POLICY_SUMMARY,
    POLICY_BY_DIMENSION,
    POLICY_BY_PAIR,
    POLICY_BY_CHANNEL,
    CHANNEL_BY_DIMENSION,
    CHANNEL_BY_PAIR,
    SEGMENT_SUMMARY,
)


class MixedRunsError(RuntimeError):
    """Raised when the stored marts come from different runs and may be inconsistent."""


def mart_table(spark: SparkSession, location: str, mart: Mart) -> Table:
    """Return the mart's table under ``location``."""
    return Table(spark, f"{location}/{mart.name}")


def get_next_run_id(spark: SparkSession, location: str) -> int:
    """Return a run ID for marts that are written together, greater than any previous run ID."""
    versions = (mart_table(spark, location, mart).latest() for mart in MARTS)
    return 1 + sum(version.number for version in versions if version)


def get_common_build_id(
    spark: SparkSession, location: str, marts: Sequence[Mart]
) -> int | None:
    """Return the run ID of the last full build, which must match across the marts that exist."""
    versions = (mart_table(spark, location, mart).latest() for mart in marts)
    build_ids = {v.notes.get("build", v.notes.get("run")) for v in versions if v}
    if len(build_ids) > 1:
        raise MixedRunsError(
            f"the marts in {location} come from different builds: {build_ids}"
        )
    return next(iter(build_ids), None)


def write_mart(
    rows: DataFrame, location: str, mart: Mart, by_cohort: bool = False, **notes: Any
) -> Version:
    """Create or overwrite a stored mart and record its size. Assigns a new run ID by default."""
    spark = rows.sparkSession
    observation = Observation()
    if "run" not in notes:
        notes["run"] = get_next_run_id(spark, location)
    rows, partition = (
        (rows.hint("rebalance", COHORT), col(COHORT)) if by_cohort else (rows, None)
    )
    observed_df = rows.observe(
        observation, expr("count(*) AS rows"), expr("nvl(sum(cl), 0) AS cl")
    )
    notes["size"] = lambda: observation.get
    return mart_table(spark, location, mart).replace(observed_df, partition, **notes)


def replace_cohorts(
    rows: DataFrame, location: str, mart: Mart, cohorts: Collection[str], **notes: Any
) -> Version:
    """Overwrite the given cohort partitions, first partitioning the mart by cohort if needed."""
    table = mart_table(rows.sparkSession, location, mart)
    if not (current_version := table.current()).is_partitioned:
        write_mart(
            table.read(), location, mart, by_cohort=True, **current_version.notes
        )
    return table.replace_partitions(
        rows.hint("rebalance", COHORT), col(COHORT), cohorts, **notes
    )


def read_mart(spark: SparkSession, location: str, mart: Mart) -> DataFrame:
    """Read the current version of a stored mart. Row order is not guaranteed."""
    return mart_table(spark, location, mart).read()


def register_marts(spark: SparkSession, location: str, database: str) -> None:
    """Register the stored marts as ``<database>.<mart>``. Later writes are visible there too."""
    for mart in MARTS:
        mart_table(spark, location, mart).register(f"{database}.{mart.name}")


def sort_mart(rows: DataFrame, mart: Mart) -> DataFrame:
    """Sort a mart by its key columns, in code point order."""
    return rows.orderBy(*mart.keys)


def rebuild_mart(
    spark: SparkSession, source: Source, target: str | None, mart: Mart
) -> DataFrame:
    """Rebuild one mart in the ``target`` folder and return the stored rows, sorted by key."""
    location = resolve_output_folder(spark, target)
    write_mart(mart.from_source(spark, source), location, mart)
    return sort_mart(read_mart(spark, location, mart), mart)


def policy_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the summary mart by cohort, segment and policy.

    Measures cover the utilization curve, heavy usage, payment mix and delinquency.
    """
    return rebuild_mart(spark, source, target, POLICY_SUMMARY)


def policy_by_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the mart by cohort, segment, policy and each customer attribute."""
    return rebuild_mart(spark, source, target, POLICY_BY_DIMENSION)


def policy_by_pair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the mart by cohort, segment, policy and each pair of customer attributes."""
    return rebuild_mart(spark, source, target, POLICY_BY_PAIR)


def policy_by_channel(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the mart by cohort, segment, policy and acquisition channel."""
    return rebuild_mart(spark, source, target, POLICY_BY_CHANNEL)


def channel_by_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the mart by cohort, segment, channel and each customer attribute."""
    return rebuild_mart(spark, source, target, CHANNEL_BY_DIMENSION)


def channel_by_pair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the mart by cohort, segment, channel and each pair of customer attributes."""
    return rebuild_mart(spark, source, target, CHANNEL_BY_PAIR)


def segment_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the top-level summary mart by cohort and segment.

    Measures cover the utilization curve, heavy usage and delinquency.
    """
    return rebuild_mart(spark, source, target, SEGMENT_SUMMARY)
