"""Export the stored marts as JSON for the dashboard.

The *payload* is the single document loaded by the live dashboard. The *snapshot* is the offline
version, written as a set of files per section or as a single file. It also includes the channel
overlay and the cohort list.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from cohortlens.functions.cohorts import is_partial_by_calendar, is_partial_by_list
from cohortlens.operators.nesting import build_composite_key, decimals_to_double
from cohortlens.plans import views
from cohortlens.plans.marts import (
    CHANNEL_BY_DIMENSION,
    CHANNEL_BY_PAIR,
    MARTS,
    POLICY_BY_CHANNEL,
    POLICY_BY_DIMENSION,
    POLICY_BY_PAIR,
    POLICY_SUMMARY,
    SEGMENT_SUMMARY,
    Mart,
    MixedRunsError,
    mart_table,
)
from cohortlens.portfolio import COHORT, SEGMENT
from cohortlens.sources import documents
from cohortlens.sources.documents import (
    LIST,
    OBJECT,
    join_json_members,
    to_json_string,
    to_json_text,
)
from cohortlens.sources.store import Version
from cohortlens.sources.workspace import checkpointed

# Maps each dashboard section to its source mart, in document order.
SECTIONS = {
    "pol_data": POLICY_SUMMARY,
    "cluster_data": POLICY_BY_DIMENSION,
    "cross_data": POLICY_BY_PAIR,
    "canal_cluster": POLICY_BY_CHANNEL,
    "canal_dim_data": CHANNEL_BY_DIMENSION,
    "canal_cross_data": CHANNEL_BY_PAIR,
    "macro": SEGMENT_SUMMARY,
}
COHORT_SECTION = "all_safras"

# JSON container type of each section in the single-file snapshot, in document order.
SNAPSHOT_SHAPES = {
    "macro": OBJECT,
    "pol_data": LIST,
    COHORT_SECTION: LIST,
    "cross_data": OBJECT,
    "cluster_data": OBJECT,
    "canal_cluster": OBJECT,
    "canal_dim_data": OBJECT,
    "canal_cross_data": OBJECT,
}

# Cohorts that the live dashboard flags as incomplete by default.
PARTIAL_COHORTS = ("2026-04", "2026-05")

TUPLE_FIELDS = ("val1", "val2", *POLICY_BY_PAIR.measure_names)

MartFrames = Mapping[Mart, DataFrame]


def read_marts(spark: SparkSession, location: str) -> MartFrames:
    """Read all seven stored marts, raising :class:`MixedRunsError` unless they share a run ID."""
    tables = {mart: mart_table(spark, location, mart) for mart in MARTS}
    versions = {mart: table.current() for mart, table in tables.items()}
    run_ids = {
        mart.name: version.notes.get("run") for mart, version in versions.items()
    }
    if None in run_ids.values() or len(set(run_ids.values())) > 1:
        raise MixedRunsError(
            f"the marts in {location} do not come from one run: {run_ids}; refresh with --rebuild"
        )
    return {mart: tables[mart].read(version=versions[mart]) for mart in MARTS}


def publish_payload(
    marts: MartFrames, output: str, partial_cohorts: Iterable[str] = PARTIAL_COHORTS
) -> DataFrame:
    """Write the live dashboard payload and return one row per entry."""
    is_partial = is_partial_by_list(col(COHORT), partial_cohorts)
    entries = checkpointed(
        _union_sections(_build_sections(marts, is_partial, overlay=False))
    )
    shapes = dict.fromkeys(SECTIONS, OBJECT) | {"pol_data": LIST}
    documents.write_document(entries, shapes, output)
    return entries.select(
        "section", "entry_key", "record_count", "cl_total", "parcial", "body"
    )


def publish_snapshot(
    marts: MartFrames, output: str, as_of: date, **notes: Any
) -> Version:
    """Overwrite the offline snapshot, flagging the cohorts that are incomplete on ``as_of``."""
    entries = _build_snapshot_entries(marts, as_of)
    return documents.export_json(entries, output, SECTIONS, as_of=str(as_of), **notes)


def publish_snapshot_file(marts: MartFrames, path: str, as_of: date) -> None:
    """Overwrite ``path`` with the full snapshot, as JSON that is safe to embed in a script tag."""
    documents.write_document_file(
        checkpointed(_build_snapshot_entries(marts, as_of)), SNAPSHOT_SHAPES, path
    )


def _build_snapshot_entries(marts: MartFrames, as_of: date) -> DataFrame:
    sections = _build_sections(
        marts, is_partial_by_calendar(col(COHORT), as_of), overlay=True
    )
    sections[COHORT_SECTION] = views.build_cohort_list(
        marts[POLICY_SUMMARY]
    ).selectExpr(f"{COHORT} AS entry_key", "pos", f"""'"' || {COHORT} || '"' AS body""")
    return _union_sections(sections)


def describe_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    """Compute control totals for each entry of a snapshot file, using only that file."""
    record_type = "map<string, string>"
    field_names = f"array({', '.join(map(repr, TUPLE_FIELDS))})"
    tuples_expr = (
        "flatten(map_values(from_json(body, 'map<string, array<array<string>>>')))"
    )
    items_expr = f"""CASE
        WHEN section = '{COHORT_SECTION}' THEN array()
        WHEN section = 'pol_data' THEN array(from_json(body, '{record_type}'))
        WHEN section = 'macro' THEN map_values(from_json(body, 'map<string, {record_type}>'))
        WHEN section = 'canal_cluster' THEN from_json(body, 'array<{record_type}>')
        WHEN section LIKE '%cross_data' THEN transform({tuples_expr}, t -> map_from_arrays({field_names}, t))
        ELSE flatten(map_values(from_json(body, 'map<string, array<{record_type}>>'))) END"""
    excluded_fields = "'s', 'p', 'sf', 'val', 'val1', 'val2', 'cl', 'parcial'"
    percentages_fn = f"item -> map_values(map_filter(item, (name, value) -> name NOT IN ({excluded_fields})))"
    record_key = "concat_ws('||', items[0].s, items[0].p, items[0].sf)"
    return (
        documents.read_document_file(spark, path, SNAPSHOT_SHAPES)
        .selectExpr(
            "*",
            f"{items_expr} AS items",
            f"flatten(transform(items, {percentages_fn})) AS shown",
        )
        .selectExpr(
            "section",
            f"""coalesce(entry_key, if(section = 'pol_data', {record_key}, btrim(body, '"')))
                AS outer_key""",
            "section_no",
            "pos",
            "bigint(size(items)) AS record_count",
            "aggregate(items, 0L, (total, item) -> total + bigint(item.cl)) AS cl_total",
            "bigint(size(shown) - size(array_compact(shown))) AS null_measures",
            "aggregate(shown, 0D, (total, one) -> total + nvl(abs(double(one)), 0)) measure_total",
            "if(section = 'pol_data', boolean(items[0].parcial), NULL) AS parcial",
        )
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as one row per record, tuple or listed cohort, with its main measures."""
    table = documents.json_table(spark, path)
    version = table.current()
    measure_types = {"cl": "bigint", "d30": "double", "over30": "double"}
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in measure_types.items()
    )
    record_type = f"struct<val: string, {fields}>"
    column_types = {"val1": "string", "val2": "string"} | measure_types
    tuple_exprs = [
        f"{column_types[name]}(item[{TUPLE_FIELDS.index(name)}]) AS {name}"
        for name in column_types
    ]

    def read_entries(section: str, value_type: str, *columns: str) -> DataFrame:
        lines = documents.read_export(table, version, section, value_type)
        return lines.selectExpr("key AS outer_key", *columns)

    def read_items(section: str, item_type: str, *columns: str) -> DataFrame:
        map_type = f"map<string, array<{item_type}>>"
        return (
            read_entries(section, map_type, "explode(value) AS (inner_key, list)")
            .selectExpr("outer_key", "inner_key", "posexplode(list) AS (pos, item)")
            .selectExpr("outer_key", "inner_key", "pos", *columns)
        )

    sections = {
        "pol_data": read_entries(
            "pol_data", f"struct<{fields}, parcial: boolean>", "pos", "value.*"
        ),
        "cluster_data": read_items("cluster_data", record_type, "item.*"),
        "cross_data": read_items("cross_data", "array<string>", *tuple_exprs),
        "canal_cluster": read_entries(
            "canal_cluster", f"array<{record_type}>", "posexplode(value) AS (pos, item)"
        ).select("outer_key", "pos", "item.*"),
        "canal_dim_data": read_items("canal_dim_data", record_type, "item.*"),
        "canal_cross_data": read_items(
            "canal_cross_data", "array<string>", *tuple_exprs
        ),
        "macro": read_entries(
            "macro",
            f"map<string, struct<{fields}>>",
            "pos",
            "explode(value) AS (inner_key, item)",
        ).select("outer_key", "inner_key", "pos", "item.*"),
        COHORT_SECTION: read_entries(COHORT_SECTION, "string", "pos"),
    }
    return (
        _union_sections(
            {name: df.withColumnRenamed("val", "val1") for name, df in sections.items()}
        )
        .fillna({"inner_key": ""})
        .select("section", "outer_key", "inner_key", "pos", *column_types, "parcial")
    )


def _union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    section_dfs = (df.withColumn("section", lit(name)) for name, df in sections.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), section_dfs)


def _build_sections(
    stored_marts: MartFrames, is_partial: Column, overlay: bool
) -> dict[str, DataFrame]:
    """Build the entries for each of the seven sections."""
    marts = {mart: decimals_to_double(df) for mart, df in stored_marts.items()}
    channel_view = views.build_channel_view(marts[POLICY_BY_CHANNEL])
    dimension_view = views.build_dimension_view(
        marts[POLICY_BY_DIMENSION], POLICY_BY_DIMENSION
    )
    if overlay:
        dimension_view = views.with_channel_dimension(dimension_view, channel_view)
    return {
        "pol_data": _record_entries(
            views.build_record_view(marts[POLICY_SUMMARY], is_partial)
        ),
        "cluster_data": _dimension_entries(dimension_view),
        "cross_data": _pair_entries(
            views.build_pair_view(marts[POLICY_BY_PAIR], POLICY_BY_PAIR)
        ),
        "canal_cluster": _build_entries(
            channel_view, "view_key", "records", to_json_text("records")
        ),
        "canal_dim_data": _dimension_entries(
            views.build_dimension_view(
                marts[CHANNEL_BY_DIMENSION], CHANNEL_BY_DIMENSION
            )
        ),
        "canal_cross_data": _pair_entries(
            views.build_pair_view(marts[CHANNEL_BY_PAIR], CHANNEL_BY_PAIR)
        ),
        "macro": _segment_entries(views.build_segment_view(marts[SEGMENT_SUMMARY])),
    }


def _build_entries(
    view: DataFrame, key_col: str, items_col: str, body: Column
) -> DataFrame:
    """Build one entry per view row. ``items_col`` names the array of records or tuples."""
    return view.withColumn("body", body).selectExpr(
        f"{key_col} AS entry_key",
        "0 AS pos",
        f"bigint(size({items_col})) AS record_count",
        f"aggregate({items_col}.cl, 0L, (total, cl) -> total + cl) AS cl_total",
        "body",
    )


def _record_entries(records: DataFrame) -> DataFrame:
    return records.select(
        build_composite_key(["s", "p", "sf"]).alias("entry_key"),
        "pos",
        lit(1).alias("record_count"),
        col("cl").alias("cl_total"),
        "parcial",
        to_json_text(struct(*records.drop("pos").columns)).alias("body"),
    )


def _object_entries(
    view: DataFrame, inner_key_col: str, items_col: str, items_json: Column
) -> DataFrame:
    """Build one entry per drill-down key, as a JSON object mapping each inner key to its items."""
    member = concat(to_json_string(inner_key_col), lit(":"), items_json)
    return (
        _build_entries(view, "view_key", items_col, member)
        .groupBy("entry_key", "pos")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("cl_total").alias("cl_total"),
            join_json_members(sort_array(collect_list("body")), OBJECT).alias("body"),
        )
    )


def _dimension_entries(view: DataFrame) -> DataFrame:
    return _object_entries(view, "dim_nome", "records", to_json_text("records"))


def _pair_entries(view: DataFrame) -> DataFrame:
    """Build pair entries, serializing each tuple field by field as it mixes strings and numbers.

    An array of variants could hold the mixed types, but Spark decodes variant strings with the
    platform's default charset, which corrupts accented characters unless that charset is UTF-8.
    """

    def to_json_array(item: Column) -> Column:
        strings = (to_json_string(item[name]) for name in TUPLE_FIELDS[:2])
        numbers = (item[name].cast("string") for name in TUPLE_FIELDS[2:])
        return join_json_members(array(*strings, *numbers), LIST)

    tuples_json = join_json_members(transform("tuples", to_json_array), LIST)
    return _object_entries(view, "pair_key", "tuples", tuples_json)


def _segment_entries(view: DataFrame) -> DataFrame:
    measures = ", ".join(
        f"item.{name} AS {name}" for name in SEGMENT_SUMMARY.measure_names
    )
    body = f"map_from_arrays(cohorts.{COHORT}, transform(cohorts, item -> struct({measures})))"
    return _build_entries(view, SEGMENT, "cohorts", to_json_text(expr(body)))
