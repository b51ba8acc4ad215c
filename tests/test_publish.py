"""Tests for the published dashboard JSON, parsed with Python's json module."""

import json
from datetime import date
from pathlib import Path

import pytest

from cohortlens.plans import publish, views
from cohortlens.plans.refresh import dashboard_payload, snapshot_document
from cohortlens.sources import files
from cohortlens.sources.documents import json_table, stream_document
from cohortlens.sources.readers import create_literal_df
from tests.support import (
    account,
    make_event,
    collect_records,
    run_sql,
    values,
    write_source,
)

# Synthetic value with characters that could break JSON escaping or composite keys.
SPECIAL_CHARS_TEXT = '[ç "q" \\ 💳\n||]'


def read_document_text(spark, target):
    return b"".join(stream_document(spark, f"{target}/payload")).decode()


def read_snapshot_lines(spark, path, section):
    table = json_table(spark, path)
    part_files = (
        p
        for f in table.folders(table.current(), [section])
        for p in Path(f).glob("part-*")
    )
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").split("\n")
        if line
    ]


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    source = str(data_dir / "sf0.001")
    target = str(tmp_path_factory.mktemp("published"))
    return source, target, dashboard_payload(spark, source, target)


def expected_document(source):
    def run_query(name):
        return collect_records(run_sql(source, "{{" + name + "}}"))

    def build_nested_section(name, format_item):
        section = {}
        for outer_key, inner_key, items in map(dict.values, run_query(name)):
            section.setdefault(outer_key, {})[inner_key] = [
                format_item(item) for item in items
            ]
        return section

    partial_cohorts = ("2026-04", "2026-05")
    records_by_pos = {row.pop("pos"): row for row in run_query("policy_records")}
    return {
        "pol_data": [
            row | {"parcial": row["sf"] in partial_cohorts}
            for _, row in sorted(records_by_pos.items())
        ],
        "cluster_data": build_nested_section("nest_policy_dimensions", dict),
        "cross_data": build_nested_section(
            "nest_policy_pairs", lambda item: list(item.values())
        ),
        "canal_cluster": dict(map(dict.values, run_query("nest_policy_channels"))),
        "canal_dim_data": build_nested_section("nest_channel_dimensions", dict),
        "canal_cross_data": build_nested_section(
            "nest_channel_pairs", lambda item: list(item.values())
        ),
        "macro": {
            row["segmento"]: {cohort.pop("safra"): cohort for cohort in row["cohorts"]}
            for row in run_query("nest_segments")
        },
    }


def test_empty_marts_produce_empty_sections(spark, empty, tmp_path):
    assert dashboard_payload(spark, empty, str(tmp_path)).count() == 0
    document = json.loads(read_document_text(spark, tmp_path))
    assert document == {
        name: [] if name == "pol_data" else {} for name in publish.SECTIONS
    }


def test_special_characters_round_trip_and_snapshot_is_overwritten(
    spark, published, tmp_path
):
    source = write_source(
        tmp_path / "source",
        accounts=[account(rating_tc=SPECIAL_CHARS_TEXT, tpv_d0=50)],
        channel_log=[make_event(1, "2025-04-10", "09:00", SPECIAL_CHARS_TEXT)],
    )
    key = f"{SPECIAL_CHARS_TEXT}||2025-04||micro_tc"
    expected_cell = [
        SPECIAL_CHARS_TEXT,
        "N/D",
        1,
        50.0,
        None,
        None,
        0.0,
        0.0,
        None,
        None,
        None,
    ]

    dashboard_payload(spark, source, str(tmp_path))
    text = read_document_text(spark, tmp_path)
    pairs = json.loads(text)["canal_cross_data"][key]
    assert pairs["RATING_TC||NISE_TAG"] == [expected_cell]
    assert "\\u" not in text

    snapshot_path = f"{tmp_path}/snapshot"
    for target in (published[1], tmp_path):
        marts = publish.read_marts(spark, f"{target}/marts")
        publish.publish_snapshot(marts, snapshot_path, date(2025, 5, 14))
    [line] = read_snapshot_lines(spark, snapshot_path, "canal_cross_data")
    assert json.loads(line) == {"key": key, "pos": 0, "value": pairs}
    assert "\\u" not in line
    [record] = map(json.loads, read_snapshot_lines(spark, snapshot_path, "pol_data"))
    assert record["value"] == json.loads(text)["pol_data"][0] | {"parcial": True}


def reference_control_totals(document):
    for section_number, (section, entries) in enumerate(document.items(), start=1):
        for key, entry in (
            enumerate(entries) if isinstance(entries, list) else entries.items()
        ):
            pos, items = key, [entry]
            if section == "pol_data":
                key = f"{entry['s']}||{entry['p']}||{entry['sf']}"
            elif section == "all_safras":
                key, items = entry, []
            else:
                pos, items = None, (
                    entry if section == "canal_cluster" else list(entry.values())
                )
                items = sum(items, []) if section.endswith("_data") else items
            items = [
                dict(zip(publish.TUPLE_FIELDS, i)) if isinstance(i, list) else i
                for i in items
            ]
            measure_values = [
                v
                for i in items
                for v in i.values()
                if v is None or isinstance(v, float)
            ]
            counts = len(items), sum(i["cl"] for i in items), measure_values.count(None)
            abs_total = pytest.approx(sum(abs(value or 0) for value in measure_values))
            is_partial = items[0].get("parcial") if items else None
            yield section, key, section_number, pos, *counts, abs_total, is_partial


def test_failed_write_preserves_existing_file(spark, tmp_path):
    (tmp_path / "snapshot.json").write_text("{}")
    with pytest.raises(Exception, match="missing"):
        files.concatenate_files(
            spark, [__file__, f"{tmp_path}/missing"], f"{tmp_path}/snapshot.json"
        )
    assert (tmp_path / "snapshot.json").read_text() == "{}"


def test_with_channel_dimension_upserts_whole_lists_idempotently(spark):
    dimension_name = views.CHANNEL_DIMENSION
    dimensions_df = create_literal_df(
        spark,
        "view_key string, dim_nome string, records array<int>",
        [
            ("a", "RATING_TC", [1]),
            ("a", dimension_name, [2, 3]),
            ("b", dimension_name, [4]),
        ],
    )
    channels_df = create_literal_df(
        spark, "view_key string, records array<int>", [("a", [5]), ("c", [6])]
    )
    merged_df = views.with_channel_dimension(dimensions_df, channels_df)
    assert values(merged_df) == [
        ("a", dimension_name, [5]),
        ("a", "RATING_TC", [1]),
        ("b", dimension_name, [4]),
        ("c", dimension_name, [6]),
    ]
    assert values(views.with_channel_dimension(merged_df, channels_df)) == values(
        merged_df
    )
