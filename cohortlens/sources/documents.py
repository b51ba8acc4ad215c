"""JSON sinks for *entries*: rows of ``section``, ``entry_key``, ``pos`` and a JSON ``body``.

A section is either a list ordered by ``pos`` or an object keyed by ``entry_key``. The sinks write
UTF-8 text in parallel and fully overwrite any previous output.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    count_if,
    format_string,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    struct,
    to_json,
    when,
)

from cohortlens.sources import files
from cohortlens.sources.readers import create_literal_df
from cohortlens.sources.store import Table, Version
from cohortlens.sources.workspace import checkpointed, get_checkpoint_folder

LIST = "[]"
OBJECT = "{}"

_OPENING, _ENTRY, _CLOSING = range(3)


def to_json_text(value: Column | str) -> Column:
    """Serialize a struct, map or array to JSON, keeping nulls and leaving non-ASCII unescaped."""
    return to_json(value, {"ignoreNullFields": "false"})


def to_json_string(text: Column | str) -> Column:
    """Encode a string column as a quoted, escaped JSON string."""
    return btrim(to_json(array(text)), lit(LIST))


def join_json_members(members: Column, container_type: str) -> Column:
    """Join an array of JSON values into a ``LIST``, or ``"name":value`` pairs into an ``OBJECT``."""
    opening, closing = container_type
    return concat(lit(opening), array_join(members, ",", "null"), lit(closing))


def json_table(spark: SparkSession, path: str) -> Table:
    """Return the text-format table that stores a JSON document or export."""
    return Table(spark, path, format="text")


def export_json(
    entries: DataFrame, path: str, counted_sections: Iterable[str], **notes: Any
) -> Version:
    """Write entries as JSON Lines, partitioned by section.

    Each line has the form ``{"key": ..., "pos": ..., "value": ...}``. The version metadata records
    the entry count for each of ``counted_sections`` under ``entries``.
    """
    key = to_json_string("entry_key")
    line = format_string('{"key":%s,"pos":%d,"value":%s}', key, "pos", "body")
    counts = (count_if(col("section") == name).alias(name) for name in counted_sections)
    observation = Observation()
    lines = entries.select(line.alias("value"), "section").observe(observation, *counts)
    table = json_table(entries.sparkSession, path)
    return table.replace(lines, "section", entries=lambda: observation.get, **notes)


def read_export(
    table: Table, version: Version, section: str, value_type: str
) -> DataFrame:
    """Read one exported section as rows of ``key``, ``pos`` and a ``value`` of the given type."""
    parsed_line = from_json(
        "value", f"key string, pos int, value {value_type}", {"mode": "FAILFAST"}
    )
    return table.read([section], version).select(inline(array(parsed_line)))


def write_document(
    entries: DataFrame, sections: Mapping[str, str], path: str
) -> Version:
    """Write one JSON object as part files that form the document when concatenated in name order.

    ``sections`` maps each section to its container type, ``LIST`` or ``OBJECT``, in document order.
    A section without entries is written empty. ``entries`` is evaluated more than once.
    """
    return json_table(entries.sparkSession, path).replace(
        _document_lines(entries, sections)
    )


def write_document_file(
    entries: DataFrame, sections: Mapping[str, str], path: str
) -> None:
    """Like :func:`write_document`, but concatenate the parts into a single file at ``path``.

    Every ``<`` is escaped so that the JSON can be embedded safely in an HTML script element.
    """
    spark = entries.sparkSession
    temp_folder = files.allocate_folder(get_checkpoint_folder(spark))
    escaped = replace("value", lit("<"), lit("\\u003c"))
    try:
        _document_lines(entries, sections).select(escaped).write.text(temp_folder)
        files.concatenate_files(
            spark,
            (f"{temp_folder}/{n}" for n in files.list_names(spark, temp_folder)),
            path,
        )
    finally:
        files.remove_owned_folder(spark, temp_folder)


def read_document_file(
    spark: SparkSession, path: str, sections: Mapping[str, str]
) -> DataFrame:
    """Read the entries of a file written by :func:`write_document_file`, adding ``section_no``.

    Only list entries have a ``pos``. Each entry is on its own line, so the file is read in
    parallel. The few section header lines are collected to assign each line to its section.
    """
    sort_key = struct(col("_metadata.file_block_start"), monotonically_increasing_id())
    lines = checkpointed(spark.read.text(path).select(sort_key.alias("place"), "value"))
    is_header = col("value").rlike(r'\A[{,]"\w+":[\[{]\z')
    section_starts = [
        struct(*map(lit, row.place)) for row in lines.filter(is_header).collect()
    ]
    if len(section_starts) != len(sections):
        raise ValueError(
            f"{path} has {len(section_starts)} sections, not {len(sections)}"
        )
    section_no = sum(
        (col("place") > start.cast(lines.dtypes[0][1])).cast("int")
        for start in section_starts
    )

    entry_pattern = r'(?s)\A,?+(?:("(?:[^"\\]++|\\.)*+"):)?(.*)'
    key, body = (regexp_extract("value", entry_pattern, group) for group in (1, 2))
    entries = lines.filter(~is_header & ~col("value").rlike(r"\A[\]}]")).select(
        lit(list(sections))[section_no - 1].alias("section"),
        section_no.alias("section_no"),
        get(from_json(format_string("[%s]", key), "array<string>"), 0).alias(
            "entry_key"
        ),
        body.alias("body"),
        "place",
    )
    position = row_number().over(Window.partitionBy("section").orderBy("place")) - 1
    list_entries = entries.filter("entry_key IS NULL").withColumn("pos", position)
    object_entries = entries.filter("entry_key IS NOT NULL")
    return list_entries.unionByName(object_entries, allowMissingColumns=True).drop(
        "place"
    )


def _document_lines(entries: DataFrame, sections: Mapping[str, str]) -> DataFrame:
    spark = entries.sparkSession
    delimiter_rows = []
    for section_no, (name, (opening, closing)) in enumerate(sections.items(), start=1):
        prefix = "{" if section_no == 1 else ","
        suffix = "}" if section_no == len(sections) else ""
        delimiter_rows.append(
            (section_no, _OPENING, f"{prefix}{json.dumps(name)}:{opening}")
        )
        delimiter_rows.append((section_no, _CLOSING, f"{closing}{suffix}"))

    sort_key = struct("pos", "entry_key")
    first_per_section = entries.groupBy("section").agg(F.min(sort_key).alias("first"))
    is_list = col("section").isin(
        [name for name, container_type in sections.items() if container_type == LIST]
    )
    entry_lines = entries.join(first_per_section, "section").select(
        array_position(lit(list(sections)), col("section")).alias("number"),
        lit(_ENTRY).alias("stage"),
        sort_key.alias("place"),
        concat(
            when(sort_key == col("first"), "").otherwise(","),
            when(is_list, "").otherwise(concat(to_json_string("entry_key"), lit(":"))),
            "body",
        ).alias("value"),
    )
    return (
        create_literal_df(spark, "number int, stage int, value string", delimiter_rows)
        .unionByName(entry_lines, allowMissingColumns=True)
        .orderBy("number", "stage", "place")
        .select("value")
    )


def stream_document(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield a stored document as byte chunks, for streaming to a client or file."""
    table = json_table(spark, path)
    for folder in table.folders(table.current()):
        for name in files.list_names(spark, folder):
            yield from files.read_chunks(spark, f"{folder}/{name}")
