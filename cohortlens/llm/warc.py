"""Read and write WARC archives on the executors as seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` of all page records. The
index is committed by Spark and lists the valid bundles, so orphaned bundles from failed or retried
tasks are never read. Executors access the folder through ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.bundles import BundleReader, BundleWriter
from cohortlens.llm.columns import sanitize_text
from cohortlens.llm.tables import materialize_to_parquet
from cohortlens.llm.warc_records import (
    RECORD_SCHEMA,
    build_info_record,
    build_page_record,
    parse_record,
)
from cohortlens.operators.skew import join_small
from cohortlens.sources.files import qualify_path
from cohortlens.sources.workspace import checkpointed

# Uncompressed sizes. A lookup decompresses one frame; a writer buffers one bundle's directory.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

INDEX_SCHEMA = (
    "record_id string, record_type string, page_id bigint, "
    "bundle string, frame int, offset bigint, length bigint"
)

_FRAMES_PER_READ = 8
_ROWS_PER_CHUNK = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    revisit_from_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to a folder with no existing archive.

    The payload is the UTF-8 encoded html, of any length. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the smallest ``page_id`` becomes the response record
    and the others become revisit records. ``date`` is the capture timestamp.

    A null html is treated as empty and a null url as ``about:blank``. Null ids sort last and ties
    are broken by the smallest url. Among duplicate rows, one is the response and the rest are
    revisits. Other columns are ignored, and empty input produces an archive with no bundles.
    """
    uri = _bundle_folder_uri(pages.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            entries = _write_bundle(
                chain([first_row], rows), uri, date, frame_bytes, bundle_bytes
            )
            for chunk in batched(entries, _ROWS_PER_CHUNK):
                yield pa.RecordBatch.from_pylist(list(chunk), schema)

    records = _plan_records(pages, revisit_from_bytes)
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's id, type, page, bundle, frame and byte range in that frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records, with the same schema as :func:`fetch_records`."""
    return fetch_records(read_index(spark, folder), folder)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries, decompressing only the required frames.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, which is stored only in
    response records. A revisit has that response's id in ``refers_to_record`` and its page id in
    ``refers_to``. A corrupt frame or a payload digest mismatch fails the job.
    """
    spark = entries.sparkSession
    uri = _bundle_folder_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for bundle_name, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with fs.open_input_file(f"{path}/{bundle_name}") as file:
                reader = BundleReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    records = (
                        frame[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    )
                    for chunk in batched(map(parse_record, records), _ROWS_PER_CHUNK):
                        yield pa.RecordBatch.from_pylist(list(chunk), schema)

    # Set the partition count explicitly because these small index rows trigger large reads.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return one row per page, with the ``original`` page that it revisits, if any.

    A first pass shuffles only digests to find duplicate payloads. If that list is small enough to
    broadcast, each page is written by the task that read it. Otherwise, the counts from the same
    pass identify skewed payloads that are too frequent for a single task.
    """
    page_struct = struct(
        isnull("page_id").alias("unnamed"),
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
    )
    # Salt the hash so that record ids derived from it differ between archives.
    payload_key = unhex(sha2(concat(lit(uuid.uuid4().bytes), "payload"), 256))
    payloads = pages.select(
        page_struct.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn(
        "key", when(length("payload") >= revisit_from_bytes, payload_key)
    )
    duplicates = checkpointed(
        payloads.groupBy("key", "page")
        .count()
        .groupBy("key")
        .agg(
            F.min(struct("page", "count")).alias("first"),
            F.sum("count").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr("key", "copies", "first.page AS original", "first.count AS ties")
    )

    planned = join_small(payloads, duplicates, ["key"], "left", count="copies")
    planned = planned.withColumn("is_first", col("page").eqNullSafe(col("original")))
    if not duplicates.where("ties > 1 AND key IS NOT NULL").isEmpty():
        is_tied = expr("is_first AND ties > 1")
        planned = planned.where(~is_tied).unionByName(
            _break_ties_per_key(planned.where(is_tied))
        )
    original = when(~col("is_first"), col("original"))
    return planned.select(
        "page.page_id",
        "page.url",
        "key",
        length("payload").alias("size"),
        unhex(sha1("payload")).alias("sha1"),
        when(original.isNull(), col("payload")).alias("payload"),
        original.alias("original"),
    )


def _break_ties_per_key(tied_rows: DataFrame) -> DataFrame:
    """Mark one row per key as first, using row ids materialized to stay stable across retries."""
    numbered = materialize_to_parquet(
        tied_rows.withColumn("row", monotonically_increasing_id())
    )
    first_rows = checkpointed(
        numbered.groupBy("key").agg(F.min("row").alias("first_row"))
    )
    flagged = join_small(numbered, first_rows, ["key"]).withColumn(
        "is_first", expr("row = first_row")
    )
    return flagged.drop("row", "first_row")


def _write_bundle(
    pages: Iterator[dict], uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[dict]:
    """Write pages until the bundle is full, yielding their index entries.

    The bundle is written to a hidden file and renamed once complete.
    """
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    with fs.open_output_stream(f"{path}/.{bundle_name}", compression=None) as stream:
        writer = BundleWriter(stream, frame_bytes)
        writer.add(*build_info_record(bundle_name, date))
        for page in pages:
            record_id, record_type, record = build_page_record(page, date)
            entry = {
                "record_id": record_id,
                "record_type": record_type,
                "page_id": page["page_id"],
            }
            yield entry | {"bundle": bundle_name} | writer.add(
                record_id, record
            )._asdict()
            if writer.record_bytes >= bundle_bytes:
                break
        writer.finish()
    fs.move(f"{path}/.{bundle_name}", f"{path}/{bundle_name}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _bundle_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI of an archive's bundle folder in the format ``pyarrow.fs`` expects."""
    scheme, _, location = qualify_path(spark, f"{folder}/bundles").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
