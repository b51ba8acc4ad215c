"""Tests for WARC archives: lossless round trip, file format and single-record lookups."""

import base64
import hashlib
import io
import random
import re
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, udf

from cohortlens.llm import warc
from cohortlens.llm.bundles import BundleReader, BundleWriter
from cohortlens.llm.queries import archive_round_trip
from cohortlens.llm.warc_records import parse_record
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, random_words, read_rows
from tests.support import collect_records, values

# Synthetic pages. One contains a forged WARC record, and one URL attempts header injection.
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *(
        (n, f"https://a.example/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, FORGED_RECORD, "é" * 10**6])
    ),
    *((n, "https://b.example/", "<p>Not found</p>") for n in range(160, 100, -1)),
    *(
        (200 + n, None, " ".join(random_words(random.Random(n), 200)))
        for n in range(40)
    ),
    *[(300, "https://c.example/é x\r\nPage-ID: 9", "twice")] * 3,
    (None, "https://d.example/", "twice"),
]


def make_pages_df(spark, rows):
    return create_literal_df(spark, "page_id bigint, url string, html string", rows)


def reference_records(pages, revisit_from_bytes=0):
    first_page_ids = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in first_page_ids and len(payload) >= revisit_from_bytes:
            yield page_id, len(payload), digest, "revisit", first_page_ids[payload]
        else:
            first_page_ids[payload] = page_id
            yield page_id, len(payload), digest, "response", None


def assert_records_match(df, expected):
    actual = values(
        df, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.fixture
def archive(spark, tmp_path):
    folder = tmp_path / "an archive"
    pages = make_pages_df(spark, PAGES).withColumns(
        dict.fromkeys(["key", "payload"], lit("x"))
    )
    warc.write_archive(
        pages.repartition(2), str(folder), frame_bytes=4_000, bundle_bytes=30_000
    )
    return folder


@pytest.mark.usefixtures("either_join")
def test_payloads_round_trip_directly_or_via_revisit_records(spark, archive):
    archive_df = warc.read_archive(spark, str(archive))
    assert_records_match(archive_df, reference_records(PAGES))
    by_id = {row["record_id"]: row for row in collect_records(archive_df)}
    assert len(by_id) == len(PAGES)
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in by_id.values():
        assert (
            by_id.get(row["refers_to_record"], row)["payload"]
            == payloads[row["page_id"]]
        )
    urls = {row["page_id"]: row["url"] for row in by_id.values()}
    assert (urls[200], urls[300]) == (
        "about:blank",
        "https://c.example/%C3%A9%20x%0D%0APage-ID:%209",
    )


@pytest.mark.usefixtures("either_join")
def test_payloads_are_scanned_twice_without_hot_keys(spark, tmp_path):
    rows = [(n, None, f"<p>{n // 3}</p>" if n < 30 else "") for n in range(40)]
    read_counter = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda html: read_counter.add(1) or html, "string")
    pages = make_pages_df(spark, rows).withColumn("html", counting_udf("html"))
    warc.write_archive(pages, str(tmp_path), revisit_from_bytes=1)
    assert_records_match(
        warc.read_archive(spark, str(tmp_path)), reference_records(rows, 1)
    )
    assert read_counter.value == 2 * len(rows)


def test_bundle_is_valid_zstandard_with_seek_table_and_directory(spark, archive):
    entries_by_id = {}
    for path in (archive / "bundles").glob("*.warc.zst"):
        data = path.read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert (flags, magic) == (0, 0x8F92EAB1)
        assert (
            sum(compressed for compressed, _ in sizes)
            == len(data) - 17 - 8 * num_frames
        )
        assert sum(uncompressed for _, uncompressed in sizes) == len(content)
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")

        bundle = BundleReader(io.BytesIO(data))
        for record_id, location in bundle.directory().items():
            record = content[: location.length]
            content = content[location.length :]
            assert (
                record
                == bundle.frame(location.frame)[location.offset :][: location.length]
            )
            assert re.search(b"WARC-Record-ID: (.*)\r", record)[1].decode() == record_id
            entries_by_id[record_id] = (record_id, path.name, *location)
    index = values(warc.read_index(spark, str(archive)).drop("record_type", "page_id"))
    assert [entries_by_id[entry[0]] for entry in index] == index
    assert len({entry[1] for entry in index}) > 2


def test_lookup_reads_only_its_frame_and_orphaned_bundles_are_ignored(spark, archive):
    index = warc.read_index(spark, str(archive))
    entry = index.filter("frame > 0 AND page_id BETWEEN 200 AND 239").first()
    path = archive / "bundles" / entry.bundle
    path.with_name("from-a-lost-task.warc.zst").write_bytes(data := path.read_bytes())
    assert warc.read_archive(spark, str(archive)).count() == len(PAGES)

    # Deliberately corrupt the first frame.
    path.write_bytes(data[:60] + bytes(8) + data[68:])
    fetched = warc.fetch_records(
        index.filter(col("record_id") == entry.record_id), str(archive)
    )
    assert values(fetched, "page_id") == [(entry.page_id,)]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_archive(spark, str(archive)).collect()


def test_rejects_truncated_files_and_corrupt_records():
    writer = BundleWriter(stream := io.BytesIO(), 10)
    writer.add("one", b"record")
    writer.finish()
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[-12:], b""):
        with pytest.raises(ValueError, match="seek table"):
            BundleReader(io.BytesIO(truncated))
    header = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: 5\r\n"
    record = (
        header
        + b"WARC-Payload-Digest: sha1:"
        + b"A" * 32
        + b"\r\n\r\n\r\n\r\nx\r\n\r\n"
    )
    for corrupt_record, expected_error in [
        (record, "digest"),
        (record[:-1], "complete"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            parse_record(corrupt_record)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    warc.write_archive(
        make_pages_df(spark, PAGES), str(tmp_path), revisit_from_bytes=16
    )
    assert_records_match(
        warc.read_archive(spark, str(tmp_path)), reference_records(PAGES, 16)
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert collect_records(warc.read_archive(spark, str(tmp_path))) == []


def test_round_trip_query_matches_reference_on_sample_pages(spark, sample):
    pages = [tuple(page.values()) for page in read_rows(sample, "pages")]
    assert_records_match(archive_round_trip(spark, sample), reference_records(pages))
