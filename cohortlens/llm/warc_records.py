"""Build and parse WARC 1.1 records: responses for pages, and revisits for duplicate payloads."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to_record string, refers_to bigint"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def build_info_record(file_name: str, date: str) -> tuple[str, bytes]:
    """Return the id and bytes of the ``warcinfo`` record that starts a file."""
    record_id = _make_record_id(None)
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: cohortlens\r\nformat: WARC File Format 1.1\r\n"
    return record_id, _serialize("warcinfo", record_id, date, headers, block)


def build_page_record(page: Mapping[str, Any], date: str) -> tuple[str, str, bytes]:
    """Return the id, type and bytes of a page's record, a revisit if it has an ``original``.

    A response that may be revisited derives its id from the payload's ``key``, so tasks compute
    the same id without coordination. Page ids are stored in extension fields.
    """
    original = page["original"]
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        record_type = "revisit"
        record_id = _make_record_id(None)
        payload = b""
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["key"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        record_type = "response"
        record_id = _make_record_id(page["key"])
        payload = page["payload"]
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_template % page["size"] + _BLANK_LINE + payload
    return (
        record_id,
        record_type,
        _serialize(record_type, record_id, date, headers, block),
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a page record into ``RECORD_SCHEMA`` fields. Raise ``ValueError`` if it is corrupt."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    headers = _fields(warc_header)
    length = int(headers.get("content-length", -1))
    if (
        not warc_header.startswith(b"WARC/1.")
        or length < 0
        or body[length:] != _BLANK_LINE
    ):
        raise ValueError("not a complete WARC record")
    http_header, _, payload = body[:length].partition(_BLANK_LINE)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "payload": payload if is_response else None,
        "payload_bytes": int(_fields(http_header)["content-length"]),
        "payload_digest": digest,
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to": refers_to and int(refers_to),
    }


def _serialize(
    record_type: str, record_id: str, date: str, extra_headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **extra_headers,
    }
    headers["Content-Length"] = len(block)
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _fields(raw_header: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in raw_header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _make_record_id(key: bytes | None) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=key[:16], version=5) if key else uuid.uuid4()}>"


def _encode_uri(url: str) -> str:
    """Percent-encode a URL, which also prevents line breaks from terminating its header."""
    return quote(url, _URI_SAFE_CHARS) or "about:blank"
