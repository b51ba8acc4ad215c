"""Helpers for finding and masking text spans, given as code point offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc

Span = tuple[str, int, int]

SPAN_FIELDS = "kind: string, start: int, end: int"


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def scan_with_prefilter(
    texts: pa.Array, prefilter_pattern: str, scan_fn: Callable[[str], object]
) -> list:
    """Apply ``scan_fn`` to texts matching ``prefilter_pattern``; the rest get ``scan_fn("")``.

    The pattern must match every text whose result differs from that of ``""``. Most texts do not
    match, and Arrow's regex engine filters them out without creating Python strings.
    """
    results = [scan_fn("")] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        results[row_idx] = scan_fn(texts[row_idx].as_py())
    return results
