"""Detect and mask credentials: known patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cohortlens.llm.assignments import Constant, find_constant_assignments
from cohortlens.llm.batches import make_text_udf
from cohortlens.llm.columns import sanitize_text, with_struct_fields
from cohortlens.llm.spans import SPAN_FIELDS, mask_spans, scan_with_prefilter

# Maps each kind of secret to its regex and the minimum length of the "secret" group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<secret>[0-9a-f]{32,})", 32),
}
KINDS = (*SECRET_PATTERNS, "literal")

MIN_SCORE = 0.5

# Confidence that an identifier containing the word refers to a credential.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "apikey": 0.9,
    "credential": 0.9,
    "pass": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
    "key": 0.5,
}
# Qualifiers that mark a "key" as a credential, and suffixes that indicate only metadata about one.
KEY_PURPOSES = frozenset(
    "api access account app client encryption master private signing".split()
)
DESCRIPTOR_WORDS = frozenset(
    "count dir endpoint field file hint id label length name path prompt size type uri url".split()
)

# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"(?i)change[_-]?me|example|placeholder|redacted|your[_ -]|x{5}|\*{3}|^<.*>$|^\[.*\]$|^\{\{"
)

# A text must match the prefilter to produce a finding of any kind.
_SENSITIVE_NAME_PATTERN = "(?i:" + "|".join(SENSITIVE_WORDS) + ")|://"
_PREFILTER_PATTERN = _SENSITIVE_NAME_PATTERN + "|AKIA|[0-9a-f]{32}"


class Secret(NamedTuple):
    """A detected secret. The sensitive value begins at ``value_start``; a name may precede it."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


def find_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``, the findings in each full text, sorted by start and then kind.

    Each finding has the fields of :class:`Secret`, with code point offsets and an exclusive end.
    ``SECRET_PATTERNS`` findings are the leftmost non-overlapping matches per kind and score 1. A
    ``literal`` finding is a literal assigned to a sensitive name, directly or through other
    variables and concatenations, that scores at least ``min_score``.

    Null and empty texts have no findings. Each row, including duplicates, is scanned independently
    in linear time. No shuffle is required.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            scan_with_prefilter(
                texts, _PREFILTER_PATTERN, lambda text: scan_text(text, min_score)
            )
        ]

    schema = f"secrets array<struct<{SPAN_FIELDS}, value_start: int, score: double>>"
    return with_struct_fields(
        docs, make_text_udf(scan_batch, schema)(sanitize_text(text_col))
    )


def mask_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
) -> DataFrame:
    """Replace values detected by :func:`find_secrets` with ``[SECRET]``.

    Texts without findings, including nulls, are unchanged.
    """

    def mask_text(text: str) -> str | None:
        spans = [
            ("secret", finding.value_start, finding.end)
            for finding in scan_text(text, min_score)
        ]
        return mask_spans(text, spans) if spans else None

    mask_udf = make_text_udf(
        lambda texts: [scan_with_prefilter(texts, _PREFILTER_PATTERN, mask_text)],
        "text string",
    )
    return docs.withColumn(
        text_col, coalesce(mask_udf(sanitize_text(text_col))["text"], col(text_col))
    )


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets found in a single text."""
    findings = [*_find_regex_secrets(text), *_find_literal_secrets(text, min_score)]
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def name_score(name: str) -> float:
    """Score how likely an identifier, in any casing style, is to refer to a credential."""
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    if not words or words[-1] in DESCRIPTOR_WORDS or "public" in words:
        return 0.0
    if "key" in words and KEY_PURPOSES.intersection(words):
        words.append("apikey")
    # High-confidence words also match as suffixes, as in PGPASSWORD.
    return max(
        (
            weight
            for stem, weight in SENSITIVE_WORDS.items()
            for word in set(words)
            if word == stem or (weight >= 0.9 and word.endswith((stem, f"{stem}s")))
        ),
        default=0.0,
    )


def score_value(value: Constant) -> float:
    """Score how likely a constant is to be a credential rather than a word, name or sentence."""
    alphabet = value.alphabet
    has_digits = any(map(str.isdigit, alphabet))
    has_symbols = any(
        not (c.isalnum() or c.isspace() or c in "_.-/:") for c in alphabet
    )
    if value.length < 6 or len(alphabet) < 4 or not (value.quoted or has_digits):
        return 0.0
    num_char_classes = (
        any(map(str.islower, alphabet))
        + any(map(str.isupper, alphabet))
        + has_digits
        + has_symbols
    )
    score = min(
        1.0,
        0.3 + 0.15 * num_char_classes + 0.2 * (value.length >= 16) + 0.1 * value.quoted,
    )
    return 0.4 * score if " " in alphabet and not has_digits else score


def _find_regex_secrets(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match["secret"]) >= min_length:
                yield Secret(kind, *match.span(), match.start("secret"), 1.0)


def _find_literal_secrets(text: str, min_score: float) -> list[Secret]:
    """Find secret literals, giving each the highest score of the assignments it flows into."""
    if not re.search(_SENSITIVE_NAME_PATTERN, text):
        return []
    assignments = find_constant_assignments(text, PLACEHOLDER)
    scored_values = [
        (round(name_score(name) * score_value(value), 4), value)
        for name, value in assignments
    ]
    visited: set[Constant] = set()
    findings: dict[tuple[int, int], Secret] = {}
    for score, value in sorted(scored_values, key=lambda pair: -pair[0]):
        if score > 0 and score >= min_score:
            for start, end in value.literals(visited):
                findings.setdefault(
                    (start, end), Secret("literal", start, end, start, score)
                )
    return list(findings.values())
