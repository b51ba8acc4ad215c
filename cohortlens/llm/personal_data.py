"""PII detection: regex matches seed lexical patterns, which then discover other identifiers.

An *instance* is a distinct string that could identify someone, and a *pattern* is the context
around a mention of one, such as ``call on <number>``. Patterns and instances form a bipartite graph
over the corpus. Confidence propagates from seeds to their patterns, then to new instances, and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    inline,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cohortlens.llm.batches import make_text_udf
from cohortlens.llm.columns import sanitize_text
from cohortlens.llm.spans import SPAN_FIELDS, Span, mask_spans, scan_with_prefilter
from cohortlens.llm.tables import materialize_to_parquet
from cohortlens.operators.skew import join_small
from cohortlens.sources.workspace import checkpointed

# Regexes for known PII formats. A match without the ``rest`` group only skips a run in which no
# real match can start; retrying at every position of that run would take quadratic time.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
    "ip": r"[0-9]++(?P<rest>\.[0-9]++\.[0-9]++\.[0-9]++)?",
    "card": r"[0-9](?P<rest>[ -]?[0-9]++)+",
    "phone": r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])",
}

# Candidate identifiers: grouped digits or any other unbroken token, filtered by ``_candidate_shape``.
_CANDIDATE = re.compile(
    r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+(?![\w@])|@?\w++(?:[.%+@-]\w++)*+"
)
_DATE = re.compile(
    r"[0-9]{4}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4}"
)
_CONTEXT_TOKEN = re.compile(r"\w+|\S")

# The (left, right) token counts of each pattern, and the maximum context length on either side.
CONTEXT_WINDOWS = ((2, 0), (1, 1))
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern's confidence for a kind is the total score of its instances of that kind, divided by
    the sum of all its instances' scores, ``unknown_weight`` per unscored instance, and one. A
    pattern that reaches ``min_confidence`` votes for all its instances. An instance scores
    ``decay`` times the probability that at least one vote is correct, and a seed always scores 1.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    decay: float = 0.9


class PersonalDataFindings(NamedTuple):
    """The documents' ``spans``, and each confident ``pattern`` with ``kind`` and ``confidence``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    keep_cols: tuple[str, ...] = ("doc_id",),
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataFindings:
    """Find personal data in each full ``text``, reading the texts once and never shuffling them.

    Returns each row's ``keep_cols`` and ``spans``, sorted by start. A span has ``kind``, ``start``
    and ``end`` (in code points, end exclusive), ``score``, and a ``discovered`` flag. Spans without
    that flag are the valid leftmost matches of ``PII_PATTERNS`` and do not overlap within a kind.
    An identifier discovered in one place is marked wherever it occurs. ``seeds`` may supply extra
    ``kind, value`` rows for kinds of identifier that have no regex.

    Null and empty texts have no spans, and empty input returns an empty result. Rows with duplicate
    or null ids keep their own spans, and duplicate texts add no evidence. Ties between kinds go to
    the name that sorts last. Of ``keep_cols``, only a column named ``spans`` is replaced.
    """
    scan_udf = make_text_udf(
        lambda texts: [scan_with_prefilter(texts, "[0-9@]", mentions_in)],
        f"mentions array<struct<{SPAN_FIELDS}, value: string, patterns: array<string>>>",
    )
    hashed_mentions = transform(
        "found.mentions",
        lambda m: m.withField("instance", _hash_instance(m["value"])).dropFields(
            "value"
        ),
    )
    scanned = materialize_to_parquet(
        docs.select(
            struct(*keep_cols).alias("kept"),
            scan_udf(sanitize_text("text")).alias("found"),
        ).select(
            monotonically_increasing_id().alias("row"),
            "kept",
            hashed_mentions.alias("mentions"),
        )
    )
    mentions = scanned.select("row", inline("mentions"))

    seed_instances = mentions.filter(col("kind").isNotNull()).select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.dropna(subset=["kind", "value"]).select(
                _hash_instance("value"), "kind"
            )
        )
    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    instances, patterns = bootstrap(checkpointed(edges), seed_instances, settings)

    candidates = mentions.filter(col("kind").isNull()).select(
        "row", "start", "end", "instance"
    )
    span = _span_struct(*map(col, ("start", "end", "kind", "score")), discovered=True)
    discovered = (
        join_small(candidates, instances, ["instance"])
        .groupBy("row")
        .agg(collect_list(span).alias("discovered"))
    )
    regex_spans = transform(
        F.filter("mentions", lambda m: m["kind"].isNotNull()),
        lambda m: _span_struct(
            m["start"], m["end"], m["kind"], lit(1.0), discovered=False
        ),
    )
    spans = sort_array(concat(regex_spans, coalesce("discovered", array())))
    passthrough_cols = [
        col("kept")[name].alias(name) for name in keep_cols if name.lower() != "spans"
    ]
    documents = scanned.join(discovered, "row", "left").select(
        *passthrough_cols, spans.alias("spans")
    )
    return PersonalDataFindings(documents, patterns)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each row's ``spans`` in its ``text`` with placeholders such as ``[EMAIL]``."""

    def mask_batch(texts: pa.Array, spans: pa.Array) -> list[list]:
        as_span = itemgetter("kind", "start", "end")
        ranges = (list(map(as_span, row or ())) for row in spans.to_pylist())
        return [
            [
                mask_spans(t.as_py(), r) if r else None
                for t, r in zip(texts, ranges, strict=True)
            ]
        ]

    masked = make_text_udf(mask_batch, "text string")(
        sanitize_text("text"), col("spans")
    )
    return docs.withColumn("text", coalesce(masked["text"], "text"))


def bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Propagate scores from ``instance, kind`` seeds over distinct ``pattern, instance`` edges.

    Returns the scored instances and the confident patterns. Stops after ``settings.rounds`` rounds,
    or earlier if a round discovers no new instances.
    """
    if settings.rounds < 1:
        raise ValueError("bootstrapping needs at least one round")
    instances = seeds = checkpointed(
        _select_best_kind(seeds.withColumn("score", lit(1.0)))
    )
    for _ in range(settings.rounds):
        patterns = checkpointed(_find_confident_patterns(edges, instances, settings))
        prob_all_wrong = exp(F.sum(log1p(-col("confidence"))))
        votes = (
            join_small(edges, patterns, ["pattern"])
            .groupBy("instance", "kind")
            .agg(F.round(settings.decay * (1 - prob_all_wrong), 6).alias("score"))
        )
        previous = instances
        instances = checkpointed(_select_best_kind(votes.unionByName(seeds)))
        if join_small(instances, previous, ["instance"], "left_anti").isEmpty():
            break
    return instances, patterns


def _find_confident_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    weight = coalesce("score", lit(settings.unknown_weight))
    return (
        join_small(edges, instances, ["instance"], "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("score").alias("support"), F.sum(weight).alias("weight"))
        .groupBy("pattern")
        .agg(
            F.max(struct("support", "kind")).alias("best"),
            F.sum("weight").alias("weight"),
        )
        .select(
            "pattern",
            "best.kind",
            F.round(col("best.support") / (col("weight") + 1), 12).alias("confidence"),
        )
        .filter(col("confidence") >= settings.min_confidence)
    )


def _select_best_kind(scores: DataFrame) -> DataFrame:
    best = F.max(struct("score", "kind")).alias("best")
    return (
        scores.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.score")
    )


def _hash_instance(value: Column | str) -> Column:
    """Hash the lowercased value, which also keeps raw identifiers out of intermediate tables."""
    return xxhash64(lower(value))


def _span_struct(
    start: Column, end: Column, kind: Column, score: Column, discovered: bool
) -> Column:
    fields = dict(
        start=start, end=end, kind=kind, score=score, discovered=lit(discovered)
    )
    return struct(*(value.alias(name) for name, value in fields.items()))


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the valid matches of ``PII_PATTERNS`` in one text."""
    for kind, pattern in PII_PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if kind != "email" or "@" in text else ()
        ):
            if match["rest"] and _is_valid(kind, match[0]):
                yield kind, *match.span()


def mentions_in(text: str) -> list[tuple]:
    """Return ``(kind, start, end, value, patterns)`` for each PII match and candidate identifier.

    Candidates have no kind and never overlap a match of ``PII_PATTERNS``.
    """
    spans: list[tuple[str | None, int, int]] = list(find_regex_spans(text))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        if (
            not match[0].isalpha()
            and _candidate_shape(match[0])
            and covered.find(1, *match.span()) < 0
        ):
            spans.append((None, *match.span()))
    return [(kind, a, b, text[a:b], _patterns(text, a, b)) for kind, a, b in spans]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        luhn_terms = (
            sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def _candidate_shape(value: str) -> str | None:
    """Return a candidate identifier's coarse shape, or None for words, dates and short numbers."""
    num_digits = len(re.sub("[^0-9]", "", value))
    if "@" in value:
        return "address"
    if any(map(str.isalpha, value)):
        return "code" if num_digits >= 3 and len(value) >= 6 else None
    return "number" if num_digits >= 6 and not _DATE.fullmatch(value) else None


def _patterns(text: str, start: int, end: int) -> list[str]:
    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(re.sub("[0-9]+", "0", context.lower()))

    before = ["^", "^", *tokenize(text[max(start - CONTEXT_CHARS, 0) : start])]
    after = [*tokenize(text[end : end + CONTEXT_CHARS]), "$"]
    placeholder = f"<{_candidate_shape(text[start:end]) or 'number'}>"
    contexts = ((before[-left:], after[:right]) for left, right in CONTEXT_WINDOWS)
    # Skip contexts without a word, since punctuation alone carries no signal.
    return [
        " ".join([*a, placeholder, *b])
        for a, b in contexts
        if any(map(str.isalpha, a + b))
    ]
