"""Exact nearest-neighbour search between two large sets of strings, within edit distance two.

Candidate generation uses the pigeonhole principle (Li et al., "Pass-Join", 2011): two edits leave
one of a string's three segments intact and shift it by at most two positions. However, templated
strings share segments, and comparing all pairs in such a bucket would be quadratic. Two neighbours
are still within two edits once their shared segment is removed, so oversized buckets are split
recursively on the remainder until they are small enough or the remainder is too short to split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, levenshtein, monotonically_increasing_id

from cohortlens.operators.breakdown import explode_variants
from cohortlens.operators.skew import join_small, lookup_join, repartition_by_keys
from cohortlens.sources.workspace import checkpointed

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# A bucket is oversized if it requires more than this many comparisons per string.
MAX_COMPARISONS = 200

# Approximate number of strings per side in each tile of a bucket's pairwise comparison.
TILE_TEXTS = 1_000

# 64-bit signature in which each bigram flips one bit. An edit removes at most two bigrams and adds
# two, so comparing signatures prunes most pairs far more cheaply than computing the edit distance.
_BIGRAM_PARITY = """aggregate(sequence(1, length(text) + 1), 0L,
                              (bits, i) -> bits ^ shiftleft(1L, hash(substring(text, i, 2))))"""


def find_nearest_matches(
    queries: DataFrame, targets: DataFrame, max_comparisons: float = MAX_COMPARISONS
) -> DataFrame:
    """Return ``distance`` and ``choice`` for each query ``text`` with a target within two edits.

    ``targets`` must have a ``text`` column and an orderable ``choice`` column. Ties on distance are
    broken by the smallest choice. ``max_comparisons`` affects only performance.
    """
    texts = assign_text_ids(queries, targets)
    pairs = checkpointed(
        _find_candidate_pairs(bucketed(texts, max_comparisons)).distinct()
    )
    for projection in (
        ["id AS query_id", "text"],
        ["id AS target_id", "text AS target", "choice"],
    ):
        lookup = texts.selectExpr(*projection)
        pairs = join_small(pairs, lookup, lookup.columns[:1])
    return (
        pairs.withColumn("distance", levenshtein("text", "target", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("text")
        .agg(expr("min(struct(distance, choice)) AS best"))
        .select("text", "best.*")
    )


def assign_text_ids(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Deduplicate each side's texts and assign each an ``id``. Only targets have a ``choice``."""
    return checkpointed(
        targets.groupBy("text")
        .agg(F.min("choice").alias("choice"))
        .unionByName(queries.select("text").distinct(), allowMissingColumns=True)
        .withColumns(
            {"id": monotonically_increasing_id(), "bigrams": expr(_BIGRAM_PARITY)}
        )
    )


def bucketed(texts: DataFrame, max_comparisons: float = MAX_COMPARISONS) -> DataFrame:
    """Assign texts to buckets, splitting oversized ones. Every matching pair shares a bucket."""
    members = texts.selectExpr(
        "id",
        "choice IS NULL AS is_query",
        "bigrams",
        "text AS rest",
        "0L AS bucket",
        "int(NULL) AS target_length",
    )
    needs_split = f"queries * targets > (queries + targets) * {max_comparisons}D"
    needs_split += f" AND target_length >= {NUM_SEGMENTS}"
    final_buckets = []
    while True:
        members = _bucket_by_segment(members)
        bucket_sizes = members.groupBy("bucket").agg(
            expr("double(count_if(is_query)) AS queries"),
            expr("double(count_if(NOT is_query)) AS targets"),
        )
        candidate_buckets = bucket_sizes.filter("queries > 0 AND targets > 0")
        members = checkpointed(
            lookup_join(members, candidate_buckets, ["bucket"], "inner")
        )
        final_buckets.append(members.filter(f"NOT ({needs_split})"))
        members = members.filter(needs_split).distinct()
        if members.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets)


def _bucket_by_segment(members: DataFrame) -> DataFrame:
    """Bucket each target by its segments, and each query by the segments a match could have.

    It is sufficient to probe for a segment preceded by no more edits than segments, and likewise
    followed by no more edits than segments. This bounds how far the segment can shift.
    """
    offsets = range(-MAX_EDITS, MAX_EDITS + 1)
    query_probes = [
        (segment, length_diff, shift)
        for segment in range(NUM_SEGMENTS)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= MAX_EDITS - segment
    ]
    target_segments = [(segment, 0, 0) for segment in range(NUM_SEGMENTS)]
    columns = ["segment", "surplus", "shift"]
    return (
        explode_variants(members.filter("NOT is_query"), columns, target_segments)
        .unionByName(
            explode_variants(members.filter("is_query"), columns, query_probes)
        )
        .selectExpr(
            "*",
            "length(rest) - surplus AS size",
            f"int(size * segment div {NUM_SEGMENTS}) + shift AS start",
            f"int(size * (segment + 1) div {NUM_SEGMENTS}) + shift - start AS width",
        )
        .filter("size >= 0 AND start >= 0 AND size = coalesce(target_length, size)")
        .selectExpr(
            "id",
            "is_query",
            "bigrams",
            "xxhash64(bucket, size, segment, substring(rest, start + 1, width)) AS bucket",
            "left(rest, start) || substring(rest, start + width + 1) AS rest",
            "size - width AS target_length",
        )
    )


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return query and target ID pairs in the same bucket with remainders within ``MAX_EDITS``."""

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_counts = {
            "query": f"ceil(queries / {TILE_TEXTS})",
            "target": f"ceil(targets / {TILE_TEXTS})",
        }
        return df.selectExpr(
            "bucket",
            f"pmod(xxhash64(id), {tile_counts[side]}) AS {side}_tile",
            f"explode(sequence(0L, {tile_counts[other_side]} - 1)) AS {other_side}_tile",
            *(f"{column} AS {side}_{column}" for column in ("id", "bigrams", "rest")),
        )

    join_keys = ["bucket", "query_tile", "target_tile"]
    queries = assign_tiles(members.filter("is_query"), "query", "target")
    targets = assign_tiles(members.filter("NOT is_query"), "target", "query")
    return (
        repartition_by_keys(queries, join_keys)
        .join(repartition_by_keys(targets, join_keys), join_keys)
        .filter(f"bit_count(query_bigrams ^ target_bigrams) <= {4 * MAX_EDITS}")
        .filter(f"levenshtein(query_rest, target_rest, {MAX_EDITS}) >= 0")
        .select("query_id", "target_id")
    )
