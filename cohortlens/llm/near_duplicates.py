"""Near-duplicate detection using LSH over DartMinHash signatures, with exact verification.

1. Identical texts collapse into one *node*, and nodes that share a signature band form a bucket.
2. A bucket's smallest node is its *pivot*, and all buckets with the same pivot form a *star*.
3. Each node is compared with the nodes that have the same smallest pivot. This shuffles each text
   once and links nearly all members of a duplicate group, however large.
4. In stars that still span several classes, nodes outside the largest class are compared with all
   others. Two nodes of a bucket then end up in different classes only if verified as dissimilar.
   Large stars are first pruned of nodes whose overlap with other classes is too small to match.

Comparisons run in *tiles* of bounded size, which return edges between classes rather than pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)

from cohortlens.llm.batches import (
    ROW_BYTES,
    list_array,
    counts_to_offsets,
    make_text_udf,
)
from cohortlens.llm.columns import unique_column_name, sanitize_text
from cohortlens.llm.components import connected_components
from cohortlens.llm.darts import (
    band_hashes,
    dart_signatures,
    split_unit_columns,
    weighted_shingles,
)
from cohortlens.llm.tables import materialize_to_parquet
from cohortlens.llm.tiles import link_tile
from cohortlens.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    join_small,
    lookup_join,
    repartition_by_keys,
)
from cohortlens.sources.workspace import checkpointed


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose weighted Jaccard similarity is at least ``threshold``.

    A shingle is ``shingle_words`` words, weighted by its frequency. With 25 bands of 5 coordinates,
    LSH misses one in 20,000 pairs at a similarity of exactly 0.8, and one in 2 million at 0.85.
    A tile holds one or two blocks of about ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_coordinates: int = 5
    block_bytes: int = 2 << 20


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each ``doc_id, text`` row.

    A class is a connected component of similar texts. Its id is its smallest ``doc_id``, its size
    is its row count, and exactly one row with that id is kept. Texts are compared in full, as
    tokenized by :class:`~cohortlens.llm.words.Words`; a text shorter than a shingle is one shingle.

    Null texts are treated as empty, and texts without words are linked only when identical. Null
    ids sort last. Duplicate rows each get a result, rows with the same id but different texts are
    separate documents, other columns are ignored, and empty input returns an empty result.
    """
    return _classify(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row of each class that :func:`assign_duplicate_classes` keeps, unchanged."""
    duplicates = checkpointed(
        _classify(docs, config)
        .filter("class_size > 1")
        .groupBy("doc_id", "digest")
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    key_col = unique_column_name(docs, "_document")
    deduplicated = _join_on_doc_key(
        docs, duplicates.select("doc_id", "digest"), key_col, "left_anti"
    )
    if not (
        repeated_keys := duplicates.filter("one_stays").select("doc_id", "digest")
    ).isEmpty():
        repeated_rows = _join_on_doc_key(docs, repeated_keys, key_col, "left_semi")
        deduplicated = deduplicated.unionByName(repeated_rows.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _join_on_doc_key(
    docs: DataFrame, lookup: DataFrame, key_col: str, how: str
) -> DataFrame:
    """Join documents to distinct ``doc_id, digest`` rows, packed into the join key ``key_col``.

    Duplicate texts have their own ids, so they do not skew this join. Checking only the ids for
    hot keys confirms that without reading the text column.
    """
    keyed_docs = docs.withColumn(key_col, struct("doc_id", _text_digest()))
    lookup = lookup.withColumn(key_col, struct("doc_id", "digest")).drop(
        "doc_id", "digest"
    )
    if is_broadcastable(lookup):
        return keyed_docs.join(broadcast(lookup), key_col, how)
    if find_hot_keys(docs, ["doc_id"]) is None:
        return keyed_docs.join(lookup, key_col, how)
    return lookup_join(keyed_docs, lookup, [key_col], how)


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text("text"), 256)).alias("digest")


def _classify(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = materialize_to_parquet(_compute_signatures(docs, config))
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row")
    )
    nodes = (
        signatures.groupBy("digest", "bytes")
        .agg(
            first_row.alias("first"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .withColumn("node", col("first.row"))
    )
    stars = _build_stars(
        nodes.select("node", "bytes", explode("bands").alias("bucket"))
    )
    assignments = _assign_blocks(stars, config.block_bytes).withColumn(
        "is_candidate", lit(True)
    )
    possible_duplicates = checkpointed(
        nodes.drop("bands", "bytes")
        .join(assignments, "node", "left")
        .filter("is_candidate OR copies > 1")
    )
    node_texts = _fetch_texts(docs, possible_duplicates.filter("is_candidate"))

    labelled = _with_component_labels(
        possible_duplicates, _find_similar_components(stars, node_texts, config)
    )
    classes = labelled.groupBy("label").agg(
        F.min("first").alias("head"), F.sum("copies").alias("n")
    )
    classes = classes.selectExpr(
        "label", "head.doc_id AS class_id", "head.row AS kept_row", "n"
    )
    members = join_small(
        labelled.select("digest", "label"), checkpointed(classes), ["label"]
    )
    return join_small(signatures, checkpointed(members), ["digest"], "left").select(
        "doc_id",
        "digest",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n", lit(1)).alias("class_size"),
        (coalesce("kept_row", "row") == col("row")).alias("kept"),
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's row id, ``doc_id``, digest, size in a tile and bands (none if no words)."""

    def compute_bands(texts: pa.Array) -> list[pa.Array]:
        shingles = weighted_shingles(texts, config.shingle_words)
        signatures = dart_signatures(shingles, config.bands * config.band_coordinates)
        has_words = shingles.totals() > 0
        hashes = band_hashes(signatures[has_words], config.bands)
        return [
            list_array(np.ravel(hashes), counts_to_offsets(has_words * config.bands))
        ]

    return docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _text_digest(),
        (octet_length(sanitize_text("text")).cast("long") + ROW_BYTES).alias("bytes"),
        make_text_udf(compute_bands, "bands array<bigint>")(sanitize_text("text"))[
            "bands"
        ].alias("bands"),
    )


def _build_stars(buckets: DataFrame) -> DataFrame:
    """Return the distinct ``pivot, node, bytes`` of all multi-node buckets, including pivots."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = checkpointed(bucket_stats.filter("n > 1").drop("n"))
    return checkpointed(
        join_small(buckets, pivots, ["bucket"]).drop("bucket").distinct()
    )


def _assign_blocks(stars: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to a ``block`` of its smallest ``pivot`` other than itself.

    ``blocks`` is the node's own block count as a pivot. Blocks are assigned before any text is
    fetched, so that each text is shuffled directly to its first tile.
    """
    nodes = stars.groupBy("node").agg(
        F.min(nullif("pivot", "node")).alias("pivot"), F.max("bytes").alias("bytes")
    )
    num_blocks = ceil(F.sum("bytes") / block_bytes).alias("blocks")
    block_counts = checkpointed(
        nodes.dropna(subset="pivot").groupBy("pivot").agg(num_blocks)
    )
    return (
        join_small(nodes, block_counts, ["pivot"], "left")
        .selectExpr("node", "pivot", "pmod(xxhash64(node), blocks) AS block")
        .join(block_counts.withColumnRenamed("pivot", "node"), "node", "left")
        .fillna({"blocks": 0})
    )


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes with their block assignments and the ``text`` of their first document."""
    node_cols = ["node", "pivot", "block", "blocks", "copies"]
    representatives = nodes.select("first.doc_id", "digest", *node_cols)
    node_texts = _join_on_doc_key(
        docs.select("doc_id", "text"), representatives, "document", "inner"
    )
    node_texts = materialize_to_parquet(
        node_texts.select(*node_cols, sanitize_text("text").alias("text"))
    )
    # Only texts with several copies can come from duplicate rows, so deduplicate just those.
    return node_texts.filter("copies = 1").union(
        node_texts.filter("copies > 1").distinct()
    )


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``label``, the smallest node known to be in each node's connected component."""
    joined = join_small(nodes, roots, ["node"], "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _find_similar_components(
    stars: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the graph of similar nodes that share a star."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            return link_tile(tile, config.shingle_words, config.threshold)

        tile_keys = ["pivot", "low", "high"]
        partitioned = repartition_by_keys(
            tiles.select(*tile_keys, "block", "label", "text"), tile_keys
        )
        return partitioned.groupBy(*tile_keys).applyInArrow(
            verify_tile, "node bigint, root bigint"
        )

    roots = connected_components(find_edges(_build_initial_tiles(node_texts)))
    node_texts = node_texts.select("node", "text")
    remaining = checkpointed(
        build_remaining_tiles(_with_component_labels(stars, roots), node_texts, config)
    )
    if remaining.isEmpty():
        return roots
    tiles = node_texts.join(
        broadcast(remaining) if is_broadcastable(remaining) else remaining, "node"
    )
    return connected_components(roots.unionByName(find_edges(tiles)))


def _build_initial_tiles(node_texts: DataFrame) -> DataFrame:
    """Put each text in one block of its smallest pivot, and replicate pivots to their own blocks."""
    return (
        node_texts.withColumn("own", expr("explode(sequence(-1, blocks - 1))"))
        .selectExpr(
            "if(own < 0, pivot, node) AS pivot",
            "if(own < 0, block, own) AS block",
            "node AS label",
            "text",
        )
        .dropna(subset="pivot")
        .selectExpr("*", "block AS low", "block AS high")
    )


def build_remaining_tiles(
    stars: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each block of nodes outside a star's largest class with every block.

    Those nodes occupy the first ``stray_blocks`` blocks. Blocks of the largest (main) class do not
    need to be compared with each other.
    """
    layout = _plan_block_layout(stars, config.block_bytes)
    if not (
        large_star_pivots := layout.filter("stray_blocks > 1").select("pivot")
    ).isEmpty():
        candidates = _prune_unlinkable_nodes(
            join_small(stars, large_star_pivots, ["pivot"]), node_texts, config
        )
        stars = checkpointed(
            join_small(stars, large_star_pivots, ["pivot"], "left_anti").unionByName(
                candidates
            )
        )
        layout = _plan_block_layout(stars, config.block_bytes)
    # A star that fits into one block is not split by class.
    in_main_block = "label = main_label AND main_blocks > 0"
    return (
        join_small(stars, layout, ["pivot"])
        .selectExpr(
            "pivot",
            "node",
            "label",
            f"""if({in_main_block}, stray_blocks + pmod(xxhash64(node), main_blocks),
                pmod(xxhash64(node), stray_blocks)) AS block""",
            f"explode(sequence(0, stray_blocks - 1 + if({in_main_block}, 0, main_blocks))) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )


def _plan_block_layout(stars: DataFrame, block_bytes: int) -> DataFrame:
    """Return the largest class and the block counts of each star that spans several classes."""
    return checkpointed(
        stars.groupBy("pivot", "label")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("pivot")
        .agg(
            F.max(struct("bytes", "label")).alias("main"), F.sum("bytes").alias("total")
        )
        .filter("total > main.bytes")
        .selectExpr(
            "pivot",
            "main.label AS main_label",
            f"ceil((total - main.bytes) / {block_bytes}) AS stray_blocks",
            f"if(total <= {block_bytes}, 0, ceil(main.bytes / {block_bytes})) AS main_blocks",
        )
    )


def _prune_unlinkable_nodes(
    stars: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop the nodes that provably cannot match a node of another class in their star.

    A passage shared by many texts fills a star with dissimilar nodes, and comparing them pairwise
    would take quadratic time. However, two classes can only overlap in shingles that occur in
    several classes, and counting those gives an upper bound on the similarity in linear time.
    """

    def extract_elements(texts: pa.Array) -> list[pa.Array]:
        shingles = weighted_shingles(texts, config.shingle_words)
        return [
            list_array(
                split_unit_columns(shingles)[1].view(np.int64),
                counts_to_offsets(shingles.totals()),
            )
        ]

    elements_col = make_text_udf(extract_elements, "elements array<bigint>")(
        col("text")
    )["elements"]
    nodes = stars.select("node", "label").distinct().join(node_texts, "node")
    element_sets = materialize_to_parquet(
        nodes.select("node", "label", elements_col.alias("elements"))
    )
    elements = element_sets.select(
        "node", "label", explode("elements").alias("element")
    )
    element_flags = elements.groupBy("element").agg(
        expr("min(label) < max(label) AS is_shared")
    )
    overlaps = checkpointed(
        join_small(
            elements,
            checkpointed(element_flags.filter("is_shared")),
            ["element"],
            "left",
        )
        .groupBy("node")
        .agg(count("*").alias("size"), count("is_shared").alias("shared"))
        .filter(expr("shared / size") >= config.threshold)
    )
    members = join_small(stars, overlaps, ["node"])
    min_sizes = checkpointed(
        members.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    max_similarity = expr("shared / (size + greatest(smallest - shared, 0))")
    candidates = join_small(members, min_sizes, ["pivot"]).filter(
        max_similarity >= config.threshold
    )
    return candidates.select(*stars.columns)
