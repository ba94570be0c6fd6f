"""Exact and near-duplicate document detection.

Two texts share an edge if the weighted Jaccard similarity of their TF-IDF shingle vectors reaches a
threshold, and each connected component is a duplicate class. Similarity is computed with both raw
and levelled weights, so that it doesn't drop as near-duplicates become more frequent; reaching the
threshold under either weighting creates an edge.

1. Deduplicate exact copies and compute a weighted vector for each text (`shingle_weights`).
2. Assign texts to LSH buckets by banding their consistent weighted samples.
3. Verify each text against the representative of each of its buckets. This connects a cluster of
   any size with a linear number of comparisons.
4. Resolve buckets that still span several clusters by exact comparison across clusters only.

Bucket sizes are not capped, and no bucket has to be collected in a single task.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from logscope.llm.columns import (
    make_struct,
    select_with_original,
    text_digest,
    text_or_empty,
    left_join_lookup,
)
from logscope.llm.shingle_weights import NUM_WEIGHTINGS, shingle_vectors, unpack_vectors
from logscope.llm.weighted_minhash import (
    band_hashes,
    weighted_jaccard,
    pairwise_weighted_jaccard,
)
from logscope.operators.counting import sum_columns
from logscope.operators.graphs import connected_components
from logscope.operators.joins import lookup_join
from logscope.workspace import materialize

# Floating-point tolerance, so that a similarity equal to the threshold still passes.
_EPSILON = 1e-9


class NearDedupSettings(NamedTuple):
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        bands, rows_per_band: LSH banding parameters. With the defaults, the false negative rate is
            1 in 14,000 for a pair at the threshold and 1 in a million at a similarity of 0.85.
        block_bytes: Approximate number of bytes per shingling batch or tile.
        tile_size: Approximate number of texts from unresolved buckets per tile. A task compares two
            tiles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 5
    block_bytes: int = 3 * 2**20
    tile_size: int = 256


def near_duplicate_classes(
    docs: DataFrame,
    settings: NearDedupSettings = NearDedupSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `class_id`, the lowest id among each row's exact and near-duplicates, and `class_size`.

    Word comparison ignores case and ASCII punctuation. A text shorter than the shingle size forms a
    single shingle. A text without words matches only exact duplicates, with null treated as empty.
    All rows are counted, including duplicates. `class_id` is null only if all ids in the class are.
    """
    classes = _build_duplicate_classes(docs, settings, doc_id, text)
    class_lookup = classes.select(
        "digest", col("first.id").alias("class_id"), "class_size"
    )
    return left_join_lookup(docs, text_digest(text), class_lookup)


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDedupSettings = NearDedupSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per class from `near_duplicate_classes`, with all its columns unchanged.

    The row with the lowest id is kept, with nulls ordered last. Ties on both id and text are broken
    arbitrarily.
    """
    classes = _build_duplicate_classes(docs, settings, doc_id, text).filter(
        "digest = first.digest"
    )
    canonical_keys = materialize(
        classes.select("first.id", "digest", "first.repeats"), "first-copies"
    )
    rows = select_with_original(docs, id=doc_id, text=text).withColumn(
        "digest", text_digest("text")
    )

    def filter_canonical_rows(condition: str) -> DataFrame:
        return lookup_join(
            rows, canonical_keys.filter(condition), ["id", "digest"], "semi"
        )

    # Breaking ties needs an extra shuffle, so handle unique rows separately.
    deduplicated = filter_canonical_rows("repeats = 1").select("original")
    if not canonical_keys.filter("repeats > 1").isEmpty():
        resolved_ties = (
            filter_canonical_rows("repeats > 1")
            .groupBy("digest")
            .agg(first("original"))
        )
        deduplicated = deduplicated.union(resolved_ties.drop("digest"))
    return deduplicated.select("original.*")


def _build_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings, doc_id: str, text: str
) -> DataFrame:
    """Map each `digest` to its `class_size` and the canonical row of its class (`first`)."""
    if not 0 < settings.threshold <= 1 or min(settings) <= 0:
        raise ValueError(
            f"Settings must be positive, and the threshold at most 1: {settings}"
        )
    texts = docs.select(doc_id, text_digest(text), text_or_empty(text)).toDF(
        "id", "digest", "text"
    )
    sort_key = struct(isnull("id").alias("unnamed"), "id", "digest", "repeats")
    distinct_texts = materialize(
        texts.groupBy("id", "digest")
        .agg(count("*").alias("repeats"), F.sum(octet_length("text")).alias("bytes"))
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), *sum_columns("repeats", "bytes")),
        "distinct-texts",
    )
    vectors = shingle_vectors(
        texts.select(xxhash64("id", "digest").alias("home"), "digest", "text"),
        distinct_texts.withColumn("home", xxhash64("first.id", "digest")),
        settings.shingle_words,
        settings.threshold - _EPSILON,
        settings.block_bytes,
        functools.partial(
            band_hashes, bands=settings.bands, rows=settings.rows_per_band
        ),
    )
    vectors = materialize(vectors, "shingle-vectors")

    labeled = _with_cluster(distinct_texts, _find_clusters(vectors, settings))
    cluster_stats = labeled.groupBy("family").agg(
        F.min("first").alias("first"), F.sum("repeats").alias("class_size")
    )
    return lookup_join(labeled.select("digest", "family"), cluster_stats, ["family"])


def _find_clusters(vectors: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the cluster id (`family`) of each `digest` that has a near-duplicate."""
    size_bytes = octet_length("keys").alias("bytes")
    members = vectors.select(
        explode("buckets").alias("bucket"), "digest", "shared", "total", size_bytes
    )
    # Represent each bucket by the text with the lowest share of unique weight, the likeliest original.
    centrality = make_struct(
        own=1 - col("shared")[0] / col("total")[0], text=_text_weights_struct()
    )
    representatives = members.groupBy("bucket").agg(
        F.min(centrality)["text"].alias("other")
    )
    candidates = lookup_join(members, representatives, ["bucket"]).filter(
        "digest <> other.digest"
    )
    candidates = materialize(candidates, "followers")
    clusters = _label_components(_verified(candidates, vectors, settings.threshold))

    cells = _assign_cross_cluster_cells(
        _with_cluster(candidates.drop("other"), clusters), settings
    )
    extra_edges = _find_edges_in_cells(cells, vectors, settings.threshold)
    return (
        clusters
        if extra_edges.isEmpty()
        else _label_components(extra_edges.union(clusters))
    )


def _assign_cross_cluster_cells(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Assign texts to cells so that any same-bucket pair that could merge two clusters shares one.

    Buckets with the same largest cluster overlap heavily, so they are partitioned into tiles
    together. That cluster gets its own tiles, with negative ids, which need no comparison with each
    other. A `cell` is a pair of tiles, so a text is replicated per tile rather than per comparison.
    """
    cluster_sizes = members.groupBy("bucket", "family").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "family"))["family"].alias("largest"),
        count("*").alias("families"),
    )
    unresolved = lookup_join(members, bucket_stats.filter("families > 1"), ["bucket"])
    unresolved = unresolved.withColumn("inside", col("family") == col("largest"))
    unresolved = materialize(unresolved, "unsettled-buckets")

    group_keys = ["largest", "inside"]
    tiles_needed = greatest(
        count("*") / settings.tile_size, F.sum("bytes") / settings.block_bytes
    )
    texts = unresolved.select(*group_keys, "digest", "bytes").distinct()
    tile_counts = texts.groupBy(*group_keys).agg(ceil(tiles_needed).alias("tiles"))
    tile = pmod(xxhash64("digest"), "tiles") - expr("if(inside, tiles, 0)")
    tiled = lookup_join(unresolved, tile_counts, group_keys).withColumn("tile", tile)

    def aggregate_elementwise(
        agg_func: Callable[[Column], Column], name: str
    ) -> Column:
        return array(*(agg_func(col(name)[i]) for i in range(NUM_WEIGHTINGS))).alias(
            name
        )

    tile_bounds = tiled.groupBy("bucket", col("tile").alias("other_tile")).agg(
        struct(
            aggregate_elementwise(F.max, "shared"),
            aggregate_elementwise(F.min, "total"),
        ).alias("other")
    )
    low = least("tile", "other_tile")
    high = greatest("tile", "other_tile")
    candidates = lookup_join(tiled, tile_bounds, ["bucket"])
    candidates = candidates.filter(
        (high >= 0) & _can_reach_threshold(settings.threshold)
    )
    cell = make_struct(largest=col("largest"), low=low, high=high)
    return candidates.select(cell.alias("cell"), "tile", "digest", "family").distinct()


def _find_edges_in_cells(
    cells: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare the two tiles of each `cell` and return edges connecting clusters of similar texts."""

    def find_cell_edges(texts: pa.Table) -> pa.Table:
        cell = texts["cell"][0].as_py()
        tiles = texts["tile"].to_numpy()
        indices_by_tile = [
            np.flatnonzero(tiles == cell[side]) for side in ("low", "high")
        ]
        left_indices, right_indices = sorted(indices_by_tile, key=len)
        unpacked = unpack_vectors(texts["keys"], texts["weights"])
        pairwise_scores = pairwise_weighted_jaccard(
            [unpacked[i] for i in left_indices], [unpacked[i] for i in right_indices]
        )
        clusters = texts["family"].combine_chunks().dictionary_encode()
        cluster_ids = clusters.dictionary
        cluster_indices = clusters.indices.to_numpy()
        roots = np.arange(len(cluster_ids))
        for left_index, similarities in zip(left_indices, pairwise_scores):
            matches = right_indices[similarities.max(axis=0) >= threshold - _EPSILON]
            roots_to_merge = roots[cluster_indices[np.append(matches, left_index)]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        edges = pa.table({"source": cluster_ids, "target": cluster_ids.take(roots)})
        return edges.filter(roots != np.arange(len(cluster_ids)))

    packed = lookup_join(cells, vectors.select("digest", "keys", "weights"), ["digest"])
    edges = packed.groupBy("cell").applyInArrow(
        find_cell_edges, "source binary, target binary"
    )
    return materialize(edges, "further-links")


def _verified(candidates: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return an edge for each (`digest`, `other`) pair whose similarity reaches the threshold."""

    @arrow_udf("double")
    def compute_similarity(*columns: pa.Array) -> pa.Array:
        vector_pairs = zip(unpack_vectors(*columns[:2]), unpack_vectors(*columns[2:]))
        max_scores = [
            weighted_jaccard(*left, *right).max() for left, right in vector_pairs
        ]
        return pa.array(max_scores, pa.float64())

    endpoints = least("digest", "other.digest"), greatest("digest", "other.digest")
    pairs = (
        candidates.filter(_can_reach_threshold(threshold))
        .select(*endpoints)
        .toDF("source", "target")
    )
    pairs = materialize(pairs.distinct(), "candidate-pairs")
    if pairs.isEmpty():
        return pairs
    packed = vectors.select("digest", "keys", "weights")
    for side in ("source", "target"):
        pairs = lookup_join(
            pairs, packed.toDF(side, f"{side}_keys", f"{side}_weights"), [side]
        )
    similarity = compute_similarity(
        "source_keys", "source_weights", "target_keys", "target_weights"
    )
    edges = pairs.filter(similarity >= threshold - _EPSILON).select("source", "target")
    return materialize(edges, "links")


def _can_reach_threshold(threshold: float) -> Column:
    """Check whether the upper bound on a text's similarity to `other` reaches the threshold."""

    def similarity_upper_bound(weighting: int) -> Column:
        max_overlap = least(col("shared")[weighting], col("other.shared")[weighting])
        return max_overlap / (
            col("total")[weighting] + col("other.total")[weighting] - max_overlap
        )

    return (
        greatest(*map(similarity_upper_bound, range(NUM_WEIGHTINGS)))
        >= threshold - _EPSILON
    )


def _label_components(edges: DataFrame) -> DataFrame:
    labeled = (
        edges
        if edges.isEmpty()
        else materialize(connected_components(edges), "families")
    )
    return labeled.toDF("digest", "family")


def _with_cluster(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    labeled = rows.join(clusters, "digest", "left")
    return labeled.withColumn("family", coalesce("family", "digest"))


def _text_weights_struct() -> Column:
    return struct("digest", "shared", "total")
