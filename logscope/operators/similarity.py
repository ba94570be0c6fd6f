"""Exact set-similarity clustering without an all-pairs comparison."""

import functools
import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logscope.operators.graphs import connected_components
from logscope.operators.joins import having_keys, lookup_join, with_group_totals
from logscope.operators.ranking import top_k
from logscope.workspace import materialize

# Buckets of up to this many sets use a plain pairwise comparison.
_SMALL_BUCKET_SIZE = 64

# The remaining sets of a larger bucket are salted into tiles of about this size, one per join key.
_TILE_SIZE = 1_024

_MEMBER_COLUMNS = ("part", "id", "size", "skipped", "component", "largest", "last_tile")


def similar_groups(
    sets: DataFrame, threshold: Fraction, small_bucket_size: int = _SMALL_BUCKET_SIZE
) -> DataFrame:
    """Label each `id` with its connected `component`; edges are Jaccard similarity >= `threshold`.

    `items` holds a set's distinct elements. Candidates come from prefix filtering: with elements
    sorted by ascending frequency, two similar sets must share one in their prefixes (Bayardo, Ma and
    Srikant, "Scaling up all pairs similarity search", 2007), so sets are bucketed only by those.

    A bucket is large for one of two reasons. It may hold a large cluster, whose connectivity can be
    established without finding every edge, so its sets are first compared with one representative.
    Or all elements are frequent, so the bucket is then split on further shared elements. Only sets
    in the same sub-bucket but different components are compared. The components are still exact.
    """
    sorted_sets = materialize(_sort_items_by_frequency(sets), "sets")
    postings = materialize(_build_prefix_postings(sorted_sets, threshold), "postings")
    is_small = col("bucket") <= small_bucket_size
    small_buckets, large_buckets = (
        postings.filter(cond).drop("bucket") for cond in (is_small, ~is_small)
    )

    representatives = top_k(large_buckets, ["item"], ["skipped", "size", "id"])
    pairs = _join_postings(small_buckets, small_buckets, ["item"], threshold).filter(
        "a.id < b.id"
    )
    pairs = pairs.unionByName(
        _join_postings(large_buckets, representatives, ["item"], threshold)
    )
    edges = materialize(_verified(pairs, sets, threshold), "links")
    components = _assign_components(sets, edges)
    if large_buckets.isEmpty():
        return components

    buckets = large_buckets.join(components, "id").withColumn("part", xxhash64("item"))
    pairs = _cross_component_pairs(
        _refine_buckets(buckets, sorted_sets, threshold, small_bucket_size), threshold
    )
    new_edges = materialize(_verified(pairs, sets, threshold), "links")
    return (
        components
        if new_edges.isEmpty()
        else _assign_components(sets, edges.union(new_edges))
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    elements = sets.select("id", explode("items").alias("item"))
    items = sort_array(collect_list(struct("count", "item")))["item"].alias("items")
    return (
        with_group_totals(elements, ["item"], count=F.count("*"))
        .groupBy("id")
        .agg(items)
    )


def _build_prefix_postings(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix `item`, i.e. a possible first match with a similar set.

    `skipped` is the item's offset in the set, and `bucket` is the length of its posting list.
    """
    sized_sets = sorted_sets.withColumns({"size": size("items"), "skipped": lit(0)})
    prefix_items = sized_sets.select(
        "id", "size", posexplode(_next_prefix_items(0, threshold))
    )
    prefix_items = prefix_items.toDF("id", "size", "skipped", "item")
    return with_group_totals(prefix_items, ["item"], bucket=F.count("*")).filter(
        "bucket > 1"
    )


def _next_prefix_items(num_shared: int, threshold: Fraction) -> Column:
    """Return the `items` that could match next after `num_shared` matches, within the skip limit."""
    max_distance = 1 - threshold
    max_skipped = expr(
        f"int(bigint(size) * {max_distance.numerator} DIV {max_distance.denominator})"
    )
    return F.slice(
        "items", col("skipped") + num_shared + 1, max_skipped - col("skipped") + 1
    )


def _join_postings(
    left: DataFrame, right: DataFrame, on: list[str], threshold: Fraction
) -> DataFrame:
    """Join postings as `a` and `b`, pruning pairs that skipped too many items to reach `threshold`."""
    posting = struct(*left.drop(*on).columns)
    a = left.select(*on, posting.alias("a"))
    b = right.select(*on, posting.alias("b"))
    max_overlap = expr("least(a.size - a.skipped, b.size - b.skipped)")
    min_union_size = expr("a.size + b.size") - max_overlap
    return lookup_join(a, b, on).filter(
        _ratio_at_least(max_overlap, min_union_size, threshold)
    )


def _refine_buckets(
    buckets: DataFrame,
    sorted_sets: DataFrame,
    threshold: Fraction,
    small_bucket_size: int,
) -> DataFrame:
    """Repeatedly split each `part` on the next shared item until its `outsiders` count is small.

    A part is left unsplit if splitting would increase the total number of comparisons.
    """
    members = _filter_mixed_parts(buckets)
    finalized = []
    # A null item means there are no more shared items, so that part can't be split.
    is_dense = (col("outsiders") > small_bucket_size) & isnotnull("item")
    for num_shared in itertools.count(1):
        finalized.append(members.filter(~is_dense))
        dense = members.filter(is_dense)
        if dense.isEmpty():
            return functools.reduce(
                DataFrame.union, (df.select(*_MEMBER_COLUMNS) for df in finalized)
            )
        subparts = _filter_mixed_parts(
            _split_by_next_item(dense.join(sorted_sets, "id"), num_shared, threshold)
        )
        costs = subparts.select("whole", "outsiders").union(
            dense.select("part", -col("outsiders"))
        )
        costly_splits = (
            costs.groupBy("whole")
            .agg(F.sum("outsiders").alias("extra"))
            .filter("extra > 0")
        )
        costly_splits = materialize(costly_splits.select("whole"), "parts")
        finalized.append(having_keys(dense, costly_splits.toDF("part")))
        members = lookup_join(subparts, costly_splits, ["whole"], "anti")


def _split_by_next_item(
    members: DataFrame, num_shared: int, threshold: Fraction
) -> DataFrame:
    """Split each part by its members' candidate next items.

    If all members have the same next item, no pair can skip it, so it is the only candidate.
    """
    candidates = members.withColumn(
        "options", _next_prefix_items(num_shared, threshold)
    )
    first_option = F.slice("options", 1, 1)
    meets_threshold = _ratio_at_least(lit(num_shared), col("size"), threshold)
    next_items = (
        when(col("unanimous") & (size(first_option) > 0), first_option)
        .when(meets_threshold, array_append("options", lit(None)))
        .otherwise(col("options"))
    )
    return (
        with_group_totals(
            candidates, ["part"], unanimous=F.min(first_option) == F.max(first_option)
        )
        .select(*_MEMBER_COLUMNS, posexplode(next_items).alias("passed", "item"))
        .selectExpr(
            "id",
            "size",
            "component",
            "item",
            "skipped + if(item IS NULL, 0, passed) AS skipped",
            "part AS whole",
            "xxhash64(part, item) AS part",
        )
    )


def _filter_mixed_parts(members: DataFrame) -> DataFrame:
    """Keep members of multi-component parts; `outsiders` counts sets not in the `largest` component."""
    part_stats = (
        members.groupBy("part", "component")
        .count()
        .groupBy("part")
        .agg(
            floor(F.sum("count") / _TILE_SIZE).alias("last_tile"),
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return materialize(
        lookup_join(members, part_stats.filter("outsiders > 0"), ["part"]), "mixed"
    )


def _cross_component_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Within each part, pair sets outside the largest component with sets in any other component."""
    minority_members = members.filter("component <> largest")
    pairs = _join_postings(
        minority_members.withColumn("tile", explode(sequence(lit(0), "last_tile"))),
        members.withColumn("tile", pmod(xxhash64("id"), col("last_tile") + 1)),
        ["part", "tile"],
        threshold,
    )
    return pairs.filter("a.component <> b.component")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    endpoints = ("source", "target")
    pairs = (
        pairs.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)")
        .toDF(*endpoints)
        .distinct()
    )
    for endpoint in endpoints:
        pairs = lookup_join(
            pairs,
            sets.select("id", "items").toDF(endpoint, f"{endpoint}_items"),
            [endpoint],
        )
    overlap = size(array_intersect("source_items", "target_items"))
    union_size = size("source_items") + size("target_items") - overlap
    return pairs.filter(_ratio_at_least(overlap, union_size, threshold)).select(
        *endpoints
    )


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    return sets.join(connected_components(edges), "id", "left").select(
        "id", coalesce("component", "id").alias("component")
    )


def _ratio_at_least(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return (
        count.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )
