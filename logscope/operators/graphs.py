"""Graph algorithms implemented as iterative joins, for graphs too large for one machine.

Edges have the columns `source` and `target`; nodes have an `id`. Each iteration is materialized to
shared storage, so query plans stay small and a lost executor costs at most one iteration. All
algorithms run to convergence, with no limit on path length. Skew from high-degree nodes is handled
by partial aggregation and adaptive skew joins.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from logscope.operators.counting import global_aggregate, sum_columns
from logscope.operators.joins import having_keys, lookup_join, with_group_totals
from logscope.workspace import materialize

_ENDPOINT_COLUMNS = ("source", "target")
_STEPS_PER_PASS = 8

# Virtual nodes, with ids lower than those of all real nodes.
_SINK_NODE = -(2**63)
_CONSTANT_NODE = _SINK_NODE + 1


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow each node's `parent` pointers to its root, which need not appear in `nodes`.

    Returns `id`, `root`, `depth` and `cost`, the total `weight` of the nodes on the path, including
    both endpoints. Nodes whose path leads to a cycle are dropped. Pointer jumping doubles the
    distance covered in each iteration, so a path of a million nodes takes twenty iterations.
    """
    paths = materialize(
        nodes.select(
            "id",
            coalesce("parent", "id").alias("root"),
            col("parent").isNotNull().cast("bigint").alias("depth"),
            col("weight").cast("bigint").alias("cost"),
            col("parent").isNull().alias("done"),
        ),
        "climb",
    )
    resolved = paths.filter("done")
    while True:
        unresolved = paths.filter("NOT done")
        ancestors = resolved.unionByName(unresolved).select(
            col("id").alias("root"),
            struct("root", "depth", "cost", "done").alias("above"),
        )
        paths = materialize(
            unresolved.join(ancestors, "root", "left").selectExpr(
                "id",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                # Overflow is only possible on a cycle, where weights are added repeatedly.
                "try_add(cost, coalesce(above.cost, 0)) AS cost",
                "coalesce(above.done, true) AS done",
            ),
            "climb",
        )
        # Depths are contiguous, so if this iteration resolved no path, no later one will.
        if paths.filter("done").isEmpty():
            return resolved.drop("done")
        resolved = resolved.unionByName(paths.filter("done"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` in an undirected graph with its `component`, the component's lowest id.

    Edges are oriented from higher to lower id, and a node's lowest neighbor is its parent. Each
    iteration redirects parent edges to the grandparent, and all other edges to the parents of their
    endpoints, until every component is a star. This takes about log n iterations for any topology
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    """
    initial_edges = edges = materialize(
        edges.select(greatest(*_ENDPOINT_COLUMNS), least(*_ENDPOINT_COLUMNS)).toDF(
            *_ENDPOINT_COLUMNS
        )
    )
    is_parent_edge = col("target") == col("at_source")
    new_source = when(is_parent_edge, col("source")).otherwise(col("at_source"))
    endpoints = new_source, coalesce("at_target", "target")
    changed = True
    while changed:
        edges = edges.filter("source <> target").select(*_ENDPOINT_COLUMNS)
        parents = edges.groupBy("source").agg(F.min("target"))
        edges = materialize(
            _with_endpoint_values(edges, parents, "left")
            .groupBy(
                greatest(*endpoints).alias("source"), least(*endpoints).alias("target")
            )
            .agg(bool_or(~is_parent_edge | isnotnull("at_target")).alias("moved")),
            "edges",
        )
        changed = not edges.filter("moved").isEmpty()

    labels = (
        edges.select(*_ENDPOINT_COLUMNS)
        .union(initial_edges.select("target", "target"))
        .toDF("id", "component")
    )
    return labels.groupBy("id").agg(F.min("component").alias("component"))


def ring_structure(edges: DataFrame) -> DataFrame:
    """Detect cycles in a directed graph, returning `ring` and `reaches_ring` for each `id`.

    `ring` identifies the node's strongly connected component (SCC), and is null if the node is not
    on a cycle. `reaches_ring` is true if a cycle is reachable from the node.

    Each node is labeled with the lowest node it reaches and the lowest node that reaches it. If the
    labels are equal, it is strongly connected to that node. Members of an SCC share both labels, so
    edges between nodes with different labels are removed and the remaining graph is reprocessed.
    """
    nodes, edges = _encode_node_ids(edges)
    remaining, resolved = _trim_edges(edges), []
    while not resolved or not remaining.isEmpty():
        labels = _lowest_reachable(remaining)
        resolved.append(
            labels.filter("ahead = behind").selectExpr("node", "ahead AS ring")
        )
        unresolved = labels.filter("ahead <> behind").select(
            "node", struct("ahead", "behind")
        )
        same_label_edges = _with_endpoint_values(remaining, unresolved).filter(
            "at_source = at_target"
        )
        remaining = _trim_edges(
            materialize(same_label_edges.select(*_ENDPOINT_COLUMNS), "edges")
        )

    # A single-node SCC is a cycle only if the node has a self-loop.
    scc_members = functools.reduce(DataFrame.unionByName, resolved)
    self_loops = edges.filter("source = target").selectExpr("source AS ring")
    cyclic_sccs = (
        scc_members.filter("node <> ring").select("ring").unionByName(self_loops)
    )
    cycle_nodes = materialize(having_keys(scc_members, cyclic_sccs), "rings")

    edges_with_sink = edges.union(cycle_nodes.select("node", lit(_SINK_NODE)))
    return (
        nodes.join(
            _lowest_reachable(edges_with_sink, of_interest=col("label") == _SINK_NODE),
            "node",
        )
        .join(cycle_nodes, "node", "left")
        .select("id", "ring", (col("ahead") == _SINK_NODE).alias("reaches_ring"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `id` in a graph whose edges have a positive `weight`.

    Scores sum to 1. Dangling nodes (no outgoing edges) teleport uniformly to all nodes. Iteration
    stops when the L1 change in scores over a pass of several steps is less than `tolerance`.
    """
    nodes, edges = _encode_node_ids(materialize(edges, "edges"))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("id", lit(0.0).alias("score"))

    transitions = materialize(
        _build_transitions(edges, nodes, node_count, damping).hint("rebalance"), "flows"
    )
    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    scores = scores.union(
        nodes.sparkSession.range(1).select(lit(_CONSTANT_NODE), lit(1.0))
    )
    l1_delta = math.inf
    while l1_delta >= tolerance:
        prev_scores = scores
        for _ in range(_STEPS_PER_PASS):
            contributions = lookup_join(transitions, scores, ["node"]).groupBy(
                col("target").alias("node")
            )
            scores = contributions.agg(expr("sum(score * share) AS score"))
        scores = materialize(scores, "scores")
        deltas = scores.union(prev_scores.selectExpr("node", "-score")).groupBy("node")
        l1_delta = (
            deltas.agg(*sum_columns("score")).agg(F.sum(F.abs("score"))).first()[0]
        )

    ranked = nodes.join(scores, "node")
    return ranked.select(
        "id", (col("score") / global_aggregate(ranked, F.sum("score"))).alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the PageRank transition matrix: the `share` of score each `node` sends to a `target`.

    Two virtual nodes reduce each step to a single join: a constant node that supplies the teleport
    probability, and a sink that redistributes the scores of dangling nodes. The sink's one-step
    delay only scales all scores by the same factor.
    """
    node = col("node")
    constant = lit(_CONSTANT_NODE)
    sink = lit(_SINK_NODE)
    edges_with_totals = with_group_totals(edges, ["source"], leaving=F.sum("weight"))
    dangling_nodes = nodes.join(
        edges.selectExpr("source AS node").distinct(), "node", "anti"
    )
    transitions = [
        edges_with_totals.select(
            *_ENDPOINT_COLUMNS, damping * col("weight") / col("leaving")
        ),
        dangling_nodes.select(node, sink, lit(damping)),
        nodes.select(sink, node, lit(damping / node_count)),
        nodes.select(constant, node, lit((1 - damping) / node_count)),
        nodes.sparkSession.range(1).select(constant, constant, lit(1.0)),
    ]
    return functools.reduce(DataFrame.union, transitions).toDF(
        "node", "target", "share"
    )


def _encode_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each `id` a pseudorandom integer surrogate key, `node`, and relabel the edges.

    Integers are cheap to shuffle repeatedly, and their random order makes the number of iterations
    independent of the original ids. XXH64 is bijective on 64-bit integers, so keys cannot collide.
    """
    ids = edges.select(explode(array(*_ENDPOINT_COLUMNS)).alias("id")).distinct()
    nodes = ids.withColumn("node", xxhash64(monotonically_increasing_id()))
    nodes = materialize(nodes, "nodes")
    return nodes, materialize(_relabel_edges(edges, nodes), "edges")


def _lowest_reachable(edges: DataFrame, of_interest: Column | bool = True) -> DataFrame:
    """Find the lowest node each `node` reaches (`ahead`) and the lowest reaching it (`behind`).

    Labels propagate along the edges and along two kinds of shortcut: between a node and its
    `former` labels, and from a node to its `jump` pointer. A jump starts as one of the node's edges
    and doubles in length each iteration, so a path takes a logarithmic number of iterations. Jumps
    that no longer improve labels are reset, to propagate labels that arrived at a branch. Iteration
    stops when no `label` matching the `of_interest` condition has changed.
    """
    edge_requests = _mirror_label_requests(
        edges.selectExpr("false", *_ENDPOINT_COLUMNS, "'edge'")
    )
    state = materialize(
        edge_requests.selectExpr(
            "backward", "stack(2, asker, node, node, NULL) AS (node, next)"
        )
        .groupBy("backward", "node")
        .agg(
            expr("least(node, min(next)) AS label"),
            expr("nvl(min(next), node) AS step"),
        )
        .withColumn("former", col("label")),
        "labels",
    )
    shortcuts = "stack(3, node, 'own', former, 'label', jump, 'jump')"
    changed, jumps_effective = True, False
    while changed:
        state = state if jumps_effective else state.withColumn("jump", col("step"))
        requests = edge_requests.union(
            _mirror_label_requests(state.selectExpr("backward", "node", shortcuts))
        )
        state = materialize(
            lookup_join(requests, state, ["node", "backward"])
            .groupBy("backward", col("asker").alias("node"))
            .agg(
                expr("min(label) AS label"),
                expr("min(label) FILTER (WHERE way = 'own') AS former"),
                expr("min(step) FILTER (WHERE way = 'own') AS step"),
                expr("min(jump) FILTER (WHERE way = 'jump' AND NOT mirrored) AS jump"),
                expr("min(label) = min(label) FILTER (WHERE way = 'jump') AS jumped"),
            ),
            "labels",
        )
        changes = state.filter(expr("label < former") & of_interest)
        changed, jumps_effective = changes.agg(
            count("*") > 0, bool_or("jumped")
        ).first()
    return state.groupBy("node").agg(
        min_by("label", "backward").alias("ahead"),
        max_by("label", "backward").alias("behind"),
    )


def _mirror_label_requests(requests: DataFrame) -> DataFrame:
    """Add the reverse of each label request, swapping `asker` and `node` and negating `backward`."""
    return requests.toDF("backward", "asker", "node", "way").selectExpr(
        """
        stack(2, backward, asker, node, false, NOT backward, node, asker, true)
        AS (backward, asker, node, mirrored)
        """,
        "way",
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("target", "source").toDF(*_ENDPOINT_COLUMNS)


def _with_endpoint_values(
    edges: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the two-column `values` to both endpoints, adding `at_source` and `at_target`."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = lookup_join(
            edges, values.toDF(endpoint, f"at_{endpoint}"), [endpoint], how
        )
    return edges


def _relabel_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    relabeled = _with_endpoint_values(edges, id_mapping).withColumns(
        {endpoint: col(f"at_{endpoint}") for endpoint in _ENDPOINT_COLUMNS}
    )
    return relabeled.select(*edges.columns)


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no in-edges or target has no out-edges, as no cycle uses them."""
    with_predecessor = having_keys(edges, _reverse_edges(edges).select("source"))
    return materialize(
        having_keys(with_predecessor, _reverse_edges(edges).select("target")), "edges"
    )
