"""Test graph and similarity operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction
from unittest import mock
from unittest import mock

import numpy as np
import pytest

from logscope.analyses.queries import call_site_rank
from logscope.operators import graphs, similarity
from logscope.operators.similarity import similar_groups
from logscope.operators.uploads import redundant_uploads
from logscope.sql_specs import load_specs
from tests.builders import BASE_TIME, collect_sorted_rows, table
from tests.compare import run_sql

EDGE_SCHEMA = "source int, target int"


def compute_transitive_closure(edges) -> dict:
    """Map each node to the set of nodes reachable from it in one or more hops."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    result = {}
    for node in set(itertools.chain(*edges)):
        seen, frontier = set(), {node}
        while frontier:
            frontier = {
                target for source in frontier for target in adjacency[source]
            } - seen
            seen |= frontier
        result[node] = seen
    return result


def find_connected_components(edges) -> set[frozenset]:
    return {
        frozenset(group)
        for group in compute_transitive_closure(
            [*edges, *(e[::-1] for e in edges)]
        ).values()
    }


def group_nodes_by_label(labels_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in collect_sorted_rows(labels_df, "id", "component"):
        members[component].add(node)
    return set(map(frozenset, members.values()))


@pytest.fixture(scope="module")
def tangle() -> list[tuple[int, int]]:
    """Return edges for a random graph, a long path into a long cycle, chained 2-cycles, and a hub."""
    rng = random.Random(3)
    chain = rng.sample(range(1_000, 2_000), 400)
    edges = {(rng.randrange(150), rng.randrange(150)) for _ in range(190)}
    edges |= {*itertools.pairwise(chain), (chain[-1], chain[200]), (999, 999)}
    edges |= {
        edge
        for n in range(200, 230, 2)
        for edge in [(n, n + 1), (n + 1, n), (n, n + 2)]
    }
    return sorted(edges | {(n, 300) for n in range(301, 400)})


def test_connected_components(spark, tangle):
    components_df = graphs.connected_components(table(spark, tangle, EDGE_SCHEMA))
    assert group_nodes_by_label(components_df) == find_connected_components(tangle)


def test_finds_cycles_and_their_upstream_nodes(spark, tangle):
    reachable = compute_transitive_closure(tangle)
    cycle_nodes = {node for node in reachable if node in reachable[node]}
    result_df = graphs.ring_structure(table(spark, tangle, EDGE_SCHEMA))
    cycles = group_nodes_by_label(
        result_df.filter("ring IS NOT NULL").withColumnRenamed("ring", "component")
    )
    assert cycles == {
        frozenset(m for m in reachable[n] if n in reachable[m]) for n in cycle_nodes
    }
    reaches_cycle = dict(collect_sorted_rows(result_df, "id", "reaches_ring"))
    assert reaches_cycle == {
        node: bool(reachable[node] & cycle_nodes) for node in reachable
    }


@pytest.mark.parametrize("shape", ["ring with a way in and out", "two-way chain"])
def test_long_cycle_is_detected_in_few_iterations(spark, monkeypatch, shape):
    materialize_spy = mock.Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges = list(itertools.pairwise(range(2_000)))
    if shape == "two-way chain":
        edges += [edge[::-1] for edge in edges]
    else:
        branches = (
            [(-n - 1, -n), (-n, 0), (1_000, n), (n, n + 1)]
            for n in range(2_000, 8_000, 2)
        )
        edges += [(1_999, 0), *itertools.chain(*branches)]
    result_df = graphs.ring_structure(table(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(result_df.filter("ring IS NOT NULL"), "id") == [
        (n,) for n in range(2_000)
    ]
    assert materialize_spy.call_count < 100


def test_find_roots_handles_deep_trees_and_excludes_cycles(spark):
    nodes = [(n, n - 1, 2) for n in range(1, 1_001)] + [
        (-1, -2, 2**62),
        (-2, -1, 1),
        (-3, -1, 1),
    ]
    forest_df = table(
        spark, [*nodes, (-9, None, 5)], "id int, parent int, weight bigint"
    )
    roots_df = graphs.find_roots(forest_df)
    assert collect_sorted_rows(roots_df) == [
        (-9, -9, 0, 5),
        *((n, 0, n, 2 * n) for n in range(1, 1_001)),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_call_site_rank_matches_exact_pagerank(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    scores = {
        (name, line): score
        for name, line, score in collect_sorted_rows(call_site_rank(spark, tables_dir))
    }
    transitions = {
        ((row["from_class"], row["from_line"]), (row["to_class"], row["to_line"])): row[
            "share"
        ]
        for row in run_sql(
            tables_dir, load_specs()["call_site_transitions"]
        ).to_pylist()
    }
    assert set(scores) == set(itertools.chain(*transitions))

    index = {site: n for n, site in enumerate(scores)}
    size = len(scores)
    transition_matrix = np.zeros((size, size))
    for (source, target), probability in transitions.items():
        transition_matrix[index[target], index[source]] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / size
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )
    np.testing.assert_allclose(list(scores.values()), expected, rtol=1e-7)


@pytest.mark.parametrize(
    ("small_bucket", "threshold"),
    [(1, Fraction(4, 5)), (1_000, Fraction(4, 5)), (1, Fraction(1, 2))],
)
def test_similar_groups_match_brute_force_jaccard(spark, small_bucket, threshold):
    rng = random.Random(5)
    sets = [set(rng.sample(range(16), rng.randrange(1, 12))) for _ in range(300)]
    sets += [
        {*range(100, 110), 200 + n, 201 + n} for n in range(0, 90, rng.choice([1, 2]))
    ]
    sets += [set(rng.sample(range(400, 440), rng.randrange(1, 4))) for _ in range(90)]
    edges = [
        (m, n)
        for (m, a), (n, b) in itertools.combinations_with_replacement(
            enumerate(sets), 2
        )
        if len(a & b) >= threshold * len(a | b)
    ]
    sets_df = table(spark, list(enumerate(map(list, sets))), "id int, items array<int>")
    assert group_nodes_by_label(
        similar_groups(sets_df, threshold, small_bucket)
    ) == find_connected_components(edges)


def test_prunes_dissimilar_candidate_pairs_that_share_rarest_elements(spark):
    rng, count = random.Random(6), 3_000
    sets = [
        [-3 * (n % 4) - k for k in (1, 2, 3)] + rng.sample(range(24), 7)
        for n in range(count)
    ]
    sets_df = table(spark, list(enumerate(sets)), "id int, items array<int>")
    with mock.patch.object(
        similarity, "_verified", wraps=similarity._verified
    ) as verify_spy:
        similar_groups(sets_df, Fraction(4, 5))
    bucket_pair_count = 4 * (count // 4) ** 2
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list)
        < bucket_pair_count / 4
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 2_048])
def test_redundant_uploads_are_independent_of_block_size(spark, block_bytes):
    rng = random.Random(7)
    texts = ["".join(rng.choices("aaéè", k=rng.randrange(1, 8))) for _ in range(150)]
    uploads_df = table(
        spark,
        [(n, None, BASE_TIME, text) for n, text in enumerate(texts)],
        "log_uploads",
    )

    def find_retained_upload_id(prefix: str) -> int:
        return min(
            (-len(t.encode()), n) for n, t in enumerate(texts) if t.startswith(prefix)
        )[1]

    actual = collect_sorted_rows(
        redundant_uploads(uploads_df, block_bytes), "upload_id", "kept_upload_id"
    )
    assert actual == [
        (n, find_retained_upload_id(text)) for n, text in enumerate(texts)
    ]
