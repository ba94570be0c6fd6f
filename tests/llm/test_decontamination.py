"""Tests for detecting and removing benchmark contamination."""

import pytest

from logscope.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from logscope.llm.queries import benchmark_overlap
from logscope.llm.sql_specs import BENCHMARK_OVERLAP
from logscope.llm.tables import SCHEMAS
from tests.builders import collect_sorted_rows, table
from tests.compare import assert_tables_equal
from tests.llm.corpora import collect_column_by_id, make_documents_df, run_sql

TEXTS = ["(Keep) A, b; C d! keep É, x Y", "a b keep c d", "é", None, "x y"]


@pytest.fixture
def items(spark):
    rows = [(1, "a b c d"), (2, "X-Y"), (3, "b c d"), (3, "b c d"), (4, "É")]
    return table(spark, [*rows, (5, "..."), (6, None)], SCHEMAS["benchmark"])


def test_query_matches_sql_spec(spark, corpus):
    expected = run_sql(corpus, BENCHMARK_OVERLAP)
    assert len(expected["contaminated"].unique()) == 2
    assert_tables_equal(benchmark_overlap(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("max_broadcast_hashes", [100, 0])
def test_finds_hits_with_and_without_broadcast(
    spark, items, as_if_huge, max_broadcast_hashes
):
    hits_df = find_contamination(
        make_documents_df(spark, TEXTS), items, 3, max_broadcast_hashes
    )
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and ("BroadcastExchange" in plan) == bool(
        max_broadcast_hashes
    )
    assert collect_sorted_rows(
        hits_df, "doc_id", "n_words", "n_hit", "item_ids", "hit_spans"
    ) == [
        (0, 9, 7, [1, 2, 3, 4], [{"first": 2, "last": 5}, {"first": 7, "last": 9}]),
        (1, 5, 0, [], []),
        (2, 1, 0, [], []),
        (3, 0, 0, [], []),
        (4, 2, 2, [2], [{"first": 1, "last": 2}]),
    ]


def test_removes_contaminated_documents_or_spans(spark, items):
    docs = make_documents_df(spark, TEXTS)
    for max_broadcast_hashes in (100, 0):
        assert (
            collect_column_by_id(
                drop_contaminated(docs, items, 3, max_broadcast_hashes), "text"
            )
            == TEXTS[1:4]
        )
    clean_df = cut_contaminated_spans(docs, items, window_words=3)
    assert collect_column_by_id(clean_df, "text") == ["(Keep) keep ", *TEXTS[1:4], ""]


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, TEXTS), table(spark, [], SCHEMAS["benchmark"])
    )
    assert collect_column_by_id(clean_df, "text") == TEXTS
