"""Tests for line-level deduplication and its perfect hash index."""

import numpy as np
import pytest

from logscope.llm.line_dedup import build_line_index, remove_shared_lines
from logscope.llm.perfect_hash import CountTable
from logscope.llm.queries import shared_lines
from logscope.llm.sql_specs import SHARED_LINES
from logscope.llm.tables import read_corpus_table
from tests.builders import collect_sorted_rows
from tests.compare import assert_tables_equal
from tests.llm.corpora import collect_column_by_id, make_documents_df, run_sql

RESULT_COLUMNS = ["doc_id", "kept_text", "n_lines", "n_dropped", "max_line_docs"]


@pytest.mark.parametrize("size", [0, 1, 63, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys, absent_keys = np.random.default_rng(size).integers(
        0, 2**64, (2, size, 2), np.uint64
    )
    keys[::2, 0] = 7
    table = CountTable.from_bytes(
        CountTable.build(keys, np.arange(size) + 1).to_bytes()
    )
    assert sorted(table.slots(keys)) == list(range(size))
    assert list(table.lookup(keys)) == list(range(1, size + 1))
    assert not table.lookup(absent_keys).any()
    assert table.bits.nbytes * 8 <= 3.5 * size + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        CountTable.build(np.ones((2, 2), np.uint64), np.ones(2))


def test_query_matches_sql_spec(spark, corpus):
    expected = run_sql(corpus, SHARED_LINES)
    assert max(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(shared_lines(spark, corpus).toArrow(), expected)


def test_removes_lines_shared_across_documents(spark):
    texts = ["Menu\n\nÉ\n menu\r", "own\nown\n\né\nMENU", "menu", None]
    assert collect_sorted_rows(
        remove_shared_lines(make_documents_df(spark, texts), min_docs=2),
        *RESULT_COLUMNS,
    ) == [
        (0, "\nÉ", 4, 2, 3),
        (1, "own\nown\n\né", 5, 1, 3),
        (2, "", 1, 1, 3),
        (3, "", 1, 0, 0),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [2**30, 0])
def test_sharded_full_index_matches_default_index(
    spark, sample_tables, max_broadcast_bytes
):
    docs = read_corpus_table(spark, sample_tables, "documents")
    index = build_line_index(docs, lines_per_shard=1_000)
    assert index.shard_count > 5
    sharded_df = remove_shared_lines(
        docs, 10, index, max_broadcast_bytes, probes_per_task=400
    )
    assert collect_sorted_rows(sharded_df, *RESULT_COLUMNS) == collect_sorted_rows(
        remove_shared_lines(docs), *RESULT_COLUMNS
    )


def test_index_is_reusable_but_rejects_lower_threshold(spark):
    index = build_line_index(make_documents_df(spark, ["a\nb", "a"]), 2)
    docs = make_documents_df(spark, ["b\na"])
    assert collect_column_by_id(remove_shared_lines(docs, 2, index), "kept_text") == [
        "b"
    ]
    with pytest.raises(ValueError, match="only knows"):
        remove_shared_lines(docs, 1, index)
