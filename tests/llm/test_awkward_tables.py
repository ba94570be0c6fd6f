"""Tests that operators handle empty tables, null and duplicate IDs, and passthrough columns."""

import pytest
from pyspark.sql.functions import lit

from logscope.llm import bpe, queries
from logscope.llm.decontamination import cut_contaminated_spans, find_contamination
from logscope.llm.html_extraction import extract_main_text
from logscope.llm.line_dedup import remove_shared_lines
from logscope.llm.near_dedup import near_duplicate_classes
from logscope.llm.pii import pseudonymize
from logscope.llm.quality_classifier import score_quality
from logscope.llm.quality_rules import apply_quality_rules
from logscope.llm.secret_scan import find_secrets
from logscope.llm.tables import SCHEMAS
from logscope.llm.url_filter import apply_url_rules
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import generate_text

QUERIES = [
    queries.page_texts,
    queries.near_duplicates,
    queries.pseudonymized_documents,
    queries.secret_spans,
    queries.quality_scores,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.shared_lines,
    queries.token_round_trips,
    queries.quality_verdicts,
]
# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = """
    original Result lookup_key lookup_row id digest words key place shard shared_lines count a.b
""".split()


def _make_benchmark_df(docs):
    return table(docs.sparkSession, [(None, "never seen")], SCHEMAS["benchmark"])


def _rules(docs):
    schema = "host string, path string, verdict string"
    return table(docs.sparkSession, [("net", None, "block")], schema)


OPERATORS = {
    "html": lambda docs: extract_main_text(docs, html="text"),
    "near_dedup": near_duplicate_classes,
    "pii": lambda docs: pseudonymize(docs, "key"),
    "secrets": find_secrets,
    "urls": lambda docs: apply_url_rules(docs, _rules(docs), url="text"),
    "contamination": lambda docs: find_contamination(docs, _make_benchmark_df(docs)),
    "cut_spans": lambda docs: cut_contaminated_spans(docs, _make_benchmark_df(docs)),
    "lines": lambda docs: remove_shared_lines(docs, 2),
    "lines_at_shards": lambda docs: remove_shared_lines(docs, 2, max_broadcast_bytes=0),
    "bpe": lambda docs: bpe.encode(docs, bpe.load_vocabulary()),
    "rules": apply_quality_rules,
}


@pytest.fixture
def awkward(spark):
    rows = [
        (1, generate_text(1), "en"),
        (1, generate_text(1), "en"),
        (1, generate_text(2), None),
        (None, None, None),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    return docs.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(awkward, name):
    passthrough_cols = [
        "doc_id",
        "lang",
        *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES),
    ]
    result = OPERATORS[name](awkward).toArrow()
    expected = awkward.select(*passthrough_cols).toArrow()
    assert sorted(result.select(expected.column_names).to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )


def test_output_column_overwrites_input_column_with_same_name(awkward):
    stale_df = awkward.withColumns({"n_lines": lit("stale"), "KEPT": lit("stale")})
    assert collect_sorted_rows(remove_shared_lines(stale_df), "n_lines") == [(1,)] * 4
    assert collect_sorted_rows(apply_quality_rules(stale_df), "kept") == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]


def test_every_row_gets_a_quality_score(spark, awkward):
    labels = table(
        spark, [(1, 1, 0), (1, 1, 0), (None, 0, 0), (2, 0, None)], SCHEMAS["labels"]
    )
    assert collect_sorted_rows(score_quality(awkward, labels)) == [
        (None, 1.0),
        (1, 1.0),
        (1, 1.0),
        (1, 1.0),
    ]
