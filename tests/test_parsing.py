"""Test parsing log lines into entries. The truncated and misaligned lines are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from logscope.functions.headers import split_header, is_header, rejection_reason
from logscope.operators import parsing
from tests.builders import (
    BASIC_LOG,
    BASE_TIME,
    make_header,
    make_lines_df,
    collect_sorted_rows,
    table,
)

HEADER_TIMESTAMP = "[04-01-25 10:00:00:000 IST]"

EDGE_CASE_HEADERS = f"""\
{HEADER_TIMESTAMP} [t] [ip] [a] INFO app.A:1 - unpadded
{HEADER_TIMESTAMP} [pool 1] [ip] [a] INFO  app.A:1 - shifted
{HEADER_TIMESTAMP} (t) <ip> {{a}} ERROR app.A:? - loose
{HEADER_TIMESTAMP} [t] [ip] [a] INFO  app.A - key: value
{HEADER_TIMESTAMP} [t] [ip] [a] INFO  app.A:1 - ""
{HEADER_TIMESTAMP} [t] [ip] [a] INFO  app.A - no colon
{HEADER_TIMESTAMP} [t] [ip] [a] INFO  app.A:1 no dash
{HEADER_TIMESTAMP} [t] - [a] INFO  app.A:1 - one-char token
{HEADER_TIMESTAMP}  [t] [ip] [a] INFO  app.A:1 - double space
{HEADER_TIMESTAMP} [t] [ip] [a] INFO: app.A:1 - early
[1, 2, 3]
"""


def test_header_fields_are_parsed_by_position(spark):
    headers_df = parsing.parse_headers(make_lines_df(spark, EDGE_CASE_HEADERS))
    fields = (
        "thread",
        "ip",
        "account_id",
        "log_level",
        "class_name",
        "class_line",
        "message",
    )
    assert collect_sorted_rows(headers_df, "line_number", *fields) == [
        (1, "t", "ip", "a", "INFO", "pp.A", "1", "unpadded"),
        (2, "poo", "", "ip", "[a] I", "FO  app.A", "1", "shifted"),
        (3, "t", "ip", "a", "ERROR", "app.A", "?", "loose"),
        (4, "t", "ip", "a", "INFO", "app.A - key", "value", "key: value"),
        (5, "t", "ip", "a", "INFO", "app.A", "1", ""),
    ]


def test_rejected_lines_report_first_failed_rule(spark):
    rejected_df = parsing.rejected_lines(make_lines_df(spark, EDGE_CASE_HEADERS))
    assert collect_sorted_rows(rejected_df, "line_number", "reason") == [
        (6, "no_colon"),
        (7, "no_separator"),
        (8, "short_field"),
        (9, "short_field"),
        (10, "early_colon"),
        (11, "too_few_fields"),
    ]


@pytest.mark.parametrize("spacing", [1, 21, 63, 64, 40_000, 2**40])
def test_entries_are_assembled_across_word_and_block_boundaries(spark, spacing):
    entries_df = parsing.assemble_entries(make_lines_df(spark, BASIC_LOG, spacing))
    stack_trace = (
        "failed: a - b\njava.io.IOException: closed\n    at app.Db.read(Db.java:77)"
    )
    expected = [
        (2, "start"),
        (3, "poll q"),
        (4, "poll q"),
        (5, stack_trace),
        (8, "poll q"),
        (9, "idle"),
    ]
    assert collect_sorted_rows(entries_df, "line_number", "message") == [
        (n * spacing, m) for n, m in expected
    ]


def test_malformed_line_does_not_terminate_or_duplicate_entry(spark):
    log = "\n".join(
        [make_header(0, "first"), "[1, 2, 3]", "tail", "", make_header(1_000, "second")]
    )
    entries_df = parsing.assemble_entries(make_lines_df(spark, log))
    assert collect_sorted_rows(entries_df, "message", "line_count") == [
        ("first\ntail\n", 3),
        ("second", 1),
    ]


def test_entry_can_span_multiple_blocks(spark):
    text = when(col("id") == 1, make_header(0, "dump")).otherwise(
        col("id").cast("string")
    )
    lines_df = spark.range(1, 140_001).select(
        lit("app.log").alias("file_name"),
        col("id").alias("line_number"),
        text.alias("line_text"),
    )
    expected_message = "\n".join(["dump", *map(str, range(2, 140_001))])
    assert collect_sorted_rows(parsing.assemble_entries(lines_df), "message") == [
        (expected_message,)
    ]


def test_preamble_and_malformed_lines_are_orphans(spark):
    lines_df = make_lines_df(
        spark, "\n".join(["banner", "[torn", make_header(0), "[torn", "tail"])
    )
    assert collect_sorted_rows(parsing.drop_preamble(lines_df), "line_number") == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        parsing.orphan_lines(lines_df), "line_number", "kind"
    ) == [
        (1, "preamble"),
        (2, "malformed"),
        (4, "malformed"),
    ]


TOKEN_STRATEGY = st.sampled_from(["[t]", "[t]", "[t]", "[t]", "ab", "a", "📦", ""])
TAIL_STRATEGY = st.lists(
    st.sampled_from(["INFO ", "📦", ":", " - ", " ", "-", "\u2028"]), max_size=8
)
BRACKETED_LINE_STRATEGY = st.builds(
    lambda tokens, tail: "[" + " ".join([*tokens, "".join(tail)]),
    st.lists(TOKEN_STRATEGY, min_size=5, max_size=7),
    TAIL_STRATEGY,
)
LINE_STRATEGY = st.one_of(
    BRACKETED_LINE_STRATEGY,
    st.just(make_header(0)),
    st.sampled_from(["", " [", "at x"]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(-100, 300), LINE_STRATEGY, min_size=40, max_size=80))
def test_every_line_is_accounted_for_exactly_once(spark, texts):
    lines_df = table(
        spark,
        [("app.log", n, text, BASE_TIME) for n, text in texts.items()],
        "log_lines",
    )
    kind_counts = Counter(
        kind
        for (kind,) in collect_sorted_rows(parsing.classify_lines(lines_df), "kind")
    )
    line_counts = [
        count
        for (count,) in collect_sorted_rows(
            parsing.assemble_entries(lines_df), "line_count"
        )
    ]
    assert kind_counts.total() == len(texts)
    assert (len(line_counts), sum(line_counts)) == (
        kind_counts["header"],
        kind_counts["header"] + kind_counts["continuation"],
    )

    bracketed_df = lines_df.filter(col("line_text").startswith("["))
    assert bracketed_df.filter(
        is_header() != rejection_reason(split_header()).isNull()
    ).isEmpty()
