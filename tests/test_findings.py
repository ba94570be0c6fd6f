"""Tests for time gaps and the three summary findings, using logs small enough to verify by hand."""

import pytest

from logscope.operators import findings, timing
from logscope.operators.parsing import assemble_entries
from tests.builders import (
    BASIC_FINDINGS,
    BASIC_LOG,
    timestamp_at,
    make_entry,
    make_header,
    make_lines_df,
    collect_sorted_rows,
    table,
)

TIED_LOG = """\
[04-01-25 10:00:02:000 IST] [t1] [ip] [a] INFO  app.A:1 - b
[04-01-25 10:00:00:000 UTC] [t1] [ip] [a] INFO  app.A:1 - a
[04-01-25 10:00:00:000 IST] [t1] [ip] [a] INFO  app.A:1 - b
[13-45-25 10:00:01:000 IST] [t1] [ip] [a] INFO  app.A:1 - a
[12-31-25 23:59:59:000 IST] [t0] [ip] [a] INFO  app.A:1 - c
[01-01-26 00:00:01:000 IST] [t0] [ip] [a] INFO  app.A:1 - c
"""


def test_timestamps_are_parsed_strictly(spark):
    expected = {
        "01-01-00 00:00:00:000": 946_684_800_000,
        "01-01-00 00:00:00:7": 946_684_800_700,
        "02-29-00 00:00:00:07": 951_782_400_070,
        "12-31-99 23:59:59:999": 4_102_444_799_999,
        "02-29-01 00:00:00:000": None,
        "01-01-00 00:00:60:000": None,
        "01-01-2000 00:00:00:000": None,
        "01-01-00 00:00:00:000\n": None,
        "": None,
    }
    input_df = table(spark, [(text,) for text in expected], "ts_text string")
    assert dict(collect_sorted_rows(timing.parse_timestamps(input_df))) == expected


def test_summarize_returns_expected_findings(spark):
    summary = findings.summarize(make_lines_df(spark, BASIC_LOG))
    assert collect_sorted_rows(summary) == [("app.log", 9, *BASIC_FINDINGS, "app")]


def test_gaps_use_timestamp_order_and_ties_resolve_to_lowest_value(spark):
    entries = assemble_entries(make_lines_df(spark, TIED_LOG))
    gaps = collect_sorted_rows(
        timing.thread_gaps(entries), "line_number", "time_diff_ms"
    )
    assert [gap for _, gap in gaps] == [None, 0, 2000, None, 2000, None]
    assert collect_sorted_rows(findings.slowest_thread(entries)) == [
        ("app.log", "t0", 2000)
    ]
    assert collect_sorted_rows(
        findings.most_frequent_message(entries), "message", "message_count"
    ) == [("a", 2)]
    assert collect_sorted_rows(
        findings.longest_stall(entries), "line_number", "time_diff_ms"
    ) == [(3, 2000)]


@pytest.mark.parametrize("k", [2, 5_000])
def test_slowest_thread_returns_top_k(spark, k):
    entries = assemble_entries(make_lines_df(spark, BASIC_LOG))
    slowest_threads = collect_sorted_rows(
        findings.slowest_thread(entries, k), "thread", "total_time_diff_ms"
    )
    assert slowest_threads == [("main", 1250), ("w-1", 1700)]


def test_findings_are_null_with_insufficient_data(spark):
    assert collect_sorted_rows(
        findings.summarize(make_lines_df(spark, "only a banner"))
    ) == [("app.log", 1, None, None, None, "app")]
    assert collect_sorted_rows(
        findings.summarize(make_lines_df(spark, make_header(0)))
    ) == [
        (
            "app.log",
            1,
            None,
            "Log message printed maximum times: tick with count: 1",
            None,
            "app",
        )
    ]


def test_preview_computes_next_time_before_limit(spark):
    entries = table(
        spark, [make_entry(1, 0), make_entry(2, 9), make_entry(3, 5)], "log_entries"
    )
    assert collect_sorted_rows(
        timing.preview(entries, n=2), "line_number", "next_time"
    ) == [(1, timestamp_at(5)), (2, None)]


def test_views_are_isolated_and_filters_preserve_gaps(spark):
    mixed_level_entries = [
        make_entry(1, 0, log_level="WARN"),
        make_entry(2, 10),
        make_entry(3, 500, log_level="WARN"),
    ]
    timing.gap_report(
        table(spark, mixed_level_entries, "log_entries"), view="first_run"
    )
    timing.gap_report(
        table(spark, [make_entry(7, 0)], "log_entries"), view="second_run"
    )
    warnings = spark.sql(
        "SELECT line_number, time_diff_ms FROM first_run WHERE log_level = 'WARN'"
    )
    assert collect_sorted_rows(warnings) == [(1, 10), (3, None)]
    assert collect_sorted_rows(spark.table("second_run"), "line_number") == [(7,)]
