"""Find the slowest thread, most frequent message and longest stall in each log.

Ties are broken by the lowest thread name, message or line number, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping,
    isnotnull,
    struct,
    timestamp_millis,
    when,
)

from logscope.functions.bitmaps import line_bitmap_agg, bitmap_word_start
from logscope.functions.names import extract_report_name
from logscope.functions.sentences import finding_sentences
from logscope.operators.counting import sum_columns, partial_distinct_counts
from logscope.operators.joins import lookup_join
from logscope.operators.ordering import time_ordering
from logscope.operators.parsing import assemble_entries, parse_headers
from logscope.operators.ranking import top_k
from logscope.operators.timing import parse_timestamps, timeline, with_gaps
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY, THREAD_KEY

FINDINGS_SCHEMA = """
    slowest_thread string, total_time_diff_ms bigint, top_message string, message_count bigint,
    stall_line bigint, stall_ms bigint
"""


def line_count(lines: DataFrame) -> DataFrame:
    """Count the distinct physical lines in each file."""
    return (
        partial_distinct_counts(lines)
        .groupBy("file_name")
        .agg(F.sum("entries").alias("line_count"))
    )


def thread_totals(entries: DataFrame) -> DataFrame:
    """Compute each thread's entry counts, first and last time, and gap total, including idle time.

    Consecutive gaps sum to the last timestamp minus the first, so no sort is needed. A thread with
    fewer than two timestamped entries has no gaps, and its total is null.
    """
    time_ms = col("time_ms")
    first_ms = F.min("first_ms")
    last_ms = F.max("last_ms")
    return (
        parse_timestamps(entries)
        .groupBy(*THREAD_KEY, bitmap_word_start())
        .agg(
            bit_count(line_bitmap_agg()).alias("entries"),
            bit_count(line_bitmap_agg(time_ms.isNotNull())).alias("timed_entries"),
            F.min(time_ms).alias("first_ms"),
            F.max(time_ms).alias("last_ms"),
        )
        .groupBy(*THREAD_KEY)
        .agg(
            *sum_columns("entries", "timed_entries"),
            timestamp_millis(first_ms).alias("first_time"),
            timestamp_millis(last_ms).alias("last_time"),
            when(F.sum("timed_entries") >= 2, last_ms - first_ms).alias(
                "total_time_diff_ms"
            ),
        )
    )


def thread_spans(entries: DataFrame) -> DataFrame:
    """Compute `thread_totals` without the counts, in a single streaming-compatible aggregation."""
    timed_line = when(col("time_ms").isNotNull(), col("line_number"))
    has_gap = F.min(timed_line) < F.max(timed_line)
    first_ms = F.min("time_ms")
    last_ms = F.max("time_ms")
    return (
        parse_timestamps(entries)
        .groupBy(*THREAD_KEY)
        .agg(
            when(has_gap, last_ms - first_ms).alias("total_time_diff_ms"),
            timestamp_millis(first_ms).alias("first_time"),
            timestamp_millis(last_ms).alias("last_time"),
        )
    )


def slowest_thread(entries: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` threads per file by total gap time, excluding threads with no gaps."""
    total = col("total_time_diff_ms")
    totals = thread_spans(entries).select(*THREAD_KEY, total).filter(total.isNotNull())
    return top_k(totals, ["file_name"], [-total, "thread"], k)


def message_counts(entries: DataFrame) -> DataFrame:
    """Return the count and first line of each full message (including stack trace) per file."""
    return (
        partial_distinct_counts(entries, "message")
        .groupBy("file_name", "message")
        .agg(
            F.sum("entries").alias("message_count"),
            F.min("first_line").alias("first_line"),
        )
    )


def most_frequent_message(entries: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` most frequent messages per file, with their global entry and file counts."""
    counts = message_counts(entries).drop("first_line")
    overall_counts = counts.groupBy("message").agg(
        F.sum("message_count").alias("overall_count"), count("*").alias("overall_files")
    )
    top_messages = top_k(counts, ["file_name"], [-col("message_count"), "message"], k)
    return lookup_join(top_messages, overall_counts, ["message"])


def longest_gaps(gaps: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` rows with the largest `time_diff_ms` in each file."""
    gap = col("time_diff_ms")
    return top_k(gaps.filter(gap.isNotNull()), ["file_name"], [-gap, "line_number"], k)


def longest_stall(entries: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` entries per file that are followed by the longest gaps in their thread."""
    gaps = with_gaps(timeline(entries, *CALL_SITE_KEY))
    return longest_gaps(
        gaps.select(*LINE_KEY, "thread", *CALL_SITE_KEY, "time_diff_ms"), k
    )


def analyze_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into entries with all their fields, timestamps and gaps."""
    ordering = time_ordering(
        lines, THREAD_KEY, parse=lambda sample: parse_timestamps(parse_headers(sample))
    )
    return with_gaps(parse_timestamps(assemble_entries(lines)), ordering)


def log_findings(
    report: DataFrame, log: str = "file_name", **totals: Column
) -> DataFrame:
    """Compute the `FINDINGS_SCHEMA` columns for each log in a single pass over a gap report.

    A finding is null if the log has no gap or no message to compute it from.

    Args:
        totals: Additional output columns, each the sum of an expression over the log's rows.
    """
    is_thread_group = grouping("message") == 1
    groups = report.groupingSets(
        [[log, "thread"], [log, "message"]], log, "thread", "message"
    ).agg(
        when(is_thread_group, F.sum("time_diff_ms")).alias("total"),
        when(~is_thread_group & isnotnull("message"), count("*")).alias("count"),
        _argmax("line_number", "time_diff_ms").alias("stall"),
        *(
            when(is_thread_group, F.sum(value)).alias(name)
            for name, value in totals.items()
        ),
    )
    slowest = _argmax("thread", "total")
    top_message = _argmax("message", "count")
    stall = F.min("stall")
    return groups.groupBy(log).agg(
        *sum_columns(*totals),
        slowest["thread"].alias("slowest_thread"),
        slowest["total"].alias("total_time_diff_ms"),
        top_message["message"].alias("top_message"),
        top_message["count"].alias("message_count"),
        stall["line_number"].alias("stall_line"),
        stall["time_diff_ms"].alias("stall_ms"),
    )


def summarize(lines: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Return each file's line count, `log_findings` as three sentences, and report name.

    Pass the result of `analyze_lines` as `report` if it has already been materialized.
    """
    findings = log_findings(analyze_lines(lines) if report is None else report)
    return (
        line_count(lines)
        .join(findings, "file_name", "left")
        .select("file_name", "line_count", *finding_sentences(), extract_report_name())
    )


def _argmax(key_col: str, metric_col: str) -> Column:
    """Aggregate to a struct of the maximum metric and its key, breaking ties by the lowest key."""
    metric = col(metric_col)
    return F.min(when(metric.isNotNull(), struct(-metric, key_col, metric_col)))
