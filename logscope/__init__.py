"""Analysis of multi-threaded application logs on Apache Spark."""

from logscope.operators.findings import (
    line_count,
    longest_stall,
    message_counts,
    most_frequent_message,
    slowest_thread,
    summarize,
    thread_totals,
)
from logscope.operators.parsing import (
    assemble_entries,
    classify_lines,
    distinct_lines,
    drop_preamble,
    parse_headers,
    rejected_lines,
)
from logscope.operators.timing import (
    gap_report,
    parse_timestamps,
    preview,
    thread_gaps,
    with_next_timestamp,
)
from logscope.plans.process_logs import process_log_files
from logscope.sources.csv_reports import read_report_csv, write_report_csv
from logscope.sources.text_logs import number_lines, scan_logs

__all__ = [
    "assemble_entries",
    "classify_lines",
    "distinct_lines",
    "drop_preamble",
    "gap_report",
    "line_count",
    "longest_stall",
    "message_counts",
    "most_frequent_message",
    "number_lines",
    "parse_headers",
    "parse_timestamps",
    "preview",
    "process_log_files",
    "read_report_csv",
    "rejected_lines",
    "scan_logs",
    "slowest_thread",
    "summarize",
    "thread_gaps",
    "thread_totals",
    "with_next_timestamp",
    "write_report_csv",
]
