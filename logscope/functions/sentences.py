"""Formatting of a log's three summary findings as human-readable sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, when

# These templates are part of the output contract: downstream consumers match on the wording.
_SLOWEST_THREAD = (
    "Thread with maximum total time difference: %s with total time taken: %s ms"
)
_TOP_MESSAGE = "Log message printed maximum times: %s with count: %s"
_LONGEST_STALL = (
    "Maximum time a thread stopped at a line: %s with time difference: %s ms"
)


def finding_sentences() -> list[Column]:
    """Format each finding in a summary row as a sentence, or null if its metric is null."""
    sentences = {
        "max_thread_execution": _format_finding(
            _SLOWEST_THREAD, "slowest_thread", "total_time_diff_ms"
        ),
        "most_frequent_message": _format_finding(
            _TOP_MESSAGE, "top_message", "message_count"
        ),
        "max_thread_stop_time": _format_finding(
            _LONGEST_STALL, "stall_line", "stall_ms"
        ),
    }
    return [sentence.alias(name) for name, sentence in sentences.items()]


def _format_finding(template: str, subject_col: str, metric_col: str) -> Column:
    return when(
        col(metric_col).isNotNull(), format_string(template, subject_col, metric_col)
    )
