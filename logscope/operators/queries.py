"""Queries that apply the operators to the tables in a directory; see `logscope.sources.tables`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when

from logscope.functions import messages
from logscope.operators import findings, parsing, timing, uploads
from logscope.operators.counting import deduplicate_lines
from logscope.sources.tables import LINE_KEY, read_entries, read_lines, read_table
from logscope.workspace import new_shared_path, write_table


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each line's kind and the entry that it belongs to."""
    return parsing.classify_lines(read_lines(spark, tables_dir))


def parse_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each valid header line into its nine text fields."""
    return parsing.parse_headers(parsing.distinct_lines(read_lines(spark, tables_dir)))


def assemble_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry, with its stack trace or other continuation lines appended to its header."""
    return parsing.assemble_entries(read_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed header lines to a quarantine table and return its contents."""
    rejects = parsing.rejected_lines(
        parsing.distinct_lines(read_lines(spark, tables_dir))
    )
    return write_table(rejects, new_shared_path(spark, "quarantine"))


def drop_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's lines, starting at its first valid header."""
    return parsing.distinct_lines(parsing.drop_preamble(read_lines(spark, tables_dir)))


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines that contain double quotes, both raw and normalized for message comparison."""
    quoted = read_lines(spark, tables_dir).filter(col("line_text").contains('"'))
    return deduplicate_lines(quoted, "line_text").withColumn(
        "unquoted", messages.strip_quotes("line_text")
    )


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the physical lines in each file."""
    return findings.line_count(read_lines(spark, tables_dir))


def summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each collected log's line count and three findings, without writing reports."""
    return findings.summarize(read_lines(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's raw and parsed timestamp."""
    parsed = timing.parse_timestamps(
        deduplicate_lines(read_entries(spark, tables_dir), "ts_text")
    )
    return parsed.select(
        *LINE_KEY, "ts_text", timestamp_millis("time_ms").alias("entry_time")
    )


def with_next_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry with the timestamp and line number of the next entry on its thread."""
    timeline_df = timing.timeline(read_entries(spark, tables_dir))
    return timing.with_next_timestamp(timeline_df, next_line="line_number").select(
        *LINE_KEY,
        "thread",
        timestamp_millis("next_ms").alias("next_time"),
        when(col("next_ms").isNotNull(), col("next_line")).alias("next_line"),
    )


def thread_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time from each entry to the next one on its thread."""
    return timing.thread_gaps(read_entries(spark, tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each archived entry with its gap, using the CSV report schema."""
    return timing.gap_report(read_entries(spark, tables_dir))


def preview_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first 20 entries with their next timestamps, as a sanity check for a run."""
    return timing.preview(read_entries(spark, tables_dir))


def thread_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total time per log and thread."""
    return findings.thread_totals(read_entries(spark, tables_dir))


def slowest_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the thread with the highest total time in each log."""
    return findings.slowest_thread(read_entries(spark, tables_dir))


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each message per log."""
    return findings.message_counts(read_entries(spark, tables_dir))


def most_frequent_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each log's most frequent message and its frequency across all logs."""
    return findings.most_frequent_message(read_entries(spark, tables_dir))


def longest_stall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the line with the longest thread stall in each log."""
    return findings.longest_stall(read_entries(spark, tables_dir))


def redundant_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify uploads that are a duplicate or a prefix of another upload."""
    return uploads.redundant_uploads(read_table(spark, tables_dir, "log_uploads"))
