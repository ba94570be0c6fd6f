"""Backfill each streaming job from a directory of tables and return its final output table."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logscope.sources.store import Store, Table
from logscope.sources.tables import read_table
from logscope.streaming.account_sessions import SESSIONS, start_account_sessions
from logscope.streaming.assembly import ENTRIES, start_entry_assembly
from logscope.streaming.error_rates import ERROR_RATES, start_error_rates
from logscope.streaming.feeds import replay
from logscope.streaming.leaderboards import (
    SLOWEST_THREADS,
    TOP_MESSAGES,
    start_slowest_threads,
    start_top_messages,
)
from logscope.streaming.stall_alerts import STALL_ALERTS, start_stall_alerts
from logscope.streaming.task_timeouts import TASK_TIMEOUTS, start_task_timeouts
from logscope.streaming.upload_summaries import SUMMARIES, start_upload_summaries
from logscope.workspace import new_shared_path


def stream_assemble_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the entries assembled from the stream of log lines."""
    return _backfill(
        start_entry_assembly, replay(spark, tables_dir, "log_lines"), ENTRIES
    )


def stream_upload_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the findings for every version of each uploaded file."""
    return _backfill(
        start_upload_summaries, replay(spark, tables_dir, "log_uploads"), SUMMARIES
    )


def stream_slowest_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the slowest thread in each streamed log."""
    return _backfill(
        start_slowest_threads, replay(spark, tables_dir, "log_lines"), SLOWEST_THREADS
    )


def stream_top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most frequent messages per service."""
    return _backfill(
        start_top_messages, replay(spark, tables_dir, "log_entries"), TOP_MESSAGES
    )


def stream_stall_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stall alerts for active threads, excluding alerts retracted by late entries."""
    return _backfill(
        start_stall_alerts, replay(spark, tables_dir, "log_entries"), STALL_ALERTS
    )


def stream_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-service error rates over sliding five-minute windows."""
    return _backfill(
        start_error_rates, replay(spark, tables_dir, "log_entries"), ERROR_RATES
    )


def stream_account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's sessions across threads and services."""
    zone_offsets = read_table(spark, tables_dir, "zone_offsets")
    start = functools.partial(start_account_sessions, zone_offsets=zone_offsets)
    return _backfill(start, replay(spark, tables_dir, "log_entries"), SESSIONS)


def stream_task_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tasks that did not end within 30 seconds of starting."""
    return _backfill(
        start_task_timeouts, replay(spark, tables_dir, "log_entries"), TASK_TIMEOUTS
    )


def _backfill(
    start: Callable[[DataFrame, str], StreamingQuery],
    stream: DataFrame,
    output_table: Table,
) -> DataFrame:
    output_dir = new_shared_path(stream.sparkSession, output_table.name)
    start(stream, output_dir).awaitTermination()
    return Store(stream.sparkSession, output_dir).read(output_table)
