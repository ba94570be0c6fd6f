"""Streaming rankings: the slowest thread per log and the most frequent messages per service."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.names import extract_service
from logscope.operators.findings import thread_spans
from logscope.operators.parsing import parse_headers
from logscope.operators.ranking import top_k
from logscope.sources.store import Batch, Table, by_bucket
from logscope.sources.tables import THREAD_KEY
from logscope.streaming.feeds import first_deliveries
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

_SPAN_SCHEMA = """
    file_name string, thread string, total_time_diff_ms bigint, first_time timestamp,
    last_time timestamp
"""
THREAD_TOTALS = Table(
    "thread_totals", _SPAN_SCHEMA, key=THREAD_KEY, partition=by_bucket("file_name")
)
SLOWEST_THREADS = Table(
    "slowest_threads", f"{_SPAN_SCHEMA}, ranked_threads bigint", key=["file_name"]
)
TOP_MESSAGES = Table(
    "top_messages",
    "service string, message_rank int, message string, message_count bigint",
    key=["service"],
)


def start_slowest_threads(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `SLOWEST_THREADS` directly from raw lines.

    State is one small row per thread and is unaffected by out-of-order or duplicate lines.
    """
    return start_job(thread_spans(parse_headers(lines)), folder, _merge_threads, every)


def start_top_messages(
    entries: DataFrame, folder: str, every: str | None = None, k: int = 10
) -> StreamingQuery:
    """Maintain each service's `k` most frequent messages in `TOP_MESSAGES`, with exact counts."""
    message_counts = (
        first_deliveries(entries, "message")
        .groupBy(extract_service(), "message")
        .agg(count("*").alias("message_count"))
    )
    return start_job(
        message_counts, folder, functools.partial(_merge_messages, k), every
    )


def _merge_threads(updated: DataFrame, batch: Batch) -> None:
    total_ms = col("total_time_diff_ms")
    updated = batch.write(THREAD_TOTALS, updated.filter(total_ms.isNotNull()))
    slowest = F.min(struct(-total_ms, "thread", total_ms, "first_time", "last_time"))
    slowest_per_file = (
        batch.read(THREAD_TOTALS, matching=updated.select("file_name"))
        .groupBy("file_name")
        .agg(slowest.alias("slowest"), count("*").alias("ranked_threads"))
    )
    batch.write(SLOWEST_THREADS, slowest_per_file.select("*", "slowest.*"))


def _merge_messages(k: int, updated: DataFrame, batch: Batch) -> None:
    """Re-rank the stored top k with the updated messages, which suffices as counts only grow."""
    sort_keys = [-col("message_count"), "message"]
    batch_top_k = materialize(top_k(updated, ["service"], sort_keys, k), "challengers")
    candidates = (
        batch.read(TOP_MESSAGES, matching=batch_top_k.select("service"))
        .drop("message_rank")
        .unionByName(batch_top_k)
        .groupBy("service", "message")
        .agg(F.max("message_count").alias("message_count"))
    )
    rank = row_number().over(Window.partitionBy("service").orderBy(*sort_keys))
    ranked = candidates.withColumn("message_rank", rank)
    batch.write(TOP_MESSAGES, ranked.filter(col("message_rank") <= k))
