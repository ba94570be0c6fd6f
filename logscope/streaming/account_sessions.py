"""Sessionize account activity across threads and services, using timezone-corrected event time.

Streaming state holds one aggregate row per account, file and period. Each batch re-sessionizes the
aggregates around the updated periods, so even a continuously active account is never reprocessed
entry by entry.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.levels import is_error
from logscope.functions.times import MINUTE_MS, period_start
from logscope.operators.joins import lookup_join
from logscope.operators.sessions import sessionize_spans
from logscope.operators.timing import parse_true_times
from logscope.sources.store import Batch, Table, by_bucket, by_day
from logscope.streaming.feeds import first_deliveries
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

SESSIONS = Table(
    "sessions",
    """
    account_id string, started_at timestamp, ended_at timestamp, entries bigint, errors bigint,
    files bigint
    """,
    key=["account_id", "started_at"],
    partition=by_bucket("account_id"),
)
_ACTIVITY = Table(
    "activity",
    """
    account_id string, period bigint, file_name string, first_ms bigint, last_ms bigint,
    entries bigint, errors bigint
    """,
    key=["account_id", "period", "file_name"],
    partition=by_day("period"),
)
_SPAN_KEY = ["account_id", "period"]


def start_account_sessions(
    entries: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    zone_offsets: DataFrame,
    max_pause_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain `SESSIONS`. A late entry that bridges two sessions merges them into one."""
    activity = (
        parse_true_times(entries.filter(col("account_id") != ""), zone_offsets)
        .filter("time_ms IS NOT NULL")
        .transform(first_deliveries, "account_id", "time_ms", is_error())
        .withColumn("period", period_start(col("time_ms"), max_pause_ms))
        .groupBy(*_ACTIVITY.key)
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
        )
    )
    return start_job(
        activity, folder, functools.partial(_merge_sessions, max_pause_ms), every
    )


def _merge_sessions(max_pause_ms: int, updated: DataFrame, batch: Batch) -> None:
    updated = batch.write(_ACTIVITY, updated)
    time_bounds = updated.groupBy(
        "account_id", expr(_ACTIVITY.partition).alias("day")
    ).agg(
        timestamp_millis(F.min("first_ms") - max_pause_ms).alias("earliest"),
        timestamp_millis(F.max("last_ms") + max_pause_ms).alias("latest"),
    )
    time_bounds = materialize(time_bounds, "accounts")
    is_recent = SESSIONS.since(time_bounds, "ended_at", col("earliest"))
    stale_sessions = materialize(
        batch.read(
            SESSIONS, where=is_recent, partitions=SESSIONS.partitions_of(time_bounds)
        )
        .transform(lookup_join, time_bounds, ["account_id"])
        .filter("ended_at >= earliest AND started_at <= latest")
        .select(*SESSIONS.columns)
        .distinct(),
        "sessions",
    )

    first_period = period_start(unix_millis("started_at"), max_pause_ms)
    periods = sequence(first_period, unix_millis("ended_at"), lit(max_pause_ms))
    affected_keys = updated.select(*_SPAN_KEY).union(
        stale_sessions.select("account_id", explode(periods))
    )
    activity = batch.read(_ACTIVITY, matching=affected_keys)
    batch.rewrite(
        SESSIONS,
        stale_sessions,
        _build_sessions(materialize(activity, "activity"), max_pause_ms),
    )


def _build_sessions(activity: DataFrame, max_pause_ms: int) -> DataFrame:
    spans = activity.groupBy(*_SPAN_KEY).agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    session_starts = sessionize_spans(spans, ["account_id"], ["period"], max_pause_ms)
    return (
        activity.join(session_starts.select(*_SPAN_KEY, "session_start_ms"), _SPAN_KEY)
        .groupBy("account_id", timestamp_millis("session_start_ms").alias("started_at"))
        .agg(
            timestamp_millis(F.max("last_ms")).alias("ended_at"),
            F.sum("entries").alias("entries"),
            F.sum("errors").alias("errors"),
            count_distinct("file_name").alias("files"),
        )
    )
