"""Alert on task timeouts, retracting an alert if a late event shows the task ended in time."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from logscope.analyses.tasks import task_events
from logscope.functions.times import MINUTE_MS, SECOND_MS
from logscope.operators.joins import asof_join
from logscope.operators.ordering import Running
from logscope.sources.store import Batch, Table, by_bucket
from logscope.sources.tables import LINE_KEY
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

_TASK_ENTRY_SCHEMA = (
    "file_name string, line_number bigint, task_id string, thread string"
)

TASK_TIMEOUTS = Table(
    "task_timeouts",
    f"{_TASK_ENTRY_SCHEMA}, began_at timestamp, ended_at timestamp",
    key=LINE_KEY,
    partition=by_bucket("task_id"),
)
_EVENTS = Table(
    "events",
    f"{_TASK_ENTRY_SCHEMA}, time_ms bigint, status string",
    partition=by_bucket("task_id"),
)


def start_task_timeouts(
    entries: DataFrame,
    folder: str,
    every: str | None = None,
    limit_ms: int = 30 * SECOND_MS,
) -> StreamingQuery:
    """Maintain `TASK_TIMEOUTS` with begin events that have no matching end within `limit_ms`.

    `ended_at` is the time of the first end event after the limit, or null if none has arrived.
    """
    return start_job(
        task_events(entries), folder, functools.partial(_merge_batch, limit_ms), every
    )


def _merge_batch(limit_ms: int, arrived: DataFrame, batch: Batch) -> None:
    """Evaluate new begin events and re-evaluate existing alerts for tasks with a new end event.

    A new end event can only shorten a task's duration, so each task bucket is read only from its
    earliest new event onward.
    """
    arrived = batch.write(_EVENTS, arrived, order=["time_ms"])
    time_ms = col("time_ms")
    is_end = col("status").isNotNull()
    buckets = _EVENTS.partitions_of(arrived)
    is_recent = _EVENTS.since(arrived, "time_ms", time_ms)

    ended_task_ids = arrived.filter(is_end).select("task_id")
    existing_alerts = batch.read(
        TASK_TIMEOUTS, matching=ended_task_ids, partitions=buckets
    )
    begin_events = (
        arrived.filter(~is_end)
        .withColumn("began_at", timestamp_millis(time_ms))
        .unionByName(
            existing_alerts.withColumn("standing", lit(True)), allowMissingColumns=True
        )
        .groupBy(*LINE_KEY, "task_id", "thread", "began_at")
        .agg(F.max("ended_at").alias("known_end"), F.max("standing").alias("standing"))
    )
    # Negate timestamps so the backward as-of join matches end events at or after each begin event.
    end_events = batch.read(
        _EVENTS, where=is_end & is_recent, partitions=buckets
    ).withColumn("at", -time_ms)
    task_runs = asof_join(
        materialize(begin_events, "begins").withColumn("at", -unix_millis("began_at")),
        end_events,
        ["task_id"],
        "at",
        10 * MINUTE_MS,
        next_end=Running.min(timestamp_millis(time_ms)),
    ).withColumn("ended_at", least("known_end", "next_end"))

    duration_ms = unix_millis("ended_at") - unix_millis("began_at")
    is_within_limit = coalesce(duration_ms <= limit_ms, lit(False))
    batch.write(
        TASK_TIMEOUTS,
        task_runs.filter(~is_within_limit | col("standing")),
        deleted=is_within_limit,
    )
