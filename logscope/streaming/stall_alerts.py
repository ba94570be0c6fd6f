"""Alert on stalls in active threads, updating or retracting alerts as late entries fill gaps."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.times import IDLE_MS, SECOND_MS
from logscope.operators.joins import lookup_join
from logscope.operators.sessions import burst_period
from logscope.operators.timing import parse_timestamps, thread_ordering, with_gaps
from logscope.sources.store import Batch, Table, by_day
from logscope.sources.tables import LINE_KEY, THREAD_KEY
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

_ENTRY_SCHEMA = "file_name string, line_number bigint, thread string, class_name string, class_line string"

STALL_ALERTS = Table(
    "stall_alerts",
    f"{_ENTRY_SCHEMA}, stalled_at timestamp, resumed_line bigint, time_diff_ms bigint",
    key=LINE_KEY,
)
_TIMELINE = Table(
    "timeline", f"{_ENTRY_SCHEMA}, time_ms bigint", partition=by_day("time_ms")
)


def start_stall_alerts(
    entries: DataFrame,
    folder: str,
    every: str | None = None,
    min_gap_ms: int = 5 * SECOND_MS,
) -> StreamingQuery:
    """Maintain `STALL_ALERTS` with entries followed by a non-idle gap of at least `min_gap_ms`."""
    timestamped_entries = parse_timestamps(entries).filter("time_ms IS NOT NULL")
    return start_job(
        timestamped_entries,
        folder,
        functools.partial(_merge_stall_alerts, min_gap_ms),
        every,
    )


def _merge_stall_alerts(min_gap_ms: int, arrived: DataFrame, batch: Batch) -> None:
    """Recompute only the minutes around new entries, since a non-idle gap is at most a minute."""
    arrived = batch.write(_TIMELINE, arrived)
    period = burst_period()
    surrounding_periods = explode(
        array(period - IDLE_MS, period, period + IDLE_MS)
    ).alias("period")
    affected_keys = materialize(
        arrived.select(*THREAD_KEY, surrounding_periods).distinct(), "minutes"
    )
    day_partitions = _TIMELINE.partitions_of(
        affected_keys.selectExpr("period AS time_ms")
    )
    timeline = (
        batch.changes(_TIMELINE, partitions=day_partitions)
        .select("*", period)
        .transform(lookup_join, affected_keys, [*THREAD_KEY, "period"], "semi")
    )
    is_new = (F.min("_version") == batch.version).alias("is_new")
    entries = timeline.groupBy(*_TIMELINE.columns).agg(is_new)
    lead_columns = {"resumed_line": "line_number", "next_is_new": "is_new"}
    gap_ms = col("time_diff_ms")
    is_below_threshold = gap_ms < min_gap_ms
    alert_changes = (
        with_gaps(entries, thread_ordering(timeline), **lead_columns)
        .filter(gap_ms <= IDLE_MS)
        .filter(when(col("is_new"), ~is_below_threshold).otherwise(col("next_is_new")))
        .withColumn("stalled_at", timestamp_millis("time_ms"))
    )
    batch.write(STALL_ALERTS, alert_changes, deleted=is_below_threshold)
