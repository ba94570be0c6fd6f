"""Sessionization: find periods of activity separated by pauses, such as a thread's bursts of work.

Rows are first aggregated into *spans*, one per group and period, with a period no longer than the
session timeout. No session can end inside a span, so only the spans need to be sorted, and their
number per group is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, when

from logscope.functions.times import IDLE_MS, period_start
from logscope.sources.tables import THREAD_KEY


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_pause_ms: int
) -> DataFrame:
    """Assign non-overlapping spans, which run from `first_ms` to `last_ms`, to sessions.

    Adds `session_number` (1-based within the group), `session_start_ms`, and `pause_ms`, the time
    since the previous span of the same session.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    pause = col("first_ms") - lag("last_ms").over(window)
    is_session_start = col("pause_ms").isNull()
    return spans.withColumn("pause_ms", when(pause <= max_pause_ms, pause)).withColumns(
        {
            "session_number": count_if(is_session_start).over(running_window),
            "session_start_ms": F.max(when(is_session_start, col("first_ms"))).over(
                running_window
            ),
        }
    )


def burst_period() -> Column:
    """Return the `time_ms` bucket that `burst_spans` groups entries by."""
    return period_start(col("time_ms"), IDLE_MS).alias("period")


def burst_spans(timeline_df: DataFrame) -> DataFrame:
    """Return one span per thread and `burst_period`, sessionized into bursts. Ignores duplicates."""
    spans = timeline_df.groupBy(*THREAD_KEY, burst_period()).agg(
        F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms")
    )
    return sessionize_spans(
        spans.filter("first_ms IS NOT NULL"), THREAD_KEY, ["period"], IDLE_MS
    )
