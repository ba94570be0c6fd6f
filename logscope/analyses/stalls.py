"""Stall analyses: surrounding entries, concurrent thread activity and process-wide pauses."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lead,
    lit,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from logscope.functions.levels import ALERT_LEVELS, is_error
from logscope.functions.times import MINUTE_MS, SECOND_MS, working_gap
from logscope.operators.findings import longest_gaps
from logscope.operators.joins import asof_join, lookup_join
from logscope.operators.ordering import Running, instant_ordering, with_running_totals
from logscope.operators.ranking import top_k
from logscope.operators.timing import gap_report, timeline, join_entry_fields, with_gaps
from logscope.sources.tables import LINE_KEY, THREAD_KEY
from logscope.workspace import materialize


def stalled_alerts(entries: DataFrame, min_gap_ms: int = SECOND_MS) -> DataFrame:
    """Query the SQL report view for warnings and errors followed by a thread stall."""
    spark = entries.sparkSession
    view_name = f"gap_report_{uuid.uuid4().hex}"
    gap_report(entries, view_name)
    try:
        return spark.sql(
            """
            SELECT * FROM IDENTIFIER(:view)
            WHERE array_contains(:levels, log_level) AND time_diff_ms >= :min_gap_ms
            """,
            args={
                "view": view_name,
                "levels": lit(list(ALERT_LEVELS)),
                "min_gap_ms": min_gap_ms,
            },
        )
    finally:
        spark.catalog.dropTempView(view_name)


def stall_context(entries: DataFrame, context_size: int = 5) -> DataFrame:
    """Return each file's longest stall with `context_size` same-thread entries on each side.

    `step` is an entry's offset from the stall.
    """
    sort_key = struct("time_ms", "line_number")
    stalls = longest_gaps(with_gaps(timeline(entries))).select(
        *THREAD_KEY, sort_key.alias("stall")
    )
    stalled_threads = lookup_join(entries, materialize(stalls, "stalls"), THREAD_KEY)

    # Take one extra row per side: the preceding side includes the stall itself, and the following
    # side needs a lookahead row to compute the gap of the last returned entry.
    side = col("side")
    candidates = (
        timeline(stalled_threads, "stall").filter("time_ms IS NOT NULL").distinct()
    )
    candidates = candidates.withColumn(
        "side", when(sort_key > col("stall"), 1).otherwise(-1)
    )
    proximity_order = [side * col("time_ms"), side * col("line_number")]
    nearest_entries = top_k(
        candidates, ["file_name", "side"], proximity_order, context_size + 1
    )

    # These window partitions are small, since only a few rows per file remain after top_k.
    file_window = Window.partitionBy("file_name").orderBy("time_ms", "line_number")
    stall_row_number = count_if(side == -1).over(Window.partitionBy("file_name"))
    steps = nearest_entries.select(
        *LINE_KEY,
        (row_number().over(file_window) - stall_row_number).cast("int").alias("step"),
        "thread",
        timestamp_millis("time_ms").alias("entry_time"),
        (lead("time_ms").over(file_window) - col("time_ms")).alias("time_diff_ms"),
    )
    return join_entry_fields(
        steps.filter(col("step") <= context_size), entries, "log_level", "message"
    ).select(
        "file_name",
        "step",
        "line_number",
        "thread",
        "entry_time",
        "time_diff_ms",
        "log_level",
        "message",
    )


def stall_bystanders(entries: DataFrame, min_gap_ms: int = 5 * SECOND_MS) -> DataFrame:
    """Summarize what other threads in the same file logged during each stall, excluding endpoints.

    This distinguishes a single blocked thread from an idle or hung process. The stalled thread
    logs nothing in the interval, so the counts are differences between the file's running totals
    at the two endpoints. This avoids a range join between stalls and entries.
    """
    gaps = materialize(with_gaps(timeline(entries, is_error())), "gaps")
    # `sign` determines whether the running totals at that endpoint are added or subtracted.
    endpoints = gaps.filter(col("time_diff_ms") >= max(min_gap_ms, 1)).selectExpr(
        *LINE_KEY,
        "thread",
        "time_diff_ms",
        "stack(2, time_ms, -1, next_ms - 1, 1) AS (time_ms, sign)",
    )
    running_totals = asof_join(
        endpoints,
        gaps.filter("time_ms IS NOT NULL"),
        ["file_name"],
        "time_ms",
        10 * MINUTE_MS,
        entries=Running.sum(lit(1)),
        errors=Running.sum(col("is_error").cast("int")),
        latest=Running.max(struct("time_ms", "line_number")),
    )
    other_entry_count = F.sum(col("sign") * col("entries"))
    return running_totals.groupBy(*LINE_KEY, "thread", "time_diff_ms").agg(
        other_entry_count.alias("other_entries"),
        F.sum(col("sign") * col("errors")).alias("other_errors"),
        when(other_entry_count > 0, F.max("latest")["line_number"]).alias(
            "last_other_line"
        ),
    )


def process_pauses(
    entries: DataFrame, min_pause_ms: int = 2 * SECOND_MS, min_threads: int = 2
) -> DataFrame:
    """Find intervals where a file has no entries despite several active threads, as in a GC pause.

    A sweep line over each file's timestamps tracks the number of open working gaps.
    """
    time_ms = col("time_ms")
    gap_start_flag = when(working_gap() > 0, 1).otherwise(0)
    sweep_events = (
        with_gaps(timeline(entries))
        .withColumn("opens", gap_start_flag)
        .selectExpr(
            "file_name",
            "stack(2, time_ms, opens, next_ms, -opens) AS (time_ms, change)",
        )
        .filter(time_ms.isNotNull())
        .groupBy("file_name", time_ms)
        .agg(F.sum("change").alias("change"))
    )
    return (
        with_running_totals(
            sweep_events,
            instant_ordering("file_name"),
            include_own=False,
            held_threads=Running.sum("change"),
            paused_ms=Running.max(time_ms),
        )
        .select(
            "file_name",
            timestamp_millis("paused_ms").alias("paused_at"),
            timestamp_millis(time_ms).alias("resumed_at"),
            (time_ms - col("paused_ms")).alias("pause_ms"),
            "held_threads",
        )
        .filter(
            (col("pause_ms") >= min_pause_ms) & (col("held_threads") >= min_threads)
        )
    )
