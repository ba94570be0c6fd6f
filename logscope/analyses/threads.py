"""Thread activity analyses: bursts, busy time, pool load and concurrency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    timestamp_millis,
    try_divide,
    when,
    xxhash64,
)

from logscope.functions.levels import is_error
from logscope.functions.names import extract_thread_pool, extract_service
from logscope.functions.times import HOUR_MS, IDLE_MS, period_start
from logscope.operators.counting import sum_where, sum_columns
from logscope.operators.joins import lookup_join, with_group_totals
from logscope.operators.ordering import Running, instant_ordering, with_running_totals
from logscope.operators.ranking import with_rank
from logscope.operators.sessions import burst_spans, sessionize_spans
from logscope.operators.timing import (
    parse_timestamps,
    thread_ordering,
    timeline,
    join_entry_fields,
    with_gaps,
    working_gaps,
)
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY, THREAD_KEY
from logscope.workspace import materialize


def thread_bursts(entries: DataFrame) -> DataFrame:
    """Sessionize each thread's timeline into bursts, splitting on idle gaps of over a minute."""
    timed_entries = timeline(entries, is_error())
    ordering = thread_ordering(timed_entries)
    time_ms = col("time_ms")
    spans = (
        ordering.cut(timed_entries)
        .withColumn("gap", time_ms - lag(time_ms).over(ordering.within_slice()))
        .groupBy(*ordering.slice_key)
        .agg(
            F.min(time_ms).alias("first_ms"),
            F.max(time_ms).alias("last_ms"),
            F.min(when(col("gap").isNull(), col("line_number"))).alias("first_line"),
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
            F.max("gap").alias("longest_gap_ms"),
        )
        .filter("first_ms IS NOT NULL")
    )
    return (
        sessionize_spans(spans, THREAD_KEY, ordering.slice_columns, IDLE_MS)
        .groupBy(*THREAD_KEY, col("session_number").alias("burst_number"))
        .agg(
            timestamp_millis(F.min("first_ms")).alias("started_at"),
            timestamp_millis(F.max("last_ms")).alias("ended_at"),
            (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
            F.min(when(col("pause_ms").isNull(), col("first_line"))).alias(
                "first_line"
            ),
            F.sum("entries").alias("entries"),
            F.sum("errors").alias("errors"),
            F.max(greatest("longest_gap_ms", "pause_ms")).alias("longest_gap_ms"),
        )
    )


def thread_busy_time(entries: DataFrame) -> DataFrame:
    """Rank each file's threads by busy time and by lifetime.

    A mostly idle thread can have a long lifetime without being a bottleneck.
    """
    gap = col("time_diff_ms")
    busy = col("busy_ms")
    idle = col("idle_ms")
    thread_totals = materialize(
        with_gaps(timeline(entries))
        .filter(gap.isNotNull())
        .groupBy(*THREAD_KEY)
        .agg(
            sum_where(gap <= IDLE_MS, "time_diff_ms").alias("busy_ms"),
            sum_where(gap > IDLE_MS, "time_diff_ms").alias("idle_ms"),
        ),
        "threads",
    )
    # Unpivot busy time and lifetime into rows so both metrics are ranked in a single pass.
    metrics = thread_totals.select(
        "*", posexplode(array(busy, busy + idle)).alias("contest", "ms")
    )
    ranks = (
        with_rank(metrics, ["file_name", "contest"], [-col("ms"), "thread"], "rank")
        .groupBy(*thread_totals.columns)
        .agg(
            sum_where(col("contest") == 0, "rank").alias("busy_rank"),
            sum_where(col("contest") == 1, "rank").alias("total_rank"),
        )
    )
    file_totals = thread_totals.groupBy("file_name").agg(
        F.sum(busy).alias("file_busy_ms")
    )
    return lookup_join(ranks, file_totals, ["file_name"]).select(
        *thread_totals.columns,
        try_divide(busy, "file_busy_ms").alias("busy_share"),
        "busy_rank",
        "total_rank",
    )


def thread_pool_load(entries: DataFrame) -> DataFrame:
    """Compute busy time, busy thread count and max per-thread time by service, pool and hour."""
    start = col("time_ms")
    end = col("next_ms")
    hour = col("hour")
    hours = sequence(period_start(start, HOUR_MS), end - 1, lit(HOUR_MS))
    return (
        working_gaps(entries)
        .filter("time_diff_ms > 0")
        .withColumn("hour", explode(hours))
        .groupBy(*THREAD_KEY, hour)
        .agg(F.sum(least(end, hour + HOUR_MS) - greatest(start, hour)).alias("busy_ms"))
        .groupBy(
            extract_service(),
            extract_thread_pool(),
            timestamp_millis(hour).alias("hour_start"),
        )
        .agg(
            F.sum("busy_ms").alias("busy_ms"),
            count("*").alias("busy_threads"),
            F.max("busy_ms").alias("busiest_thread_ms"),
        )
    )


def peak_concurrency(entries: DataFrame) -> DataFrame:
    """Compute each file's peak concurrency and the time with at least one or two active threads.

    A sweep line over burst start and end times tracks the number of active threads.
    """
    sweep_events = (
        burst_spans(parse_timestamps(entries))
        .groupBy(*THREAD_KEY, "session_start_ms")
        .agg(F.max("last_ms").alias("end_ms"))
        .selectExpr("file_name", "stack(2, session_start_ms, 1, 0, end_ms, 0, 1)")
        .toDF("file_name", "time_ms", "starts", "ends")
        .groupBy("file_name", "time_ms")
        .agg(*sum_columns("starts", "ends"))
    )
    delta = col("starts") - col("ends")
    running_counts = with_running_totals(
        sweep_events, instant_ordering("file_name"), after=Running.sum(delta)
    )
    count_after = col("after")
    active_count = col("after") + col("ends")

    def sum_active_time(min_threads: int) -> Column:
        """Return the total time with at least `min_threads` active threads.

        Adds the timestamps where the count drops below the threshold and subtracts those where
        it reaches the threshold.
        """
        sign = (count_after - delta >= min_threads).cast("int") - (
            count_after >= min_threads
        ).cast("int")
        return F.sum((col("time_ms") * sign).cast("decimal(20, 0)")).cast("bigint")

    return running_counts.groupBy("file_name").agg(
        F.max(active_count).alias("peak_threads"),
        timestamp_millis(F.min(struct(-active_count, "time_ms"))["time_ms"]).alias(
            "peak_at"
        ),
        sum_active_time(1).alias("active_ms"),
        sum_active_time(2).alias("parallel_ms"),
    )


def silent_threads(entries: DataFrame, min_gaps: int = 5, factor: int = 3) -> DataFrame:
    """Return the last entry of each thread that stopped logging while its process kept running.

    Gap analysis misses these threads because there is no next entry. A thread must have at least
    `min_gaps` gaps and be inactive for longer than both a minute and `factor` times its longest gap.
    """
    is_last = col("time_ms").isNotNull() & col("next_ms").isNull()
    thread_stats = materialize(
        with_gaps(timeline(entries))
        .groupBy(*THREAD_KEY)
        .agg(
            count("time_diff_ms").alias("gaps"),
            F.max("time_diff_ms").alias("longest_gap_ms"),
            F.max("time_ms").alias("last_ms"),
            F.max(when(is_last, col("line_number"))).alias("line_number"),
        ),
        "threads",
    )
    inactive_threads = (
        with_group_totals(thread_stats, ["file_name"], file_last_ms=F.max("last_ms"))
        .filter(col("gaps") >= min_gaps)
        .withColumn("silent_ms", col("file_last_ms") - col("last_ms"))
        .filter(
            col("silent_ms") > greatest(lit(IDLE_MS), factor * col("longest_gap_ms"))
        )
    )
    return join_entry_fields(
        inactive_threads, entries, *CALL_SITE_KEY, "message"
    ).select(
        *THREAD_KEY,
        "silent_ms",
        "longest_gap_ms",
        col("line_number").alias("last_line"),
        timestamp_millis("last_ms").alias("last_time"),
        *CALL_SITE_KEY,
        "message",
    )


def sample_thread_timelines(
    entries: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample threads deterministically, keeping all their entries so that gaps remain accurate.

    The filter depends only on a hash of the file, thread name and `seed`, and runs at scan time.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*THREAD_KEY, lit(seed)), 11) / 2.0**53
    return with_gaps(
        timeline(entries.filter(normalized_hash < fraction), "ts_text", "message")
    ).select(*LINE_KEY, "thread", "ts_text", "message", "time_diff_ms")
