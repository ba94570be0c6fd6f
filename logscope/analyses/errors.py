"""Error analyses: root causes, stack traces, spikes and precursors."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from logscope.functions.levels import is_error
from logscope.functions.messages import exception_chain, stack_frames
from logscope.functions.names import null_if_empty, extract_service
from logscope.functions.times import HOUR_MS, IDLE_MS, parse_millis, period_start
from logscope.operators.counting import (
    deduplicate_lines,
    global_aggregate,
    sum_where,
    partial_distinct_counts,
)
from logscope.operators.joins import with_group_totals
from logscope.operators.ordering import with_bounded_window
from logscope.operators.similarity import similar_groups
from logscope.operators.timing import parse_timestamps, thread_ordering, timeline
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY
from logscope.workspace import materialize


def exception_root_causes(entries: DataFrame) -> DataFrame:
    """Group each service's stack traces by the exception thrown and by its root cause."""
    chain = col("chain")
    traces = parse_timestamps(entries.filter(col("message").contains("\n")))
    return (
        deduplicate_lines(
            traces, "time_ms", "account_id", exception_chain().alias("chain")
        )
        .filter(size(chain) > 0)
        .groupBy(
            extract_service(),
            element_at(chain, 1).alias("thrown_type"),
            element_at(chain, -1).alias("root_type"),
        )
        .agg(
            count("*").alias("entries"),
            count_distinct(null_if_empty("account_id")).alias("accounts"),
            F.max(size(chain)).cast("bigint").alias("max_chain"),
            timestamp_millis(F.min("time_ms")).alias("first_seen"),
            timestamp_millis(F.max("time_ms")).alias("last_seen"),
        )
    )


def hot_stack_frames(entries: DataFrame) -> DataFrame:
    """Count how often each method appears in error stack traces, overall and as the top frame."""
    frames = deduplicate_lines(
        entries.filter(is_error()), stack_frames().alias("frames")
    )
    return (
        frames.select(*LINE_KEY, posexplode("frames").alias("depth", "frame"))
        .groupBy(*LINE_KEY, "frame")
        .agg(count("*").alias("occurrences"), F.min("depth").alias("depth"))
        .groupBy("frame")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("entries"),
            count_distinct("file_name").alias("files"),
            count_if(col("depth") == 0).alias("top_entries"),
        )
    )


def stack_trace_families(
    entries: DataFrame, min_similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Cluster near-duplicate error stack traces so that each fault is reported as one issue.

    A trace's `signature` is its set of frames. Two traces are linked if their Jaccard similarity is
    at least `min_similarity`; a family is a connected component of the resulting graph.
    """
    signature = array_join(array_sort(array_distinct(stack_frames())), " ")
    traces = materialize(
        partial_distinct_counts(
            entries.filter(is_error()), signature.alias("signature")
        )
        .filter("signature <> ''")
        .groupBy("signature")
        .agg(F.sum("entries").alias("entries"))
        .withColumn("id", monotonically_increasing_id()),
        "traces",
    )
    frame_sets = traces.select("id", split("signature", " ").alias("items"))
    clustered = materialize(
        traces.join(similar_groups(frame_sets, min_similarity), "id"), "families"
    )
    return with_group_totals(
        clustered,
        ["component"],
        family=F.min("signature"),
        family_traces=count("*"),
        family_entries=F.sum("entries"),
    ).drop("component", "id")


def error_spikes(
    entries: DataFrame, baseline_hours: int = 24, min_errors: int = 5, factor: int = 3
) -> DataFrame:
    """Compare each service's hourly error count with its mean over the preceding `baseline_hours`.

    An hour is a `spike` if its count is at least `min_errors` and exceeds `factor` times that mean.
    """
    hour = period_start(parse_millis("ts_text"), HOUR_MS).alias("hour")
    baseline_window = (
        Window.partitionBy("service")
        .orderBy("hour")
        .rangeBetween(-baseline_hours * HOUR_MS, -1)
    )
    errors = col("errors")
    prior_errors = col("earlier_errors")
    return (
        partial_distinct_counts(entries, hour, is_error())
        .groupBy(extract_service(), "hour")
        .agg(
            F.sum("entries").alias("entries"),
            sum_where(col("is_error")).alias("errors"),
        )
        .withColumn("earlier_errors", zeroifnull(F.sum(errors).over(baseline_window)))
        .filter("hour IS NOT NULL")
        .select(
            "service",
            timestamp_millis("hour").alias("hour_start"),
            "entries",
            errors,
            (prior_errors / baseline_hours).alias("baseline"),
            (
                (errors >= min_errors)
                & (errors * baseline_hours > prior_errors * factor)
            ).alias("spike"),
        )
    )


def error_precursors(entries: DataFrame, lookahead: int = 5) -> DataFrame:
    """Compute how often each call site is followed by an error on the same thread.

    The error must occur within `lookahead` entries and one minute. `lift` is the ratio of that rate
    to the baseline rate over all non-error entries.
    """
    events = timeline(entries, *CALL_SITE_KEY, is_error())
    time_ms = col("time_ms")
    next_error_ms = F.min(when(col("is_error"), time_ms))
    site_stats = materialize(
        with_bounded_window(
            events,
            thread_ordering(events),
            lambda window: {
                "error_ms": next_error_ms.over(window.rowsBetween(1, lookahead))
            },
            lookahead,
        )
        .filter(time_ms.isNotNull() & ~col("is_error"))
        .groupBy(*CALL_SITE_KEY)
        .agg(
            count("*").alias("entries"),
            count_if(col("error_ms") - time_ms <= IDLE_MS).alias("before_error"),
        ),
        "sites",
    )
    rate = col("before_error") / col("entries")
    baseline_rate = global_aggregate(
        site_stats, F.sum("before_error") / F.sum("entries")
    )
    return site_stats.withColumns(
        {"error_rate": rate, "lift": try_divide(rate, baseline_rate)}
    )
