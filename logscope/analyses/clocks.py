"""Timestamp analyses: UTC normalization, out-of-order entries, delivery lag and clock skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from logscope.functions.bitmaps import line_bitmap_agg, bitmap_word_start
from logscope.functions.names import extract_service, unrotated_name
from logscope.functions.times import MINUTE_MS, period_start, utc_date
from logscope.operators.counting import (
    deduplicate_lines,
    percentile,
    sum_where,
    sum_columns,
)
from logscope.operators.joins import lookup_join
from logscope.operators.ordering import (
    Ordering,
    Running,
    line_ordering,
    time_ordering,
    with_running_totals,
)
from logscope.operators.ranking import with_rank
from logscope.operators.timing import (
    parse_true_times,
    thread_ordering,
    timeline,
    with_gaps,
)
from logscope.sources.tables import LINE_KEY
from logscope.workspace import materialize


def utc_timeline(entries: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """Merge each service's logs into one sequence ordered by UTC time, and compute gaps in UTC.

    A time zone change on a host does not create a false gap. Entries without a timestamp or a known
    time zone are kept, with a null sequence number.
    """
    events = parse_true_times(entries, zone_offsets).select(
        *LINE_KEY, "thread", "time_ms", extract_service()
    )
    service_ordering = time_ordering(events, ["service"], ties=["file_name"])
    numbered = with_running_totals(
        events.distinct(), service_ordering, position=Running.sum(lit(1))
    )
    return with_gaps(numbered, thread_ordering(events)).select(
        *LINE_KEY,
        "service",
        timestamp_millis("time_ms").alias("utc_time"),
        when(col("time_ms").isNotNull(), col("position")).alias("sequence_number"),
        col("time_diff_ms").alias("utc_gap_ms"),
    )


def out_of_order_entries(entries: DataFrame) -> DataFrame:
    """Return entries with an earlier timestamp than a preceding entry in the same file.

    These indicate delayed flushes or clocks set back. `within_thread` flags whether the entry's own
    thread had already logged a later timestamp.
    """
    time_ms = col("time_ms")
    with_running_max = with_running_totals(
        timeline(entries).distinct(),
        line_ordering("file_name"),
        file_latest=Running.max(time_ms),
        thread_latest=Running.max(time_ms, per=("thread",)),
    )
    return with_running_max.filter(time_ms < col("file_latest")).select(
        *LINE_KEY,
        timestamp_millis(time_ms).alias("entry_time"),
        timestamp_millis("file_latest").alias("latest_before"),
        (col("file_latest") - time_ms).alias("behind_ms"),
        (time_ms < col("thread_latest")).alias("within_thread"),
    )


def delivery_lag(
    entries: DataFrame, zone_offsets: DataFrame, late_threshold_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Summarize the lag from event time to collection time, per service and collection day.

    Percentiles are exact. The lag is null if the timestamp or time zone is unknown, and can be
    negative if the host's clock runs fast.
    """
    keys = ["service", "collected_day"]
    collected_ms = unix_millis("collected_at")
    lag = col("lag_ms")
    lags = deduplicate_lines(
        parse_true_times(entries, zone_offsets),
        utc_date(collected_ms).alias("collected_day"),
        (collected_ms - col("time_ms")).alias("lag_ms"),
    )
    frequency = count("*").alias("frequency")
    histogram = materialize(
        lags.groupBy(extract_service(), "collected_day", lag).agg(frequency), "lags"
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("entries"),
        sum_where(lag.isNull(), "frequency").alias("unknown_lags"),
        sum_where(lag > late_threshold_ms, "frequency").alias("late_entries"),
    )
    lag_ordering = Ordering(
        keys, ["lag_ms"], [coalesce(period_start(lag, MINUTE_MS), lit(2**62))]
    )
    return (
        with_running_totals(histogram, lag_ordering, position=Running.sum("frequency"))
        .transform(lookup_join, totals, keys)
        .withColumn("size", col("entries") - col("unknown_lags"))
        .groupBy(*totals.columns)
        .agg(
            percentile("lag_ms", 50).alias("p50_lag_ms"),
            percentile("lag_ms", 99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def clock_skew(entries: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """Estimate clock skew per host, positive for a fast clock. Rotated logs count as one host.

    Delivery can only increase lag, so a host's minimum lag is its fastest delivery time minus its
    skew. The median of these across hosts, `usual_lag_ms`, is the baseline for an accurate clock.
    """
    lag = unix_millis("collected_at") - col("time_ms")
    min_lag = col("min_lag_ms")
    count_filters = {
        "entries": None,
        "known_lags": lag.isNotNull(),
        "early_entries": lag < 0,
    }
    host_stats = materialize(
        parse_true_times(entries, zone_offsets)
        .groupBy("file_name", bitmap_word_start())
        .agg(
            *(
                bit_count(line_bitmap_agg(condition)).alias(name)
                for name, condition in count_filters.items()
            ),
            F.min(lag).alias("min_lag_ms"),
        )
        .groupBy(unrotated_name().alias("host"))
        .agg(*sum_columns(*count_filters), F.min(min_lag).alias("min_lag_ms")),
        "hosts",
    )
    known_lags = host_stats.select(min_lag).dropna()
    ranked = with_rank(known_lags, [], [min_lag], "position").withColumn(
        "size", lit(known_lags.count())
    )
    baseline_lag = lit(ranked.agg(percentile("min_lag_ms", 50)).first()[0]).cast(
        "bigint"
    )
    return host_stats.withColumns(
        {"usual_lag_ms": baseline_lag, "skew_ms": baseline_lag - min_lag}
    )
