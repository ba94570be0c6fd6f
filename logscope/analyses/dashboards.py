"""Daily per-service metrics for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    octet_length,
    percentile_approx,
    unix_date,
    zeroifnull,
)

from logscope.functions.names import null_if_empty, extract_service
from logscope.functions.times import parse_millis, utc_date, working_gap
from logscope.operators.counting import sum_columns, partial_distinct_counts
from logscope.operators.timing import timeline, with_gaps, working_gaps
from logscope.sources.tables import THREAD_KEY

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# 2**14 registers give a 0.8% standard error on distinct counts.
_HLL_PRECISION = 14


def level_rollup(entries: DataFrame) -> DataFrame:
    """Roll up log volume and working time by service, day and log level.

    `depth` ranges from 0 (grand total) to 3 (finest grain). It distinguishes subtotal rows from
    rows whose day is null because the entries have no timestamp.
    """
    dimensions = ["service", "log_day", "log_level"]
    thread_stats = (
        with_gaps(
            timeline(entries, "log_level", octet_length("message").alias("bytes"))
        )
        .groupBy(*THREAD_KEY, utc_date(col("time_ms")).alias("log_day"), "log_level")
        .agg(
            count("*").alias("entries"),
            F.sum("bytes").alias("bytes"),
            F.sum(working_gap()).alias("busy_ms"),
        )
    )
    return (
        thread_stats.withColumn("service", extract_service())
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("entries").alias("entries"),
            count_distinct(*THREAD_KEY).alias("threads"),
            F.sum("bytes").alias("message_bytes"),
            zeroifnull(F.sum("busy_ms")).alias("busy_ms"),
        )
        .select("depth", *dimensions, "entries", "threads", "message_bytes", "busy_ms")
    )


def approx_gap_percentiles(entries: DataFrame) -> DataFrame:
    """Estimate working gap percentiles per service, by day and overall (null `log_day`)."""
    service = col("service")
    day = col("log_day")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "time_diff_ms", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        working_gaps(entries)
        .select(
            extract_service(), utc_date(col("time_ms")).alias("log_day"), "time_diff_ms"
        )
        .groupingSets([[service, day], [service]], service, day)
        .agg(
            count("*").alias("gaps"),
            F.max("time_diff_ms").alias("max_ms"),
            *(
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_distinct_callers(entries: DataFrame) -> DataFrame:
    """Estimate distinct account, IP and message counts per service and day.

    `accounts_7d` merges the HyperLogLog sketches of the current and six preceding days. Sketches
    ignore duplicates and are combined map-side, so raw accounts and messages are never shuffled.
    """
    join_keys = ["service", "log_day"]
    dated_entries = entries.withColumn("log_day", utc_date(parse_millis("ts_text")))
    counts = (
        partial_distinct_counts(dated_entries, "log_day")
        .groupBy(extract_service(), "log_day")
        .agg(*sum_columns("entries"))
    )
    sketches = dated_entries.groupBy(extract_service(), "log_day").agg(
        _hll_sketch("account_id").alias("accounts"),
        _hll_sketch("ip").alias("ips"),
        _hll_sketch("message").alias("messages"),
    )
    window_7d = (
        Window.partitionBy("service").orderBy(unix_date("log_day")).rangeBetween(-6, 0)
    )
    return counts.join(sketches, join_keys).select(
        *counts.columns,
        *(
            hll_sketch_estimate(name).alias(name)
            for name in ("accounts", "ips", "messages")
        ),
        hll_sketch_estimate(hll_union_agg("accounts").over(window_7d)).alias(
            "accounts_7d"
        ),
    )


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(null_if_empty(column), _HLL_PRECISION)
