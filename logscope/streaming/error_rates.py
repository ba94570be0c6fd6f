"""Compute per-service error rates over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.levels import is_error
from logscope.functions.names import extract_service
from logscope.functions.times import MINUTE_MS, period_start
from logscope.operators.timing import parse_timestamps
from logscope.sources.store import Batch, Table
from logscope.streaming.feeds import first_deliveries
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

ERROR_RATES = Table(
    "error_rates",
    """
    service string, window_start timestamp, entries bigint, warnings bigint, errors bigint,
    error_rate double
    """,
    key=["service", "window_start"],
)
UNTIMED_ENTRIES = Table(
    "untimed_entries", "file_name string, line_number bigint, ts_text string"
)


def start_error_rates(
    entries: DataFrame, folder: str, every: str | None = None, minutes: int = 5
) -> StreamingQuery:
    """Maintain `ERROR_RATES` over windows of length `minutes` that slide by one minute.

    Entries without a parseable timestamp are written to `UNTIMED_ENTRIES`. They pass through the
    same aggregation, one group per entry, so that a single commit covers both tables.
    """
    time_ms = col("time_ms")
    minute_start = period_start(time_ms, MINUTE_MS)
    window_starts = sequence(
        minute_start - (minutes - 1) * MINUTE_MS, minute_start, lit(MINUTE_MS)
    )
    untimed_entry = when(time_ms.isNull(), struct(*UNTIMED_ENTRIES.columns)).alias(
        "untimed"
    )
    error_rates = (
        first_deliveries(parse_timestamps(entries), "log_level", time_ms, untimed_entry)
        .withColumn("start_ms", explode_outer(window_starts))
        .groupBy(
            extract_service(),
            timestamp_millis("start_ms").alias("window_start"),
            "untimed",
        )
        .agg(
            count("*").alias("entries"),
            count_if(col("log_level") == "WARN").alias("warnings"),
            count_if(is_error()).alias("errors"),
        )
        .withColumn("error_rate", col("errors") / col("entries"))
    )
    return start_job(error_rates, folder, _merge_error_rates, every)


def _merge_error_rates(updated: DataFrame, batch: Batch) -> None:
    updated = materialize(updated, "windows")
    batch.write(ERROR_RATES, updated.filter("untimed IS NULL"))
    batch.write(
        UNTIMED_ENTRIES, updated.filter("untimed IS NOT NULL").select("untimed.*")
    )
