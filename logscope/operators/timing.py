"""Timestamp parsing, thread order and gaps between entries.

*Thread order* sorts the entries of one log and thread by time, then by line number. An entry's
*gap*, `time_diff_ms`, is the time until the next entry in that order, and is attributed to the
earlier entry. A gap of up to a minute is a *working gap*; a longer one is idle time. Entries whose
timestamp can't be parsed have a null time and gap, and they affect no other entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_millis

from logscope.functions.bitmaps import bitmap_word_start
from logscope.functions.times import IDLE_MS, MINUTE_MS, parse_millis
from logscope.operators.counting import deduplicate_lines
from logscope.operators.joins import having_keys, lookup_join
from logscope.operators.ordering import Ordering, time_ordering, with_next
from logscope.sources.tables import LINE_KEY, THREAD_KEY
from logscope.workspace import materialize

REPORT_COLUMNS = (
    "line_number",
    "time_diff_ms",
    "ts_text",
    "thread",
    "account_id",
    "log_level",
    "class_name",
    "class_line",
    "message",
)


def parse_timestamps(entries: DataFrame) -> DataFrame:
    """Add `time_ms` by parsing `ts_text` as UTC, ignoring the entry's time zone."""
    return entries.withColumn("time_ms", parse_millis("ts_text"))


def parse_true_times(entries: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """Add `time_ms` adjusted for the entry's time zone; it is null if the zone is unknown."""
    offset_ms = col("offset_minutes").cast("bigint") * MINUTE_MS
    return entries.join(zone_offsets, "zone_name", "left").select(
        *entries.columns, (parse_millis("ts_text") - offset_ms).alias("time_ms")
    )


def timeline(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Project entries to their key, `thread`, `time_ms` and any extra `columns`.

    Duplicates are retained here and removed when the timeline is ordered.
    """
    return parse_timestamps(entries).select(*LINE_KEY, "thread", "time_ms", *columns)


def thread_ordering(timeline_df: DataFrame) -> Ordering:
    """Return the thread ordering, with slices sized for the entries in `timeline_df`."""
    return time_ordering(timeline_df, THREAD_KEY)


def with_next_timestamp(
    timeline_df: DataFrame, ordering: Ordering | None = None, **lead_columns: str
) -> DataFrame:
    """Deduplicate a timeline and add `next_ms`, the time of the next entry in thread order.

    `lead_columns` selects more values from that entry, as in `next_level="log_level"`. They are
    only meaningful where `next_ms` isn't null.
    """
    return with_next(
        timeline_df,
        ordering or thread_ordering(timeline_df),
        next_ms="time_ms",
        **lead_columns
    )


def with_gaps(
    timeline_df: DataFrame, ordering: Ordering | None = None, **lead_columns: str
) -> DataFrame:
    """Apply `with_next_timestamp` and add the gap as `time_diff_ms`."""
    return with_next_timestamp(timeline_df, ordering, **lead_columns).withColumn(
        "time_diff_ms", col("next_ms") - col("time_ms")
    )


def working_gaps(
    entries: DataFrame, *columns: Column | str, **lead_columns: str
) -> DataFrame:
    """Return the `timeline` of the entries that have a working gap."""
    gaps = with_gaps(timeline(entries, *columns), **lead_columns)
    return gaps.filter(col("time_diff_ms") <= IDLE_MS)


def thread_gaps(entries: DataFrame) -> DataFrame:
    """Return each entry with its timestamp, the next one on its thread, and the gap between them."""
    return with_gaps(timeline(entries, "ts_text")).select(
        *LINE_KEY, "thread", "ts_text", *_timestamp_columns(), "time_diff_ms"
    )


def gap_report(entries: DataFrame, view: str | None = None) -> DataFrame:
    """Return each entry with its gap, using the CSV report schema.

    If `view` is given, the report is also registered as a temporary view of that name. Filters on
    the view never alter gaps, which are computed over all entries.
    """
    fields = (
        "ts_text",
        "account_id",
        "log_level",
        "class_name",
        "class_line",
        "message",
    )
    report = with_gaps(timeline(entries, *fields)).select("file_name", *REPORT_COLUMNS)
    if view is not None:
        report.createOrReplaceTempView(view)
    return report


def preview(entries: DataFrame, n: int = 20) -> DataFrame:
    """Return the first `n` entries by file and line, with their timestamps and next timestamps.

    They must fall within the first `n` bitmap words, and only the previewed threads are sorted.
    """
    first_words = (
        entries.select("file_name", bitmap_word_start())
        .distinct()
        .orderBy("file_name", "word")
    )
    candidates = having_keys(
        entries.select("*", bitmap_word_start()), first_words.limit(n)
    )
    preview_df = (
        deduplicate_lines(candidates, "thread", "log_level", "message")
        .orderBy(*LINE_KEY)
        .limit(n)
    )
    preview_df = materialize(preview_df, "preview")
    times = with_next_timestamp(
        timeline(having_keys(entries, preview_df.select(*THREAD_KEY)))
    )
    return (
        preview_df.join(times.select(*LINE_KEY, *_timestamp_columns()), LINE_KEY)
        .orderBy(*LINE_KEY)
        .limit(n)
    )


def join_entry_fields(
    selected: DataFrame, entries: DataFrame, *fields: str
) -> DataFrame:
    """Join `fields` onto a few selected entries, to avoid shuffling wide text for every entry."""
    entry_fields = entries.select(*LINE_KEY, *fields)
    return lookup_join(
        entry_fields, materialize(selected, "picked"), LINE_KEY
    ).distinct()


def _timestamp_columns() -> list[Column]:
    return [
        timestamp_millis("time_ms").alias("entry_time"),
        timestamp_millis("next_ms").alias("next_time"),
    ]
