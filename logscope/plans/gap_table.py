"""Incrementally maintain a table of entry gaps, handling late-arriving entries."""

import functools
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    every,
    expr,
    isnotnull,
    least,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from logscope.functions.times import utc_monday
from logscope.operators.counting import content_fingerprint
from logscope.operators.joins import lookup_join
from logscope.operators.ranking import top_k
from logscope.operators.timing import parse_timestamps, thread_ordering, with_gaps
from logscope.sources.store import Batch, Store, Table, by_bucket, by_day
from logscope.sources.tables import LINE_KEY, THREAD_KEY
from logscope.workspace import materialize

GAPS = Table(
    "gaps",
    """
    file_name string, line_number bigint, thread string, time_ms bigint, next_ms bigint,
    first_time_diff_ms bigint, loaded_week date, changed_week date
    """,
    key=LINE_KEY,
    # Entries with no timestamp have no day, so bucket them by position into negative partitions.
    partition=f"nvl({by_day('time_ms')}, -1 - {by_bucket('file_name, line_number DIV 1024', 8)})",
)
# Index of the `GAPS` partitions in which each thread has entries.
_THREAD_DAYS = Table("thread_days", "file_name string, thread string, day bigint")


def merge_weekly_batches(entries: DataFrame, folder: str) -> None:
    """Merge `entries` into the gap table, one batch per UTC week of `collected_at`, in order.

    Batches are identified by a content fingerprint and skipped once committed, so an interrupted
    job can resume. A different batch for the same week is also merged, inserting only new entries.
    """
    store = Store(entries.sparkSession, folder)
    collected_at = col("collected_at")
    weeks = entries.groupBy(utc_monday(unix_millis(collected_at))).agg(
        content_fingerprint(*LINE_KEY)
    )
    for week_start, fingerprint in sorted(weeks.collect()):
        start = datetime.combine(week_start, time(), UTC)
        end = start + timedelta(weeks=1)
        week_entries = entries.filter((collected_at >= start) & (collected_at < end))
        store.apply(
            functools.partial(merge_entries, week_entries, week_start),
            f"{week_start}-{fingerprint}",
        )


def merge_entries(entries: DataFrame, week: date, batch: Batch) -> None:
    """Insert new entries and update the gaps of their immediate predecessors."""
    incoming = parse_timestamps(entries).select(*LINE_KEY, "thread", "time_ms")
    candidates = _read_neighbour_rows(batch, incoming).unionByName(
        incoming, allowMissingColumns=True
    )
    deduplicated = (
        top_k(candidates, LINE_KEY, [-zeroifnull("_version")])
        .withColumnRenamed("next_ms", "stored_next_ms")
        .withColumn("is_new", col("_version").isNull())
    )
    is_new = col("is_new")
    next_ms = col("next_ms")
    next_ms_changed = next_ms.isNotNull() & ~equal_null(next_ms, "stored_next_ms")
    needs_update = col("next_is_new") & next_ms_changed
    changes = (
        with_gaps(deduplicated, thread_ordering(candidates), next_is_new="is_new")
        .filter(is_new | needs_update)
        .withColumns(
            {
                "first_time_diff_ms": expr(
                    "if(is_new, time_diff_ms, first_time_diff_ms)"
                ),
                "loaded_week": coalesce("loaded_week", lit(week)),
                "changed_week": when(~is_new, lit(week)),
            }
        )
    )
    batch.write(GAPS, changes, order=["next_ms"])


def read_gap_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read each entry's current and initial gap, and the weeks it was loaded and last updated."""
    return (
        Store(spark, folder)
        .read(GAPS)
        .select(
            *LINE_KEY,
            "thread",
            (col("next_ms") - col("time_ms")).alias("time_diff_ms"),
            "first_time_diff_ms",
            "loaded_week",
            "changed_week",
        )
    )


def _read_neighbour_rows(batch: Batch, incoming: DataFrame) -> DataFrame:
    """Read stored rows that include both neighbours and any existing copy of each incoming entry.

    These rows are in the incoming entry's day partition or its thread's nearest earlier or later
    one, and their gap doesn't end before the entry. Only those partitions are read. Superseded row
    versions may pass the filter, which is harmless: they are valid entries in the correct position,
    and are never written back because they aren't adjacent to an incoming entry.
    """
    day = expr(GAPS.partition).alias("day")
    thread_day_key = [*THREAD_KEY, "day"]
    incoming_days = incoming.groupBy(*THREAD_KEY, day).agg(
        zeroifnull(F.min("time_ms")).alias("first_ms")
    )
    stored_days = batch.read(_THREAD_DAYS, matching=incoming_days.select(*THREAD_KEY))
    neighbour_window = (
        Window.partitionBy(*THREAD_KEY, least("day", lit(0)))
        .orderBy("day")
        .rowsBetween(-1, 1)
    )
    days_to_read = materialize(
        incoming_days.unionByName(stored_days, allowMissingColumns=True)
        .groupBy(*thread_day_key)
        .agg(
            F.min("first_ms").alias("first_ms"),
            every(isnotnull("first_ms")).alias("is_new"),
        )
        .withColumn("first_ms", F.min("first_ms").over(neighbour_window))
        .dropna(subset="first_ms"),
        "days",
    )
    batch.write(_THREAD_DAYS, days_to_read.filter("is_new"))
    stored_rows = batch.changes(
        GAPS, partitions={n for (n,) in days_to_read.select("day").distinct().collect()}
    )
    return (
        lookup_join(stored_rows.select("*", day), days_to_read, thread_day_key)
        .filter("next_ms IS NULL OR next_ms >= first_ms")
        .select(*stored_rows.columns)
    )
