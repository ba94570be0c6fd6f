"""Message analyses: templates, retry loops, numeric fields and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    struct,
    substring_index,
    xxhash64,
)

from logscope.functions.messages import headline, mask_variables, numeric_fields
from logscope.functions.names import extract_service
from logscope.functions.times import parse_millis, utc_date
from logscope.operators.counting import deduplicate_lines, partial_distinct_counts
from logscope.operators.ranking import with_rank
from logscope.operators.timing import thread_ordering, timeline
from logscope.sources.tables import THREAD_KEY
from logscope.workspace import materialize

# Sketch counters per top-k candidate. This keeps the sketch's count error below a tenth of the
# heavy-hitter threshold.
_COUNTERS_PER_CANDIDATE = 16
_MAX_COUNTERS = 1_000_000


def message_templates(entries: DataFrame) -> DataFrame:
    """Count and rank message templates (headlines with numbers and ids masked)."""
    templates = (
        partial_distinct_counts(
            entries,
            headline().alias("headline"),
            octet_length("message").alias("bytes"),
        )
        .groupBy(mask_variables("headline").alias("template"))
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("headline").alias("variants"),
            count_distinct("file_name").alias("files"),
            F.sum(col("bytes") * col("entries")).alias("message_bytes"),
            F.min("headline").alias("example"),
        )
    )
    return with_rank(templates, [], [-col("entries"), "template"], "frequency_rank")


def repeated_message_runs(entries: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Find runs of consecutive identical messages per thread, such as retry or spin loops.

    Runs are first detected within each slice. Only runs at a slice boundary can span slices, so
    only those are sorted and merged across the whole thread.
    """
    events = timeline(entries, "message")
    ordering = thread_ordering(events)
    message = col("message")
    position = struct("time_ms", "line_number")

    slice_window = ordering.within_slice()
    is_run_start = ~message.eqNullSafe(lag(message).over(slice_window))
    slice_runs = (
        ordering.cut(events)
        .withColumns(
            {
                "differs": is_run_start,
                "closes": lead(lit(1)).over(slice_window).isNull(),
            }
        )
        .withColumn("run", count_if("differs").over(slice_window))
        .groupBy(*ordering.slice_key, "run", message)
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            count("*").alias("repeats"),
            ((col("run") == 1) | bool_or("closes")).alias("at_border"),
        )
        .filter("first.time_ms IS NOT NULL")
    )

    thread_window = ordering.across_slices()
    is_continuation = (col("run") == 1) & message.eqNullSafe(
        lag(message).over(thread_window)
    )
    merged_runs = (
        slice_runs.filter("at_border")
        .select("*", "first.*")
        .withColumn("differs", ~is_continuation)
        .withColumn("run", count_if("differs").over(thread_window))
        .groupBy(*THREAD_KEY, "run", message)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("repeats").alias("repeats"),
        )
    )
    return (
        merged_runs.unionByName(
            slice_runs.filter("NOT at_border").select(*merged_runs.columns)
        )
        .filter(col("repeats") >= min_repeats)
        .selectExpr(
            "file_name",
            "first.line_number AS first_line",
            "last.line_number AS last_line",
            "thread",
            "message",
            "repeats",
            "timestamp_millis(first.time_ms) AS started_at",
            "last.time_ms - first.time_ms AS duration_ms",
        )
    )


def message_field_stats(entries: DataFrame) -> DataFrame:
    """Compute daily metrics per service from the `name=123` pairs in headlines."""
    fields = deduplicate_lines(
        entries.filter(col("message").rlike("=[0-9]")),
        utc_date(parse_millis("ts_text")).alias("log_day"),
        numeric_fields(headline()).alias("fields"),
    )
    value = substring_index("field", "=", -1).cast("bigint")
    return (
        fields.withColumn("field", explode("fields"))
        .groupBy(
            extract_service(),
            "log_day",
            substring_index("field", "=", 1).alias("field_name"),
        )
        .agg(
            count("*").alias("readings"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("total_value"),
            (F.sum(value) / count("*")).alias("mean_value"),
        )
    )


def approx_heavy_messages(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: messages that make up at least `min_share` of all entries.

    A frequent-items sketch over message hashes selects candidates during the scan. Only those are
    then counted, so little message text is shuffled. The sketch input includes redelivered
    duplicates, so the sketch is scaled up proportionally. The input is deduplicated first only if
    the sketch would otherwise exceed Spark's size limit.
    """
    total_entries = (
        partial_distinct_counts(entries).agg(F.sum("entries")).first()[0] or 0
    )
    digest = xxhash64("message").alias("digest")
    sketch_input = entries.select(digest)
    rows_per_entry = (entries.count() + 1) / (total_entries + 1)
    if 2 * rows_per_entry / min_share > _MAX_COUNTERS // _COUNTERS_PER_CANDIDATE:
        sketch_input = deduplicate_lines(entries, digest)
        rows_per_entry = 1
    k = math.ceil(2 * rows_per_entry / min_share)
    top_k = expr(f"approx_top_k(digest, {k}, {k * _COUNTERS_PER_CANDIDATE})")
    candidates = sketch_input.agg(top_k.alias("top")).select(
        explode("top.item").alias("digest")
    )
    candidate_entries = entries.select("*", digest).join(
        materialize(candidates, "candidates"), "digest"
    )
    return (
        partial_distinct_counts(candidate_entries, "message")
        .groupBy("message")
        .agg(F.sum("entries").alias("estimated_count"))
        .withColumn("total_entries", lit(total_entries).cast("bigint"))
        .filter(col("estimated_count") / col("total_entries") >= min_share)
    )
