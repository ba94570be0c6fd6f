"""Raw log line analyses: parse quality, missing lines, text search and log rotation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lag,
    length,
    sequence,
    shiftleft,
    when,
)

from logscope.functions.bitmaps import (
    is_line_bit_set,
    line_bitmap_agg,
    bitmap_word_start,
    count_set_lines_before,
    line_numbers_in_word,
    last_set_line,
)
from logscope.functions.headers import (
    header_fields,
    split_header,
    is_free_text,
    is_header,
)
from logscope.functions.levels import LEVELS
from logscope.functions.names import rotation_sort_key, unrotated_name
from logscope.functions.times import parse_millis
from logscope.operators.counting import sum_columns
from logscope.operators.joins import with_group_totals
from logscope.operators.ordering import (
    line_ordering,
    time_ordering,
    with_bounded_window,
)
from logscope.operators.parsing import (
    assemble_entries,
    parse_headers,
    with_nearest_header,
)
from logscope.operators.timing import parse_timestamps, join_entry_fields, with_gaps
from logscope.sources.tables import LINE_KEY
from logscope.workspace import materialize


def parse_quality(raw_lines: DataFrame) -> DataFrame:
    """Count lines by type and headers with invalid fields, per file."""
    is_parsed_header = col("pieces").isNotNull()
    metric_conditions = {
        "header_lines": is_parsed_header,
        "malformed_lines": ~is_free_text() & ~is_parsed_header,
        "bad_times": is_parsed_header & parse_millis("ts_text").isNull(),
        "odd_levels": is_parsed_header & ~col("log_level").isin(*LEVELS),
        "odd_class_lines": is_parsed_header & ~col("class_line").rlike(r"\A\d+\z"),
    }
    bitmap_words = materialize(
        raw_lines.withColumn("pieces", when(is_header(), split_header()))
        .withColumns(header_fields("pieces"))
        .groupBy("file_name", bitmap_word_start())
        .agg(
            count("*").alias("rows"),
            bit_count(line_bitmap_agg()).alias("line_count"),
            *(
                bit_count(line_bitmap_agg(cond)).alias(name)
                for name, cond in metric_conditions.items()
            ),
            line_bitmap_agg(is_free_text()).alias("free_text"),
            F.min(when(is_parsed_header, col("line_number"))).alias("first_header"),
            F.max(length("line_text")).cast("bigint").alias("longest_line"),
        ),
        "words",
    )
    free_text_bits = col("free_text")
    preamble_count = count_set_lines_before(free_text_bits, col("start"))
    return (
        with_group_totals(bitmap_words, ["file_name"], start=F.min("first_header"))
        .groupBy("file_name")
        .agg(
            *sum_columns("line_count"),
            F.sum(col("rows") - col("line_count")).alias("repeated_rows"),
            *sum_columns("header_lines"),
            F.sum(bit_count(free_text_bits) - preamble_count).alias(
                "continuation_lines"
            ),
            F.sum(preamble_count).alias("preamble_lines"),
            *sum_columns(
                "malformed_lines", "bad_times", "odd_levels", "odd_class_lines"
            ),
            F.max("longest_line").alias("longest_line"),
        )
    )


def missing_line_ranges(raw_lines: DataFrame) -> DataFrame:
    """Find uncollected line ranges between line 1 and each file's highest line number."""
    bits = col("bits")
    line_number = col("line_number")
    bitmap_words = with_bounded_window(
        raw_lines.filter(line_number >= 1)
        .groupBy("file_name", bitmap_word_start())
        .agg(line_bitmap_agg().alias("bits"), F.max(line_number).alias("line_number")),
        line_ordering("file_name"),
        lambda window: {"last_before_word": lag(line_number, default=0).over(window)},
        reach=-1,
    )
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    prev_line_in_word = when(
        line_number > col("word"), last_set_line(bits, line_number - 1)
    )
    first_missing = coalesce(prev_line_in_word, "last_before_word") + 1
    return (
        bitmap_words.withColumn("line_number", explode(line_numbers_in_word()))
        .filter(is_line_bit_set(run_starts))
        .select(
            "file_name",
            first_missing.alias("first_missing"),
            (line_number - 1).alias("last_missing"),
            (line_number - first_missing).alias("missing_lines"),
        )
        .filter("missing_lines > 0")
    )


def search_log_lines(raw_lines: DataFrame, text: str, context: int = 2) -> DataFrame:
    """Return lines containing `text` (ASCII case-insensitive), plus `context` lines on each side.

    Each row includes the line number and thread of the nearest header at or before it.
    """
    escaped_text = "".join(f"\\x{{{ord(char):x}}}" for char in text)
    is_hit = col("line_text").rlike(f"(?i){escaped_text}")
    line_number = col("line_number")
    context_line = explode(sequence(line_number - context, line_number + context))
    result_keys = (
        raw_lines.filter(is_hit)
        .select("file_name", context_line.alias("line_number"))
        .distinct()
    )
    result_keys = with_nearest_header(result_keys, raw_lines).select(
        *LINE_KEY, col("header.line_number").alias("header_line")
    )
    result_keys = materialize(result_keys, "hits")

    # Fetch the text of both the result lines and their headers in a single additional scan.
    lookup_line = explode(array("line_number", "header_line")).alias("line_number")
    texts = join_entry_fields(
        result_keys.select("file_name", lookup_line).distinct(), raw_lines, "line_text"
    )
    texts = materialize(texts, "texts")
    threads = parse_headers(texts).select(
        "file_name", line_number.alias("header_line"), "thread"
    )
    return (
        result_keys.join(texts, LINE_KEY)
        .join(threads, ["file_name", "header_line"], "left")
        .select(*LINE_KEY, "line_text", is_hit.alias("is_hit"), "header_line", "thread")
    )


def stitch_rotated_logs(raw_lines: DataFrame) -> DataFrame:
    """Return entries and gaps with each log's rotated files concatenated from oldest to newest.

    This recovers stack traces and gaps that span a rotation boundary.
    """
    ordering = time_ordering(
        raw_lines,
        ["log_name", "thread"],
        ties=["rotation_rank", "file_name"],
        parse=lambda lines: _with_rotation_order(parse_headers(lines)),
    )
    gaps = with_gaps(
        _with_rotation_order(assemble_entries(raw_lines, across_rotations=True)),
        ordering,
    )
    return gaps.select(*LINE_KEY, "log_name", "thread", "message", "time_diff_ms")


def _with_rotation_order(entries: DataFrame) -> DataFrame:
    return parse_timestamps(entries).select("*", unrotated_name(), rotation_sort_key())
