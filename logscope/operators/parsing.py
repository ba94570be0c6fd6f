"""Parse physical lines into log entries.

A *line* has a log, a `line_number` and a `line_text`. An *entry* is a header line together with
the free text after it, such as a stack trace. Logs are identified by `file_name` unless another
column is specified. Lines may arrive in any order. Operators that only filter or project lines keep
a collector's duplicates; pass their input or output through `distinct_lines`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    first,
    isnotnull,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    zeroifnull,
)

from logscope.functions.bitmaps import (
    LINES_PER_WORD,
    is_line_bit_set,
    line_bitmap_agg,
    bitmap_word_start,
    line_numbers_in_word,
    last_set_line,
)
from logscope.functions.headers import (
    HEADER_FIELDS,
    header_fields,
    split_header,
    is_free_text,
    is_header,
    is_malformed,
    rejection_reason,
)
from logscope.functions.messages import strip_quotes
from logscope.functions.names import rotation_sort_key, unrotated_name
from logscope.operators.counting import deduplicate_lines
from logscope.operators.joins import lookup_join
from logscope.operators.ordering import (
    Ordering,
    Running,
    line_block,
    line_ordering,
    with_running_totals,
)
from logscope.sources.tables import LINE_KEY
from logscope.workspace import materialize


def distinct_lines(collected_lines: DataFrame) -> DataFrame:
    """Deduplicate lines that a collector delivered more than once."""
    return deduplicate_lines(collected_lines, "line_text")


def split_lines(files: DataFrame, *keys: str) -> DataFrame:
    """Split each row's `file_text` into numbered lines, matching how a text file is read.

    A leading byte-order mark is dropped, lines end at LF, CRLF or CR, and text after the last
    line ending is a line unless it is empty.
    """
    text = col("file_text")
    line_array = col("pieces")
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    line_count = size(line_array) - (element_at(line_array, -1) == "").cast("int")
    return (
        files.select(*keys, split(text, "\n").alias("pieces"))
        .select(
            *keys,
            posexplode(F.slice(line_array, 1, line_count)).alias("index", "line_text"),
        )
        .select(
            *keys, (col("index").cast("bigint") + 1).alias("line_number"), "line_text"
        )
    )


def with_nearest_header(
    rows: DataFrame,
    lines: DataFrame,
    log: str = "file_name",
    *,
    across_rotations: bool = False,
) -> DataFrame:
    """Add `header.line_number`, the nearest header at or before each of `rows`, a subset of `lines`.

    To avoid sorting the lines, their headers are aggregated into bitmaps and only those are sorted.
    Each row looks up its header in its own bitmap word, or falls back to the one carried forward.

    Args:
        across_rotations: Treat a file as a continuation of its log's next older rotation, in
            which case `header` also includes the file name.
    """
    words = lines.groupBy(log, bitmap_word_start()).agg(
        line_bitmap_agg(is_header()).alias("headers")
    )
    header_index = _with_carried_header(words, log, across_rotations)
    header = coalesce(_header_in_word(log, across_rotations), "carried")
    return (
        rows.select("*", bitmap_word_start())
        .join(header_index, ["word", log])
        .select(*rows.columns, header.alias("header"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line's `kind` and `entry_line`, the line number of its entry's header.

    The kinds are `header`, `continuation`, `malformed` (starts like a header but isn't one) and
    `preamble` (free text before the first header). The last two belong to no entry. Only bitmaps
    are shuffled; they are exploded back into lines at the end.
    """
    words = lines.groupBy("file_name", bitmap_word_start()).agg(
        line_bitmap_agg().alias("present"),
        line_bitmap_agg(is_header()).alias("headers"),
        line_bitmap_agg(is_free_text()).alias("free"),
    )
    header_line = coalesce(_header_in_word("file_name"), "carried")["line_number"]
    return (
        _with_carried_header(materialize(words, "words"), "file_name")
        .withColumn("line_number", explode(line_numbers_in_word()))
        .filter(is_line_bit_set("present"))
        .withColumn(
            "entry_line",
            when(is_line_bit_set("headers") | is_line_bit_set("free"), header_line),
        )
        .select(
            *LINE_KEY,
            when(is_line_bit_set("headers"), "header")
            .when(~is_line_bit_set("free"), "malformed")
            .when(col("entry_line").isNull(), "preamble")
            .otherwise("continuation")
            .alias("kind"),
            "entry_line",
        )
    )


def first_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `first_header` line number, materialized for joining back to its lines."""
    headers_by_file = lines.filter(is_header()).groupBy("file_name")
    return materialize(
        headers_by_file.agg(F.min("line_number").alias("first_header")), "first-headers"
    )


def drop_preamble(lines: DataFrame) -> DataFrame:
    """Drop the lines before each file's first header; a file without a header loses all its lines."""
    return (
        lookup_join(lines, first_headers(lines), ["file_name"])
        .filter(col("line_number") >= col("first_header"))
        .select(*lines.columns)
    )


def orphan_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that belong to no entry, with their `kind`: `malformed` or `preamble`."""
    in_entry = is_free_text() & (col("line_number") > col("first_header"))
    kind = when(is_free_text(), "preamble").otherwise("malformed")
    return (
        lookup_join(
            lines.filter(~is_header()), first_headers(lines), ["file_name"], "left"
        )
        .filter(~coalesce(in_entry, lit(False)))
        .select(*lines.columns, kind.alias("kind"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that start like a header but fail to parse, with the rejection `reason`."""
    return (
        lines.filter(is_malformed())
        .withColumn("pieces", split_header())
        .select(*lines.columns, rejection_reason("pieces").alias("reason"))
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Filter to header lines and replace their text with the nine fields. Supports streaming."""
    return _with_header_fields(lines.filter(is_header()))


def assemble_entries(
    lines: DataFrame, log: str = "file_name", *, across_rotations: bool = False
) -> DataFrame:
    """Return one row per distinct header, with continuation lines in the message and a `line_count`.

    Malformed and missing lines neither end an entry nor add to it, and the preamble is dropped.
    Each aggregation group holds only one entry's lines, and headers are shuffled just once.
    """
    lines = lines.select(log, "line_number", "line_text")
    line_struct = struct(
        *_file_order(log, across_rotations), "line_number", "line_text"
    )
    continuations = (
        with_nearest_header(
            lines.filter(is_free_text()), lines, log, across_rotations=across_rotations
        )
        .filter("header IS NOT NULL")
        .groupBy(f"header.{log}" if across_rotations else log, "header.line_number")
        .agg(sort_array(collect_set(line_struct))["line_text"].alias("continuations"))
    )
    # Deduplicate with an explicit aggregate: unlike dropDuplicates, it lets Spark reuse later shuffles.
    first_line_text = first("line_text").alias("line_text")
    headers = lines.filter(is_header()).groupBy(log, "line_number").agg(first_line_text)
    return (
        with_entry_fields(headers.join(continuations, [log, "line_number"], "left"))
        .withColumn(
            "line_count", zeroifnull(array_size("continuations")).cast("bigint") + 1
        )
        .select(log, "line_number", *HEADER_FIELDS, "line_count")
    )


def with_entry_fields(headers: DataFrame) -> DataFrame:
    """Replace `line_text` with the nine header fields, appending `continuations` to the message."""
    full_message = strip_quotes(concat_ws("\n", "message", "continuations"))
    message = when(isnotnull("message"), full_message)
    return _with_header_fields(headers).withColumn("message", message)


def _with_carried_header(
    words: DataFrame, log: str, across_rotations: bool = False
) -> DataFrame:
    """Add `carried`, the last header in the `headers` bitmaps of all preceding words."""
    word_ends = words.withColumn("line_number", col("word") + (LINES_PER_WORD - 1))
    ordering = line_ordering(log)
    if across_rotations:
        word_ends = word_ends.select("*", unrotated_name(log), rotation_sort_key(log))
        file_keys = ["rotation_rank", log]
        ordering = Ordering(
            ["log_name"], [*file_keys, "line_number"], [*file_keys, line_block()]
        )
    last_header = Running.max(_header_in_word(log, across_rotations))
    forward_filled = with_running_totals(
        word_ends, ordering, include_own=False, carried=last_header
    )
    return forward_filled.select(*words.columns, "carried")


def _header_in_word(log: str, across_rotations: bool = False) -> Column:
    """Return the position of the last of a word's `headers` at or before `line_number`, or null."""
    header_line = last_set_line(col("headers"), col("line_number"))
    position = struct(
        *_file_order(log, across_rotations), header_line.alias("line_number")
    )
    return when(header_line.isNotNull(), position)


def _file_order(log: str, across_rotations: bool) -> list[Column | str]:
    """Return the sort keys that precede the line number when ordering an entry's lines."""
    return [rotation_sort_key(log), log] if across_rotations else []


def _with_header_fields(headers: DataFrame) -> DataFrame:
    tokenized = headers.withColumn("pieces", split_header())
    return tokenized.withColumns(header_fields("pieces")).drop("line_text", "pieces")
