"""Incrementally parse lines into an entry table as the collector receives them.

A late line can extend an entry, and a late header can split one. Each batch therefore reassembles
the *pages* (fixed-size line ranges) it updates, plus any entries that cross their boundaries. A
page-level index locates those entries and their day partitions without scanning the log text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.headers import HEADER_FIELDS, is_header
from logscope.functions.times import period_start
from logscope.operators.ordering import Ordering, Running, with_running_totals
from logscope.operators.parsing import assemble_entries, distinct_lines, rejected_lines
from logscope.sources.store import Batch, Table, by_bucket, by_day
from logscope.sources.tables import LINE_KEY, SCHEMAS
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

_POSITION_SCHEMA = "file_name string, line_number bigint"

ENTRIES = Table(
    "entries",
    ", ".join([_POSITION_SCHEMA, *(f"{name} string" for name in HEADER_FIELDS)]),
    key=LINE_KEY,
)
QUARANTINE = Table(
    "quarantine", f"{_POSITION_SCHEMA}, line_text string, reason string", key=LINE_KEY
)

_LINES = Table(
    "lines", SCHEMAS["log_lines"], partition=by_day("unix_millis(collected_at)")
)
_PAGES = Table(
    "pages",
    "file_name string, page bigint, day bigint, last_header bigint",
    partition=by_bucket("file_name"),
)
_PAGE_KEY = ["file_name", "page"]
_LINES_PER_PAGE = 256


def start_entry_assembly(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Assemble incoming lines into `ENTRIES` and write malformed lines to `QUARANTINE`."""
    return start_job(lines, folder, _merge_lines, every)


def _merge_lines(arrived: DataFrame, batch: Batch) -> None:
    page = period_start(col("line_number"), _LINES_PER_PAGE).alias("page")
    arrived = batch.write(_LINES, arrived)
    batch.write(QUARANTINE, rejected_lines(distinct_lines(arrived)))
    updated_pages = batch.write(
        _PAGES,
        arrived.groupBy("file_name", page, expr(_LINES.partition).alias("day")).agg(
            F.max(when(is_header(), col("line_number"))).alias("last_header")
        ),
    )

    pages = materialize(_affected_pages(batch, updated_pages), "pages")
    day_partitions = {
        day for (day,) in pages.select(explode("days")).distinct().collect()
    }
    lines = (
        batch.read(_LINES, partitions=day_partitions)
        .select("*", page)
        .join(pages, _PAGE_KEY, "semi")
    )

    # On context-only pages, write just the crossing entries; the rest are unchanged or truncated.
    is_affected = col("touched") | array_contains("crossing", col("line_number"))
    entries = assemble_entries(lines).select("*", page)
    batch.write(ENTRIES, entries.join(pages, _PAGE_KEY).filter(is_affected))


def _affected_pages(batch: Batch, updated_pages: DataFrame) -> DataFrame:
    """Return the updated pages and all pages spanned by entries `crossing` their boundaries."""
    pages = (
        batch.changes(_PAGES, matching=updated_pages.select("file_name"))
        .groupBy(*_PAGE_KEY)
        .agg(
            F.max("last_header").alias("last_header"),
            sort_array(collect_set("day")).alias("days"),
            (F.max("_version") == batch.version).alias("touched"),
        )
    )
    page_order = Ordering(
        ["file_name"], ["page"], [period_start(col("page"), _LINES_PER_PAGE << 16)]
    )
    boundary_entries = materialize(
        with_running_totals(
            pages, page_order, include_own=False, carried=Running.max("last_header")
        ).withColumn("entry", explode(array_compact(array("carried", "last_header")))),
        "borders",
    )
    affected_entries = (
        boundary_entries.filter("touched").select("file_name", "entry").distinct()
    )
    return (
        boundary_entries.join(affected_entries, ["file_name", "entry"], "semi")
        .groupBy(*_PAGE_KEY, "touched", "days")
        .agg(collect_set("entry").alias("crossing"))
    )
