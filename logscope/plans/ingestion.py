"""Ingest host logs from a landing folder and record the load status of every file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    substr,
    when,
    zeroifnull,
)

from logscope.functions.headers import is_header, is_malformed
from logscope.sources.paths import Location, validate_output_location
from logscope.sources.store import Batch, Store, Table
from logscope.sources.text_logs import number_lines, scan_logs
from logscope.workspace import scratch_scope

_COUNT_COLUMNS = (
    "line_count",
    "header_lines",
    "malformed_lines",
    "damaged_lines",
    "clean_bytes",
)

LINES = Table("lines", "file_name string, line_number bigint, line_text string")
FILES = Table(
    "files",
    "file_path string, status string, "
    + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
)
QUARANTINE = Table("quarantine", "file_path string, reason string")


@scratch_scope()
def ingest_log_folder(spark: SparkSession, source: str, folder: str) -> Store:
    """Fully refresh the store in `folder` from the plain and `.gz` logs anywhere under `source`.

    `LINES` holds the numbered lines, identified by file path relative to `source`. `FILES` has one
    row per file: `loaded`, with line counts; `skipped`, for marker and checksum files; or
    `unreadable`, with the reason in `QUARANTINE`. `damaged_lines` counts lines containing U+FFFD,
    which replaces invalid UTF-8. Checksums aren't verified, since they go stale as logs grow.

    All three tables are overwritten in one commit, so an interrupted job is safe to retry.

    Raises:
        FileNotFoundError: If `source` is not a folder.
        ValueError: If either folder is nested inside the other.
    """
    source_location = Location(spark, source)
    if not source_location.is_folder():
        raise FileNotFoundError(f"There is no folder {source_location}")
    validate_output_location(Location(spark, folder), [source_location])
    scan = scan_logs(spark, [source], compressed=(".gz",), verify_checksums=False)
    files = scan.files.withColumn("file_path", substr("path", lit(len(scan.root) + 1)))
    is_loaded = col("status") == "loaded"
    counts_if_loaded = {
        name: when(is_loaded, zeroifnull(name)) for name in _COUNT_COLUMNS
    }

    def overwrite_tables(batch: Batch) -> None:
        lines = batch.overwrite(LINES, number_lines(scan, name_of=lambda path: path))
        file_stats = files.join(_line_counts(lines), "file_path", "left").withColumns(
            counts_if_loaded
        )
        batch.overwrite(FILES, file_stats)
        batch.overwrite(QUARANTINE, files.filter("status = 'unreadable'"))

    store = Store(spark, folder)
    store.apply(overwrite_tables)
    return store


def _line_counts(lines: DataFrame) -> DataFrame:
    has_encoding_error = col("line_text").contains("\ufffd")
    counts = lines.groupBy("file_name").agg(
        count("*"),
        count_if(is_header()),
        count_if(is_malformed()),
        count_if(has_encoding_error),
        F.sum(when(~has_encoding_error, octet_length("line_text"))),
    )
    return counts.toDF("file_path", *_COUNT_COLUMNS)
