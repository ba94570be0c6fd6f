"""Parse collected lines once into a typed entry table partitioned by service and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    timestamp_millis,
)

from logscope.functions.names import extract_service
from logscope.functions.times import utc_date
from logscope.operators.counting import deduplicate_lines, partial_distinct_counts
from logscope.operators.parsing import assemble_entries, orphan_lines
from logscope.operators.timing import parse_timestamps
from logscope.sources.paths import literal_pattern
from logscope.sources.store import Batch, Snapshot, Store, Table
from logscope.sources.tables import LINE_KEY

ENTRIES = Table(
    "entries",
    """
    file_name string, line_number bigint, ts_text string, zone_name string, thread string,
    ip string, account_id string, log_level string, class_name string, class_line string,
    message string, line_count bigint, entry_time timestamp, service string, log_day date
    """,
)
QUARANTINE = Table(
    "quarantine", "file_name string, line_number bigint, kind string, line_text string"
)

_PARTITION_COLUMNS = ["service", "log_day"]


class UnaccountedLinesError(RuntimeError):
    """Raised when the archived and quarantined line counts don't reconcile with the input."""


def build_entry_archive(collected: DataFrame, folder: str) -> None:
    """Rebuild the archive from `collected`, validating it before replacing the previous version.

    Malformed and preamble lines go to a quarantine table. A build that is interrupted or fails
    validation is never visible to readers, so it is safe to retry.
    """

    def write_archive(batch: Batch) -> None:
        time_ms = col("time_ms")
        derived_columns = {
            "entry_time": timestamp_millis(time_ms),
            "service": extract_service(),
            "log_day": utc_date(time_ms),
        }
        (
            parse_timestamps(assemble_entries(collected))
            .withColumns(derived_columns)
            .select(*ENTRIES.columns)
            .hint("rebalance", *_PARTITION_COLUMNS)
            .sortWithinPartitions(*_PARTITION_COLUMNS, *LINE_KEY)
            .write.partitionBy(*_PARTITION_COLUMNS)
            .parquet(batch.replace(ENTRIES))
        )
        deduplicate_lines(orphan_lines(collected), "kind", "line_text").write.parquet(
            batch.replace(QUARANTINE)
        )
        _reconcile_line_counts(
            collected,
            _read_snapshot_table(batch, ENTRIES),
            _read_snapshot_table(batch, QUARANTINE),
        )

    Store(collected.sparkSession, folder).apply(write_archive)


def read_archive(
    spark: SparkSession,
    folder: str,
    service: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Read the archived entries, pruning partitions by `service` and `day` if given."""
    entries = _read_snapshot_table(Store(spark, folder), ENTRIES)
    # A partition value can't be an empty string, so Spark writes an empty service as null.
    if service is not None:
        entries = entries.filter(col("service").eqNullSafe(service or None))
    if day is not None:
        entries = entries.filter(col("log_day") == day)
    return entries.fillna("", ["service"])


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines that belong to no archived entry, with their file names and line numbers."""
    return _read_snapshot_table(Store(spark, folder), QUARANTINE)


def archive_manifest(archive: DataFrame) -> DataFrame:
    """Summarize the archive by service and day. Entries without a timestamp have a null day."""
    return archive.groupBy(*_PARTITION_COLUMNS).agg(
        count_distinct("file_name").alias("files"),
        count("*").alias("entries"),
        count_if(col("message").contains("\n")).alias("multiline_entries"),
        F.sum(octet_length("message")).alias("message_bytes"),
        F.min("entry_time").alias("first_time"),
        F.max("entry_time").alias("last_time"),
    )


def _read_snapshot_table(snapshot: Snapshot, table: Table) -> DataFrame:
    folders = snapshot.folders(table)
    if not folders:
        raise FileNotFoundError(f"No finished archive in {snapshot.root}")
    return snapshot.spark.read.schema(table.schema).parquet(
        *map(literal_pattern, folders)
    )


def _reconcile_line_counts(
    collected: DataFrame, entries: DataFrame, quarantine: DataFrame
) -> None:
    count_diffs = (
        partial_distinct_counts(collected)
        .select("file_name", col("entries").alias("lines"))
        .union(entries.select("file_name", -col("line_count")))
        .union(quarantine.select("file_name", lit(-1)))
        .groupBy("file_name")
        .agg(F.sum("lines").alias("unaccounted"))
    )
    mismatch = count_diffs.filter("unaccounted <> 0").first()
    if mismatch is not None:
        raise UnaccountedLinesError(
            f"{mismatch['file_name']} is off by {mismatch['unaccounted']} lines"
        )
