"""Migrate CSV reports from a legacy service into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when

from logscope.sources.csv_reports import REPORT_SCHEMA, TEXT_COLUMNS
from logscope.sources.saved_reports import (
    Layout,
    bad_records,
    folder_per_report,
    good_records,
    scan_saved_reports,
)
from logscope.sources.store import Batch, Store, Table
from logscope.workspace import materialize

REPORTS = Table(
    "reports",
    f"report_name string, {REPORT_SCHEMA}, copies bigint",
    key=["report_name", "line_number"],
)
QUARANTINE = Table(
    "quarantine",
    "report_name string, member_name string, problem string, record string",
    key=["report_name", "member_name"],
)


def read_saved_reports(
    spark: SparkSession,
    source: str,
    quarantine_path: str,
    layout: Layout = folder_per_report,
) -> DataFrame:
    """Return the valid records in `source`, writing the rest to a new `quarantine_path` table."""
    records = materialize(scan_saved_reports(spark, source, layout), "records")
    bad_records(records).write.parquet(str(quarantine_path))
    return good_records(records)


def migrate_saved_reports(
    spark: SparkSession, source: str, folder: str, layout: Layout = folder_per_report
) -> None:
    """Deduplicate the report records in `source` and upsert them into the table in `folder`.

    Only new or changed rows are written, so the migration is idempotent.
    """
    records = materialize(scan_saved_reports(spark, source, layout), "records")

    def upsert_reports(batch: Batch) -> None:
        report_files = records.select(*QUARANTINE.key).distinct()
        stored_rows = batch.read(REPORTS, matching=report_files.select("report_name"))
        batch.write(
            REPORTS, deduplicate_records(good_records(records)).subtract(stored_rows)
        )
        batch.rewrite(QUARANTINE, report_files, bad_records(records))

    Store(spark, folder).apply(upsert_reports)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by report and line number, recording the number of merged rows in `copies`.

    The legacy service re-emitted the pending entry at every malformed line. Those duplicates have
    a partial message and a spurious gap of zero, so the longest message and the largest gap are
    correct. A null gap marks a thread's last entry and takes precedence over zero.
    """
    gap = col("time_diff_ms")
    row_count = count("*")
    longest = F.min(struct(-length("message"), "message"))
    return records.groupBy(*REPORTS.key).agg(
        when(count(gap) == row_count, F.max(gap)).alias("time_diff_ms"),
        *(F.min(name).alias(name) for name in TEXT_COLUMNS if name != "message"),
        longest["message"].alias("message"),
        row_count.alias("copies"),
    )


def read_migrated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the migrated report table."""
    return Store(spark, folder).read(REPORTS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corrupt records quarantined by the migration."""
    return Store(spark, folder).read(QUARANTINE)
