"""Run the batch jobs on the tables in a folder, writing any output to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from logscope.plans import (
    entry_archive,
    gap_table,
    publishing,
    requests,
    retention,
    upload_reports,
    upload_store,
)
from logscope.plans.export_reports import export_gap_reports
from logscope.sources.csv_reports import read_report_csv
from logscope.sources.tables import read_entries, read_lines, read_table
from logscope.workspace import new_shared_path


def export_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a CSV report for each log, then read the reports back."""
    folder = new_shared_path(spark, "reports")
    export_gap_reports(read_lines(spark, tables_dir), folder)
    return read_report_csv(spark, folder)


def build_entry_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all entries by service and day, and return the archive's manifest."""
    folder = new_shared_path(spark, "archive")
    entry_archive.build_entry_archive(read_lines(spark, tables_dir), folder)
    return entry_archive.archive_manifest(entry_archive.read_archive(spark, folder))


def merge_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the gap table in weekly batches, and return it."""
    folder = new_shared_path(spark, "gap-table")
    gap_table.merge_weekly_batches(read_entries(spark, tables_dir), folder)
    return gap_table.read_gap_table(spark, folder)


def expire_archived_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all entries, expire non-error entries after 14 days, and return the daily totals."""
    folder = new_shared_path(spark, "retention")
    retention.store_entries(read_entries(spark, tables_dir), folder)
    retention.expire_entries(spark, folder)
    return retention.retention_totals(spark, folder)


def store_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all uploads into a log store, and return the outcome of each upload."""
    folder = new_shared_path(spark, "log-store")
    upload_store.store_uploads(read_table(spark, tables_dir, "log_uploads"), folder)
    return upload_store.read_upload_outcomes(spark, folder)


def process_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyze the uploads in batches, and return the summary of the latest upload per file name."""
    folder = new_shared_path(spark, "upload-reports")
    upload_reports.process_uploads(read_table(spark, tables_dir, "log_uploads"), folder)
    return upload_reports.read_summaries(spark, folder)


def answer_process_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the response to each `process` request."""
    file_requests = read_table(spark, tables_dir, "file_requests")
    return requests.answer_process_requests(
        file_requests, read_table(spark, tables_dir, "log_uploads")
    )


def publish_upload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the uploads, publish the requested reports, and return the published report rows."""
    folder = new_shared_path(spark, "log-store")
    uploads = read_table(spark, tables_dir, "log_uploads")
    upload_store.store_uploads(uploads, folder)
    publishing.publish_reports(
        read_table(spark, tables_dir, "file_requests"), uploads, folder
    )
    return publishing.read_published_reports(spark, folder)


def answer_download_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each `download` request to a saved CSV file or a failure status."""
    file_requests = read_table(spark, tables_dir, "file_requests")
    reports = read_table(spark, tables_dir, "saved_reports")
    return requests.answer_download_requests(file_requests, reports)
