"""Publish downloadable CSV reports for the uploads that process requests resolve to.

Reports are immutable and stored by upload ID and file name. A table maps each name to its published
upload, so a name switches to a new report atomically, in a single commit.

    <folder>/files, <folder>/ledger    the log store
    <folder>/reports                   one CSV file for each processed upload
    <folder>/published                 the latest successful request for each file name
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    isnull,
    struct,
    unix_micros,
)

from logscope.functions.names import extract_report_name
from logscope.operators.joins import having_keys
from logscope.operators.ranking import top_k
from logscope.operators.uploads import upload_entries
from logscope.plans.requests import resolve_requested_uploads
from logscope.sources.csv_reports import (
    CSV_HEADERS,
    ReportNotFoundError,
    read_report_csv,
    report_folder,
    write_empty_reports,
    write_report_csv,
)
from logscope.sources.paths import Location
from logscope.sources.store import Batch, Store, Table

PUBLISHED = Table(
    "published",
    """
    file_name string, report_name string, requested_at timestamp, request_id bigint,
    upload_id bigint
    """,
    key=["file_name"],
)


def publish_reports(requests: DataFrame, uploads: DataFrame, folder: str) -> None:
    """Publish, for each file name, the report of the upload that its latest request resolves to.

    Failed requests and requests older than the published one are ignored, so requests can be
    batched arbitrarily and replayed safely. A log without entries gets a header-only report.
    """
    successful_requests = resolve_requested_uploads(requests, uploads).filter(
        "upload_id IS NOT NULL"
    )
    latest_requests = top_k(successful_requests, ["file_name"], _latest_first()).select(
        "*", extract_report_name()
    )

    def publish(batch: Batch) -> None:
        version = struct("requested_at", "request_id")
        stored_versions = batch.read(PUBLISHED).select(
            "file_name", version.alias("stored")
        )
        is_newer = isnull("stored") | (version > col("stored"))
        upserted = batch.write(
            PUBLISHED,
            latest_requests.join(stored_versions, "file_name", "left").filter(is_newer),
        )
        uploads_to_publish = having_keys(
            uploads, upserted.select("upload_id")
        ).withColumn("file_name", _upload_label())
        reports_root = str(batch.root / "reports")
        write_report_csv(
            upload_entries(uploads_to_publish, "file_name"),
            reports_root,
            single_file=True,
        )
        write_empty_reports(upserted.select(_upload_label()), reports_root)

    Store(uploads.sparkSession, folder).apply(publish)


def fetch_report(
    spark: SparkSession, folder: str, name: str, by: str = "report_name"
) -> Location:
    """Return the location of the CSV file currently published under `name`.

    Args:
        by: Lookup column: `report_name`, as returned in a response, or `file_name`. Logs differing
            only in extension share a report name, which resolves to the one processed last.

    Raises:
        ReportNotFoundError: If no request for that name has succeeded.
    """
    store = Store(spark, folder)
    matches = store.read(PUBLISHED).filter(col(by) == name)
    latest = matches.orderBy(*_latest_first()).select(_upload_label()).first()
    if latest is None:
        raise ReportNotFoundError(f"No report for {name!r} in {store.root}")
    report_location = report_folder(
        spark, str(store.root / "reports"), latest["file_name"]
    )
    [csv_name] = (
        file_name for file_name in report_location.names() if file_name.endswith(".csv")
    )
    return report_location / csv_name


def read_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published CSV for each report name. An empty report yields a row of null fields."""
    store = Store(spark, folder)
    latest = top_k(store.read(PUBLISHED), ["report_name"], _latest_first())
    entries = read_report_csv(spark, str(store.root / "reports"))
    return (
        latest.withColumn("label", _upload_label())
        .join(entries.withColumnRenamed("file_name", "label"), "label", "left")
        .select("report_name", "request_id", "upload_id", "file_name", *CSV_HEADERS)
    )


def _latest_first() -> list[Column]:
    return [bitwise_not(unix_micros("requested_at")), bitwise_not("request_id")]


def _upload_label() -> Column:
    return concat_ws("-", "upload_id", "file_name").alias("file_name")
