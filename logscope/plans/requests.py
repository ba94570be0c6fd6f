"""Respond to batches of requests using point-in-time lookups of the requested files."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from logscope.functions.names import extract_report_name
from logscope.functions.sentences import finding_sentences
from logscope.operators.joins import asof_join, having_keys, lookup_join
from logscope.operators.ordering import Running
from logscope.operators.uploads import (
    accepted_uploads,
    summarize_uploads,
    upload_version,
)
from logscope.sources.tables import SCHEMAS
from logscope.workspace import materialize

# The status messages that clients match on.
SUCCESS_MESSAGE = "Log file processed successfully."
FAILURE_PREFIX = "Error processing log file: "

_SLICE_MICROS = 60_000_000


def resolve_requested_uploads(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Resolve each `process` request to its file's `upload_id` as of the request time, if any."""
    versions = accepted_uploads(uploads).withColumn("at", unix_micros("uploaded_at"))
    joined = asof_join(
        _requests_for_endpoint(requests, "process"),
        materialize(versions.drop("file_text"), "versions"),
        ["file_name"],
        "at",
        _SLICE_MICROS,
        upload=Running.max(upload_version()),
    )
    requested_at = timestamp_micros("at").alias("requested_at")
    resolved_requests = joined.select(
        "request_id", "file_name", requested_at, "upload.upload_id"
    )
    return materialize(resolved_requests, "requests")


def answer_process_requests(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summarize, for each `process` request, its file's latest upload as of the request time.

    An unmatched request gets an error response and doesn't affect the others. Only requested
    uploads are analyzed, once each, regardless of how many requests resolve to them.
    """
    resolved_requests = resolve_requested_uploads(requests, uploads).drop(
        "requested_at"
    )
    requested_uploads = having_keys(uploads, resolved_requests.select("upload_id"))
    summaries = summarize_uploads(requested_uploads.select("upload_id", "file_text"))

    succeeded = col("upload_id").isNotNull()
    failure_reason = coalesce(
        concat(lit("nothing had been uploaded as '"), "file_name", lit("'")),
        lit("no file name was given"),
    )
    return lookup_join(resolved_requests, summaries, ["upload_id"], "left").select(
        *resolved_requests.columns,
        succeeded.alias("succeeded"),
        zeroifnull("line_count").alias("line_count"),
        *finding_sentences(),
        when(succeeded, extract_report_name()).alias("report_name"),
        when(succeeded, SUCCESS_MESSAGE)
        .otherwise(concat(lit(FAILURE_PREFIX), failure_reason))
        .alias("status_message"),
    )


def process_requests(
    spark: SparkSession, file_names: Sequence[str], requested_at: datetime | None = None
) -> DataFrame:
    """Create one `process` request per name, with IDs from 1. `requested_at` defaults to now."""
    requested_at = requested_at or datetime.now(UTC)
    rows = [
        (request_id, "process", name, requested_at)
        for request_id, name in enumerate(file_names, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["file_requests"])


def answer_file_names(
    file_names: Sequence[str], uploads: DataFrame, requested_at: datetime | None = None
) -> DataFrame:
    """Create a `process` request for each file name and return the responses."""
    return answer_process_requests(
        process_requests(uploads.sparkSession, file_names, requested_at), uploads
    )


def answer_download_requests(
    requests: DataFrame, saved_reports: DataFrame
) -> DataFrame:
    """Find, for each `download` request, the first CSV in its report folder as of the request time.

    `status` is `ok`, `no_folder`, `no_csv` or `unreadable`. If `csv_members` is above 1, the report
    was saved as multiple part files and the download is incomplete.
    """
    report_files = saved_reports.select(
        col("report_name").alias("file_name"),
        unix_micros("written_at").alias("at"),
        "member_name",
        octet_length("file_text").cast("bigint").alias("size_bytes"),
    )
    is_csv = col("member_name").endswith(".csv")
    resolved_requests = asof_join(
        _requests_for_endpoint(requests, "download"),
        report_files,
        ["file_name"],
        "at",
        _SLICE_MICROS,
        members=Running.sum(lit(1)),
        csv_members=Running.sum(is_csv.cast("int")),
        first_csv=Running.min(when(is_csv, struct("member_name", "size_bytes"))),
    )
    is_readable = col("first_csv.size_bytes").isNotNull()
    return resolved_requests.select(
        "request_id",
        when(is_readable, "ok")
        .when(col("csv_members") > 0, "unreadable")
        .when(col("members") > 0, "no_csv")
        .otherwise("no_folder")
        .alias("status"),
        "first_csv.member_name",
        when(is_readable, concat("file_name", lit(".csv"))).alias("attachment_name"),
        "first_csv.size_bytes",
        zeroifnull("csv_members").alias("csv_members"),
    )


def _requests_for_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint).select(
        "request_id", "file_name", unix_micros("requested_at").alias("at")
    )
