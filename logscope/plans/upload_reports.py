"""Incrementally update each log's report rows and summary as files are uploaded and replaced."""

import functools
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from logscope.operators.counting import content_fingerprint
from logscope.operators.findings import FINDINGS_SCHEMA
from logscope.operators.uploads import (
    summarize_uploads,
    superseding_uploads,
    upload_entries,
)
from logscope.sources.csv_reports import REPORT_SCHEMA
from logscope.sources.store import Batch, Store, Table
from logscope.workspace import materialize

REPORTS = Table("reports", f"file_name string, {REPORT_SCHEMA}", key=["file_name"])
SUMMARIES = Table(
    "summaries",
    f"""
    file_name string, upload_id bigint, uploaded_at timestamp, line_count bigint,
    entry_count bigint, {FINDINGS_SCHEMA}
    """,
    key=["file_name"],
)


def process_uploads(uploads: DataFrame, folder: str, num_batches: int = 2) -> None:
    """Process `uploads` in `upload_id` order, in `num_batches` batches of roughly equal size.

    Committed batches are skipped, so an interrupted job can resume. Batch boundaries don't affect
    the result.
    """
    store = Store(uploads.sparkSession, folder)
    upload_id = col("upload_id")
    fingerprint, min_id, max_id, boundaries = uploads.agg(
        content_fingerprint("upload_id"),
        F.min(upload_id),
        F.max(upload_id),
        percentile_approx(
            upload_id, [i / num_batches for i in range(1, num_batches + 1)]
        ),
    ).first()
    if min_id is None:
        return
    for prev_end_id, end_id in itertools.pairwise(
        sorted({min_id - 1, *boundaries, max_id})
    ):
        merge_batch = functools.partial(
            merge_uploads, uploads.filter(upload_id.between(prev_end_id + 1, end_id))
        )
        store.apply(merge_batch, f"ids-{prev_end_id + 1}-to-{end_id}-of-{fingerprint}")


def merge_uploads(uploads: DataFrame, batch: Batch) -> None:
    """Analyze only new or updated files, replace their report rows and upsert their summaries."""
    newer_uploads = superseding_uploads(uploads, batch.read(SUMMARIES))
    newer_uploads = materialize(newer_uploads, "uploads")
    batch.rewrite(
        REPORTS,
        newer_uploads.select("file_name"),
        upload_entries(newer_uploads, "file_name"),
    )
    batch.write(SUMMARIES, summarize_uploads(newer_uploads))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts and findings for each file name whose latest upload is non-empty."""
    # An empty file's row acts as a tombstone that prevents an older upload from being reapplied.
    return (
        Store(spark, folder)
        .read(SUMMARIES)
        .filter("line_count > 0")
        .drop("uploaded_at")
    )


def read_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gap report of the latest upload per file name, ready for `write_report_csv`."""
    return Store(spark, folder).read(REPORTS)
