"""Summarize uploads as they arrive, retaining the findings for every version of a file."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.sentences import finding_sentences
from logscope.operators.uploads import (
    accepted_uploads,
    rejection_reason,
    summarize_uploads,
)
from logscope.sources.store import Batch, Table, by_bucket
from logscope.streaming.runner import start_job
from logscope.workspace import materialize

SUMMARIES = Table(
    "summaries",
    """
    upload_id bigint, file_name string, line_count bigint, malformed_lines bigint,
    max_thread_execution string, most_frequent_message string, max_thread_stop_time string
    """,
    partition=by_bucket("upload_id"),
)
QUARANTINE = Table(
    "quarantine",
    "upload_id bigint, file_name string, uploaded_at timestamp, refusal string",
    key=["upload_id"],
)


def start_upload_summaries(
    uploads: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one row per accepted upload to `SUMMARIES`; write rejected uploads to `QUARANTINE`."""
    return start_job(uploads, folder, _merge_batch, every)


def _merge_batch(uploads: DataFrame, batch: Batch) -> None:
    # Look up only the IDs in the existing summaries, so the matches are small enough to broadcast.
    processed_ids = batch.read(SUMMARIES, matching=uploads.select("upload_id")).select(
        "upload_id"
    )
    new_uploads = uploads.dropDuplicates(["upload_id"]).join(
        materialize(processed_ids), "upload_id", "anti"
    )
    new_uploads = materialize(new_uploads, "uploads")
    batch.write(
        QUARANTINE,
        new_uploads.withColumn("refusal", rejection_reason()).dropna(subset="refusal"),
    )
    summaries = summarize_uploads(accepted_uploads(new_uploads))
    batch.write(SUMMARIES, summaries.select("*", *finding_sentences()))
