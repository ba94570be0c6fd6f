"""The upload store: the latest upload for each file name, plus a ledger of all uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, when

from logscope.operators.uploads import rejection_reason, superseding_uploads
from logscope.sources.store import Batch, Store, Table
from logscope.sources.tables import SCHEMAS

FILES = Table("files", SCHEMAS["log_uploads"], key=["file_name"])
LEDGER = Table(
    "ledger",
    """
    upload_id bigint, file_name string, uploaded_at timestamp, refusal string, size_bytes bigint,
    sha256 string
    """,
)


def store_uploads(uploads: DataFrame, folder: str) -> None:
    """Ingest a batch of uploads, creating the store if it does not exist.

    File contents are stored unchanged. File names are only used as column values, never as paths,
    so an upload cannot write outside the store. Batches may arrive out of order or be replayed.
    """

    def ingest_batch(batch: Batch) -> None:
        new_uploads = uploads.join(batch.read(LEDGER), "upload_id", "anti")
        ledger_columns = {
            "refusal": rejection_reason(),
            "size_bytes": octet_length("file_text").cast("bigint"),
            "sha256": sha2("file_text", 256),
        }
        batch.write(FILES, superseding_uploads(new_uploads, batch.read(FILES)))
        batch.write(LEDGER, new_uploads.withColumns(ledger_columns))

    Store(uploads.sparkSession, folder).apply(ingest_batch)


def read_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currently stored upload for each file name."""
    return Store(spark, folder).read(FILES)


def read_rejected_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected uploads, with the rejection reason in `refusal`."""
    return Store(spark, folder).read(LEDGER).filter(col("refusal").isNotNull())


def read_upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each upload: `stored`, `replaced` or `refused`."""
    store = Store(spark, folder)
    stored_uploads = store.read(FILES).select(
        "upload_id", lit("stored").alias("outcome")
    )
    fallback_outcome = when(col("refusal").isNull(), "replaced").otherwise("refused")
    return (
        store.read(LEDGER)
        .join(stored_uploads, "upload_id", "left")
        .withColumn("outcome", coalesce("outcome", fallback_outcome))
        .select("upload_id", "file_name", "outcome", "size_bytes", "sha256")
    )
