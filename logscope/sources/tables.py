"""Schemas and readers for the Parquet tables in a log warehouse.

A collector may deliver a `log_lines` or `log_entries` row more than once. Rows with the same
`file_name` and `line_number` are exact duplicates, and every job counts them only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_ENTRY_SCHEMA = """
    file_name string, line_number bigint, ts_text string, zone_name string, thread string,
    ip string, account_id string, log_level string, class_name string, class_line string,
    message string, collected_at timestamp
"""
SCHEMAS = {
    "log_lines": "file_name string, line_number bigint, line_text string, collected_at timestamp",
    "log_entries": _ENTRY_SCHEMA,
    "lock_entries": _ENTRY_SCHEMA,
    "log_files": "file_path string, content binary",
    "log_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, file_text string",
    "saved_reports": """
        report_name string, member_name string, written_at timestamp, file_text string
    """,
    "file_requests": "request_id bigint, endpoint string, file_name string, requested_at timestamp",
    "entry_labels": """
        label_id bigint, file_name string, line_number bigint, actionable boolean,
        labeled_at timestamp
    """,
    "deployments": """
        deployment_id bigint, service string, release_tag string, deployed_at timestamp
    """,
    "zone_offsets": "zone_name string, offset_minutes int",
}

# Key columns that identify a line or entry, a thread, and a logging call site, respectively.
LINE_KEY = ["file_name", "line_number"]
THREAD_KEY = ["file_name", "thread"]
CALL_SITE_KEY = ["class_name", "class_line"]


def table_path(tables_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(tables_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw log lines received by the collector."""
    return read_table(spark, tables_dir, "log_lines")


def read_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archive of parsed log entries."""
    return read_table(spark, tables_dir, "log_entries")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from the query plan."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)
