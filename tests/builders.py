"""Helpers for building synthetic test data."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logscope.sources.tables import SCHEMAS

BASE_TIME = datetime(2026, 1, 5, tzinfo=UTC)

BASIC_LOG = """\
# log opened
[04-01-25 10:00:00:000 IST] [main] [10.0.0.1] [a1] INFO  app.Boot:10 - start
[04-01-25 10:00:00:100 IST] [w-1] [10.0.0.2] [a2] DEBUG app.Job:21 - poll "q"
[04-01-25 10:00:00:900 IST] [w-1] [10.0.0.2] [a2] DEBUG app.Job:21 - poll q
[04-01-25 10:00:01:250 IST] [main] [10.0.0.1] [a1] ERROR app.Db:77 - failed: a - b
java.io.IOException: "closed"
    at app.Db.read(Db.java:77)
[04-01-25 10:00:01:800 IST] [w-1] [10.0.0.2] [a2] DEBUG app.Job:21 - poll q
[04-01-25 10:00:02:000 IST] [w-2] [] [] WARN  app.Job:30 - idle
"""
BASIC_FINDINGS = (
    "Thread with maximum total time difference: w-1 with total time taken: 1700 ms",
    "Log message printed maximum times: poll q with count: 3",
    "Maximum time a thread stopped at a line: 2 with time difference: 1250 ms",
)


def timestamp_at(ms: int) -> datetime:
    """Return the timestamp `ms` milliseconds after `BASE_TIME`."""
    return BASE_TIME + timedelta(milliseconds=ms)


def format_log_timestamp(ms: int | None) -> str:
    """Return `timestamp_at(ms)` in log format, or an unparseable string if `ms` is None."""
    return (
        "no time"
        if ms is None
        else f"{timestamp_at(ms):%m-%d-%y %H:%M:%S}:{ms % 1000:03d}"
    )


def make_header(ms: int | None, message: str = "tick", thread: str = "main") -> str:
    """Build a valid log header line."""
    return f"[{format_log_timestamp(ms)} UTC] [{thread}] [ip] [acct] INFO  app.A:1 - {message}"


def make_entry(line_number: int, ms: int | None, **overrides) -> tuple:
    """Build a `log_entries` row. Keyword arguments override the default field values."""
    defaults = {
        "file_name": "shop-1.log",
        "line_number": line_number,
        "ts_text": format_log_timestamp(ms),
        "zone_name": "UTC",
        "thread": "main",
        "ip": "ip",
        "account_id": "acct",
        "log_level": "INFO",
        "class_name": "app.A",
        "class_line": "1",
        "message": "tick",
        "collected_at": timestamp_at(ms or 0),
    }
    return tuple((defaults | overrides).values())


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or a table name in `SCHEMAS`."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(spark: SparkSession, text: str, step: int = 1) -> DataFrame:
    """Build a `log_lines` DataFrame for `app.log`, with line numbers multiplied by `step`."""
    numbered = enumerate(text.splitlines(), start=1)
    return table(
        spark, [("app.log", n * step, t, BASE_TIME) for n, t in numbered], "log_lines"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    sorted_table = selected_df.orderBy(*selected_df.columns).toArrow()
    return [tuple(row.values()) for row in sorted_table.to_pylist()]
