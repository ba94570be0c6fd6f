"""Column expressions for parsing file and thread names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
)

_ROTATION_SUFFIX = r"\.(\d{1,9})\z"


def extract_service(file_name: Column | str = "file_name") -> Column:
    """Extract the service from a log file name, e.g. `billing` from `billing-host7.log`."""
    return substring_index(file_name, "-", 1).alias("service")


def extract_thread_pool(thread: Column | str = "thread") -> Column:
    """Extract the pool name by stripping trailing digits from the thread name."""
    return rtrim(thread, lit("0123456789")).alias("pool")


def extract_report_name(file_name: Column | str = "file_name") -> Column:
    """Extract the report name by stripping the extension from the log file name."""
    return regexp_replace(file_name, r"\.[^.]*\z", "").alias("report_name")


def rotation_sort_key(file_name: Column | str = "file_name") -> Column:
    """Build a key that sorts rotated files oldest first: `app.log.2`, `app.log.1`, `app.log`."""
    padded_index = lpad(regexp_extract(file_name, _ROTATION_SUFFIX, 1), 9, "0")
    return translate(padded_index, "0123456789", "9876543210").alias("rotation_rank")


def unrotated_name(file_name: Column | str = "file_name") -> Column:
    """Strip the rotation suffix from a file name, e.g. `app.log.2` becomes `app.log`."""
    return regexp_replace(file_name, _ROTATION_SUFFIX, "").alias("log_name")


def null_if_empty(column: str) -> Column:
    """Convert empty strings to null so that aggregates ignore them too."""
    return nullif(col(column), lit(""))
