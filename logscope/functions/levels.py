"""Log levels. Matching is exact and case-sensitive, so `error` and `WARNI` match no level."""

from pyspark.sql import Column
from pyspark.sql.functions import col

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
ALERT_LEVELS = ("WARN", "ERROR", "FATAL")
ERROR_LEVELS = ("ERROR", "FATAL")


def is_error() -> Column:
    """Check whether an entry's level is ERROR or FATAL."""
    return col("log_level").isin(*ERROR_LEVELS).alias("is_error")


def is_alert() -> Column:
    """Check whether an entry's level is WARN or higher."""
    return col("log_level").isin(*ALERT_LEVELS)
