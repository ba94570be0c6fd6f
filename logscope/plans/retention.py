"""Retention policy: roll up expired routine (non-error) entries by day, and retain all errors.

Routine entries are partitioned by collection day, so expiring a day needs no rewrite: a single
commit drops its partition and appends its totals. `Store.unused_folders` then lists the files that
no table references any more.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, unix_millis, zeroifnull

from logscope.functions.levels import is_error
from logscope.functions.names import extract_service
from logscope.functions.times import utc_date, working_gap
from logscope.operators.counting import content_fingerprint, sum_columns
from logscope.operators.timing import parse_timestamps, with_gaps
from logscope.sources.store import Batch, Store, Table, by_day
from logscope.sources.tables import LINE_KEY, SCHEMAS
from logscope.workspace import materialize

_ENTRY_SCHEMA = f"{SCHEMAS['log_entries']}, time_diff_ms bigint"
_COLLECTED_DAY = by_day("unix_millis(collected_at)")
_SERVICE_DAY_KEY = ["service", "collected_day"]

ROUTINE_ENTRIES = Table("routine_entries", _ENTRY_SCHEMA, partition=_COLLECTED_DAY)
ERROR_ENTRIES = Table("error_entries", _ENTRY_SCHEMA, partition=_COLLECTED_DAY)
EXPIRED_TOTALS = Table(
    "expired_totals",
    """
    service string, collected_day date, expired_entries bigint, expired_busy_ms bigint,
    freed_bytes bigint
    """,
)


def store_entries(entries: DataFrame, folder: str) -> None:
    """Initialize a store with the deduplicated entries and their gaps. The load is idempotent.

    Raises:
        ValueError: If the store was already initialized with different entries.
    """

    def load(batch: Batch) -> None:
        if batch.parts:
            raise ValueError(f"{batch.root} already holds other entries")
        gaps = materialize(with_gaps(parse_timestamps(entries)), "gaps")
        batch.write(ROUTINE_ENTRIES, gaps.filter(~is_error()))
        batch.write(ERROR_ENTRIES, gaps.filter(is_error()))

    Store(entries.sparkSession, folder).apply(
        load, entries.agg(content_fingerprint(*LINE_KEY)).first()[0]
    )


def expire_entries(spark: SparkSession, folder: str, keep_days: int = 14) -> None:
    """Remove the routine entries collected `keep_days` or more before the latest day.

    Retained entries and their gaps are unchanged. A day's totals are written in the same commit
    that drops its partition, so reruns and interruptions can't double-count it.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, not {keep_days}")
    store = Store(spark, folder)
    routine_days = store.partitions(ROUTINE_ENTRIES)
    latest_day = max(routine_days | store.partitions(ERROR_ENTRIES), default=0)
    expired_days = {day for day in routine_days if day <= latest_day - keep_days}

    def expire_partitions(batch: Batch) -> None:
        freed_bytes = F.sum(octet_length("message")).alias("freed_bytes")
        expired_entries = batch.read(ROUTINE_ENTRIES, partitions=expired_days)
        batch.write(
            EXPIRED_TOTALS, _daily_totals(expired_entries, "expired", freed_bytes)
        )
        batch.drop_partitions(ROUTINE_ENTRIES, expired_days)

    if expired_days:
        store.apply(expire_partitions)


def read_retained_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries that haven't expired."""
    store = Store(spark, folder)
    return store.read(ROUTINE_ENTRIES).unionByName(store.read(ERROR_ENTRIES))


def retention_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and busy time of retained and expired entries per service and day."""
    retained_totals = _daily_totals(read_retained_entries(spark, folder), "kept")
    combined_totals = retained_totals.unionByName(
        Store(spark, folder).read(EXPIRED_TOTALS), allowMissingColumns=True
    )
    metrics = (
        "kept_entries",
        "expired_entries",
        "kept_busy_ms",
        "expired_busy_ms",
        "freed_bytes",
    )
    return (
        combined_totals.groupBy(*_SERVICE_DAY_KEY).agg(*sum_columns(*metrics)).fillna(0)
    )


def _daily_totals(entries: DataFrame, prefix: str, *extra_aggs: Column) -> DataFrame:
    day = utc_date(unix_millis("collected_at")).alias("collected_day")
    return entries.groupBy(extract_service(), day).agg(
        count("*").alias(f"{prefix}_entries"),
        zeroifnull(F.sum(working_gap())).alias(f"{prefix}_busy_ms"),
        *extra_aggs,
    )
