"""Manage the shared directory for intermediate tables and default job outputs."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logscope.sources.paths import Location, literal_pattern

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_dirs: ContextVar[list[Location] | None] = ContextVar(
    "scratch_folders", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder that lasts as long
    as the process.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/logscope-{app_id}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a `new_shared_path` for intermediate data, cleaned up by any active `scratch_scope`."""
    path = new_shared_path(spark, label)
    if (tracked_dirs := _scratch_dirs.get()) is not None:
        tracked_dirs.append(Location(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the intermediate tables created within this scope."""
    token = _scratch_dirs.set(tracked_dirs := [])
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for scratch_dir in tracked_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write `rows` to a Parquet table in the shared directory and read it back.

    This truncates lineage and tolerates executor loss. It also gives Spark accurate size
    statistics, so downstream joins broadcast the result exactly when it is small enough.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. Fail if `path` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_pattern(path))


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="logscope-", ignore_cleanup_errors=True)
