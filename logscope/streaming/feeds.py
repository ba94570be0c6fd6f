"""Streaming sources for log lines, entries and uploads."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from logscope.sources.tables import LINE_KEY, SCHEMAS, read_table, table_path
from logscope.workspace import new_shared_path


def watch(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark would skip a file that is moved in with a timestamp over a week old.
    return reader.option("maxFileAge", "36500d").parquet(str(source_dir))


def first_deliveries(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate a stream of entries, selecting only the deduplication key and `columns`.

    State is retained indefinitely. If lateness is bounded, callers can set a watermark on
    `collected_at`, which duplicates share: state then expires, and rows older than the watermark
    are dropped.
    """
    dedup_key = [*LINE_KEY, "collected_at"]
    return entries.select(*dedup_key, *columns).dropDuplicates(dedup_key)


def replay(
    spark: SparkSession, tables_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a full archived table in roughly `num_batches` micro-batches to backfill a job.

    The file source consumes whole files, so a table with too few is first copied to smaller files.
    """
    df = read_table(spark, tables_dir, table)
    source_dir = table_path(tables_dir, table)
    if len(df.inputFiles()) < max(num_batches, 2):
        source_dir = new_shared_path(spark, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = spark.read.schema(df.schema).parquet(source_dir)
    return watch(
        spark, source_dir, table, math.ceil(len(df.inputFiles()) / num_batches)
    )
