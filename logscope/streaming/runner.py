"""Write a stream to a store, applying each micro-batch exactly once."""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logscope.sources.store import Batch, Store
from logscope.workspace import is_local

# Lateness is unbounded, so state is never evicted. RocksDB keeps it on disk, and changelog
# checkpointing uploads only each batch's changes. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    stream: DataFrame,
    output_dir: str,
    merge_fn: Callable[[DataFrame, Batch], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `merge_fn` with the new or updated rows of each micro-batch and commit its writes.

    Args:
        trigger_interval: A processing-time interval such as `"1 minute"`. If omitted, the job
            processes all available data and stops.
    """
    store = Store(stream.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(
            functools.partial(merge_fn, batch_df), f"micro-batch-{batch_id}"
        ):
            # The job stopped between the store commit and Spark's checkpoint commit. The tables
            # are up to date, but the batch must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_state_settings(stream.sparkSession):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", str(store.root / "_checkpoint"))
            .trigger(**trigger_options)
            .foreachBatch(process_batch)
            .start()
        )


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults, then restore the session. Queries copy the config at startup."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
