"""Time-based train/test splitting, so models are evaluated on days after their training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from logscope.functions.times import DAY_MS, period_start


def on_latest_days(rows: DataFrame, time_ms_col: str, num_days: int) -> Column:
    """Return a predicate that matches `time_ms_col` on the last `num_days` distinct dates in `rows`."""
    time_ms = col(time_ms_col)
    dates = rows.select(period_start(time_ms, DAY_MS).alias("day")).distinct()
    cutoff_ms = dates.orderBy(desc("day")).limit(num_days).agg(F.min("day")).first()[0]
    return time_ms >= lit(cutoff_ms)
