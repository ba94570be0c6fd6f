"""Top-k selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from logscope.operators.ordering import (
    Ordering,
    Running,
    as_column,
    with_running_totals,
)
from logscope.workspace import materialize

# Up to this k, Spark prunes each group to its first k rows in every task before the shuffle.
_MAX_PRUNED_K = 1_000


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return each group's first `k` rows by ascending `order_by`; negate a metric to get the largest.

    No whole group is shuffled to one partition: each task emits at most `k` rows per group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k == 1:
        value_columns = [name for name in rows.columns if name not in keys]
        first_row = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
        return (
            rows.groupBy(*keys)
            .agg(first_row)
            .select(*keys, "_first.*")
            .select(*rows.columns)
        )
    if k <= _MAX_PRUNED_K:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = rows.withColumn("_rank", row_number().over(window))
    else:
        ranked = with_rank(rows, keys, order_by, "_rank")
    return ranked.filter(col("_rank") <= k).drop("_rank")


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted ascending by `order_by`.

    The rows are evenly range-partitioned, and the partitions serve as slices. Spark picks the range
    boundaries by sampling, so the result is materialized before anything depends on it.
    """
    order_columns = {
        f"_order_{index}": as_column(column) for index, column in enumerate(order_by)
    }
    partitioned = materialize(
        rows.withColumns(order_columns)
        .repartitionByRange(*keys, *order_columns)
        .withColumn("_range", spark_partition_id()),
        "ranges",
    )
    ordering = Ordering(keys, list(order_columns), ["_range"])
    return with_running_totals(
        partitioned, ordering, **{rank_column: Running.sum(lit(1))}
    ).select(*rows.columns, rank_column)
