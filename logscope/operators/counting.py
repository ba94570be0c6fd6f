"""Counts, totals and exact percentiles that minimize shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    count,
    lit,
    sha2,
    when,
    xxhash64,
)

from logscope.functions.bitmaps import line_bitmap_agg, bitmap_word_start
from logscope.sources.tables import LINE_KEY


def deduplicate_lines(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate lines or entries, keeping only the line key and `columns`.

    Projecting first keeps unneeded large text columns out of the shuffle.
    """
    return rows.select(*LINE_KEY, *columns).distinct()


def partial_distinct_counts(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return partial counts of distinct lines or entries. Sum `entries` to get a group's total.

    Each row covers one bitmap word for a `file_name` and group, and `first_line` is its lowest
    line number. Unlike `deduplicate_lines`, this combines adjacent rows before the shuffle.
    """
    return rows.groupBy("file_name", *group_cols, bitmap_word_start()).agg(
        bit_count(line_bitmap_agg()).cast("bigint").alias("entries"),
        F.min("line_number").alias("first_line"),
    )


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each named column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Column, value_col: str = "entries") -> Column:
    """Build an aggregate that sums `value_col` over rows matching `condition`, or 0 if none do."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def content_fingerprint(*columns: str) -> Column:
    """Aggregate rows into an order-independent fingerprint, based on two 64-bit hashes per row."""
    hashes = (xxhash64(lit(seed), *columns).cast("decimal(28, 0)") for seed in range(2))
    return sha2(concat_ws(" ", count("*"), *map(F.sum, hashes)), 256)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all `rows` as a scalar subquery, usable in any expression."""
    return rows.agg(aggregate).scalar()


def gap_histogram(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a per-group histogram of working (non-idle) gaps for use with `percentile`.

    A working gap has 60,001 possible values, which bounds the number of rows per group.
    """
    counts = gaps.groupBy(*keys, "time_diff_ms").agg(count("*").alias("frequency"))
    return with_cumulative_counts(counts, keys, "time_diff_ms")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's cumulative frequency (`position`) and its group's total count (`size`).

    Intended for histograms whose values come from a bounded range.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return histogram.withColumns(
        {
            "position": F.sum("frequency").over(window.rowsBetween(start, 0)),
            "size": F.sum("frequency").over(window.rowsBetween(start, end)),
        }
    )


def reaches_percentile(percent: int) -> Column:
    """Check whether a histogram row's `position` is at least ceil(size * percent / 100)."""
    return col("position") * 100 >= col("size") * percent


def percentile(value_col: str, percent: int) -> Column:
    """Build an aggregate for the exact nearest-rank percentile of a cumulative histogram."""
    return F.min(when(reaches_percentile(percent), col(value_col)))
