"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    length,
    lit,
    sequence,
)

from logscope.functions.times import period_start
from logscope.operators.ordering import (
    Ordering,
    Running,
    as_column,
    with_running_totals,
)

_BITS_PER_LEVEL = 4


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join in which Spark can always split skewed partitions of `rows`.

    Spark broadcasts `lookup` if it is small at runtime, and otherwise splits a skewed partition
    across several tasks. It skips that optimization when the join shares its partitioning with an
    adjacent aggregation. A null-safe comparison avoids this by using a different partitioning.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys` on all columns of `keys`."""
    return lookup_join(rows, keys.distinct(), keys.columns, "semi")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would send each whole group to one task."""
    group_totals = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(rows, group_totals, keys)


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    slice_length: int,
    **totals: Running,
) -> DataFrame:
    """Add `totals` to each row, computed over events with the same keys at or before its position.

    Use `Running.max` of a struct that starts with the position to get the latest event. Rows are
    never joined directly to events: both sides are aggregated to one row per key and position, go
    through one sliced running window, and the result is joined back. Rows with a null key get nulls.

    Args:
        position_col: An integer column in both tables, such as a time or a line number.
        slice_length: Number of positions per slice, which bounds the slice's row count.
    """
    on = [*keys, position_col]
    probes = rows.select(*on, lit(True).alias("_asked")).dropna()
    values = [as_column(total.value).alias(name) for name, total in totals.items()]
    combined = events.select(*on, *values).unionByName(probes, allowMissingColumns=True)
    position_totals = combined.groupBy(*on).agg(
        F.max("_asked").alias("_asked"),
        *(total.aggregate(name).alias(name) for name, total in totals.items()),
    )
    running_totals = with_running_totals(
        position_totals,
        Ordering(keys, [position_col], [period_start(col(position_col), slice_length)]),
        carry_from=combined,
        **{name: Running(total.aggregate, name) for name, total in totals.items()},
    )
    return rows.join(running_totals.filter("_asked").select(*on, *totals), on, "left")


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    """Join `points` to `intervals` on `keys` where `start <= position < end`.

    Intervals are assigned to levels by length, each with bins 16 times as wide as the level below.
    An interval is exploded into the few bins it overlaps on its level, and a point probes one bin
    on each level present for its keys. This gives an equi-join for intervals of any length, and a
    point is only compared with intervals that contain it or end within their own length of it.

    Args:
        position, start, end: Integer expressions. Apart from the join keys, the two tables must
            not share any column names.
    """
    level = col("_level")

    def get_bin(value: Column) -> Column:
        return call_function(
            "shiftright", value.cast("bigint"), level * _BITS_PER_LEVEL
        )

    length_bits = length(F.bin(end - start)) - 1
    leveled = intervals.filter(start < end).withColumn(
        "_level", floor(length_bits / _BITS_PER_LEVEL).cast("int")
    )
    binned = leveled.withColumn(
        "_bin", explode(sequence(get_bin(start), get_bin(end - 1)))
    )
    probes = lookup_join(points, leveled.select(*keys, level).distinct(), keys)
    candidates = lookup_join(
        probes.withColumn("_bin", get_bin(position)), binned, ["_bin", "_level", *keys]
    )
    return candidates.filter((start <= position) & (position < end)).drop(
        "_level", "_bin"
    )
