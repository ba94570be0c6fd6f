"""Window functions over groups that are too large for one task.

A window partitioned by file or thread sends the whole group to a single task, and one log may hold
a third of all rows. To handle this skew, an `Ordering` splits every group into *slices*, contiguous
ranges such as a block of line numbers or a minute. Windows run within each slice, and only a row or
two per slice is ever sorted across a whole group.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from logscope.functions.times import MINUTE_MS, SECOND_MS, period_start

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

LINES_PER_BLOCK = 65_536
_FIRST_ROW = Window.unboundedPreceding

# The slice lengths that `time_ordering` can choose from; each divides the one before it.
_PERIODS_MS = (MINUTE_MS, SECOND_MS, 25, 1)

# Sentinel period length: skew detection counts a single line's duplicates as if they were a period.
_ONE_LINE = 0

_MAX_SLICE_ROWS_SETTING = "spark.logscope.maxSliceRows"
_SMALL_INPUT_BYTES_SETTING = "spark.logscope.smallInputBytes"
_MAX_SLICE_ROWS = 250_000
_SMALL_INPUT_BYTES = 16 << 20
_SAMPLES_PER_SLICE = 100
_NUM_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are grouped, sorted within each group, and split into slices.

    Attributes:
        keys: The grouping columns.
        by: The sort columns, ascending with nulls last. Rows that tie are treated as duplicates.
        slices: Non-null expressions, from coarse to fine, that together identify a row's slice.
            Their sort order must be consistent with `by`.
        piled: Whether a row may have so many duplicates that they must be removed before slicing.
    """

    keys: Sequence[str]
    by: Sequence[str]
    slices: Sequence[Column | str]
    piled: bool = False

    @property
    def slice_columns(self) -> list[str]:
        """The names of the columns that `label` adds."""
        return [f"_slice_{index}" for index in range(len(self.slices))]

    @property
    def slice_key(self) -> list[str]:
        """The partition key for one slice of one group; numeric columns go first to sort faster."""
        return [*self.slice_columns, *self.keys]

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `slice_columns` to every row."""
        return rows.withColumns(
            dict(zip(self.slice_columns, map(as_column, self.slices)))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add the slice columns and repartition by `slice_key`.

        A window would trigger the same shuffle unless the input is already partitioned by the
        grouping keys, in which case it would leave each whole group in a single task.
        """
        return self.label(rows.distinct() if self.piled else rows).repartition(
            *self.slice_key
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Repartition with `spread`, then deduplicate without an additional shuffle."""
        flagged = self.spread(rows).withColumn(
            "_is_copy", self.next_is_copy(self.within_slice())
        )
        return flagged.filter("NOT _is_copy").drop("_is_copy")

    def next_is_copy(self, window: WindowSpec) -> Column:
        """Return whether the next row in `window` has the same sort key as the current row."""
        matches = [lead(name).over(window).eqNullSafe(col(name)) for name in self.by]
        return functools.reduce(operator.and_, matches)

    def within_slice(self) -> WindowSpec:
        """Return a window over one slice, for rows partitioned by `cut`."""
        return Window.partitionBy(*self.slice_key).orderBy(
            *map(asc_nulls_last, self.by)
        )

    def across_slices(self) -> WindowSpec:
        """Return a window over a whole group, for a DataFrame with only a few rows per slice."""
        return Window.partitionBy(*self.keys).orderBy(*map(asc_nulls_last, self.by))


def line_block() -> Column:
    """Return the first line number of the block that contains a row's `line_number`."""
    return period_start(col("line_number"), LINES_PER_BLOCK)


def line_ordering(*keys: str) -> Ordering:
    """Order rows by line number, sliced into blocks of lines."""
    return Ordering(keys, ["line_number"], [line_block()])


def instant_ordering(*keys: str) -> Ordering:
    """Order rows by time. Assumes one row per group and `time_ms`, which bounds the slice size."""
    return Ordering(keys, ["time_ms"], [period_start(col("time_ms"), 10 * MINUTE_MS)])


def time_ordering(
    rows: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str] = (),
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Ordering:
    """Order entries by `time_ms`, then by the `ties` columns, then by `line_number`.

    Slices default to one minute. A skewed minute is split into seconds, and so on down to one
    millisecond. A stuck clock can skew even a single millisecond, which is then split into blocks
    of lines. Entries with a null time sort last and are also split into blocks of lines.

    Args:
        rows: The cheapest DataFrame that provides the entries' keys and times. If it is large,
            it is scanned eagerly to detect skew.
        parse: Extracts keys and times from `rows`; applied only to a small sample.
    """
    time = coalesce("time_ms", lit(2**62))
    starts = [period_start(time, period_ms) for period_ms in _PERIODS_MS]
    skewed_buckets = _find_skewed_buckets(rows, keys, parse)

    # Split a period only if all its enclosing periods are split too, which preserves slice order.
    slices, is_skewed = [starts[0]], lit(True)
    for period_ms, start, subperiod_start in zip_longest(
        _PERIODS_MS, starts, starts[1:]
    ):
        if not skewed_buckets[period_ms]:
            is_skewed = lit(False)
            break
        is_skewed &= _hash_bucket(keys, start).isin(skewed_buckets[period_ms])
        if subperiod_start is not None:
            slices.append(when(is_skewed, subperiod_start).otherwise(0))

    needs_line_split = col("time_ms").isNull() | is_skewed
    slices += [when(needs_line_split, col(name)).otherwise("") for name in ties]
    slices.append(when(needs_line_split, line_block()).otherwise(0))
    return Ordering(
        keys,
        ["time_ms", *ties, "line_number"],
        slices,
        piled=bool(skewed_buckets[_ONE_LINE]),
    )


def with_bounded_window(
    rows: DataFrame, ordering: Ordering, window_columns: WindowColumns, reach: int = 1
) -> DataFrame:
    """Add `window_columns` that look at most `reach` rows ahead, or behind if it is negative.

    Duplicate rows are removed.
    """
    return _apply_window_across_slices(
        ordering.cut(rows), ordering, window_columns, reach
    )


def with_next(rows: DataFrame, ordering: Ordering, **lead_columns: str) -> DataFrame:
    """Add values from the next row, as in `with_next(rows, ordering, next_ms="time_ms")`.

    Deduplicates by keeping each row's last duplicate, whose `lead` is the next distinct row.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        values = {
            name: lead(source).over(window) for name, source in lead_columns.items()
        }
        return {**values, "_is_copy": ordering.next_is_copy(window)}

    windowed = _apply_window_across_slices(
        ordering.spread(rows), ordering, build_columns, reach=1
    )
    return windowed.filter("NOT _is_copy").drop("_is_copy")


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` that supports partial aggregation. Null until the first value.

    Attributes:
        per: Additional partition columns that apply only to this aggregate.
    """

    aggregate: Callable[[str], Column]
    value: Column | str
    per: tuple[str, ...] = ()

    @classmethod
    def sum(cls, value: Column | str) -> "Running":
        """Create a running sum."""
        return cls(F.sum, value)

    @classmethod
    def max(cls, value: Column | str, per: tuple[str, ...] = ()) -> "Running":
        """Create a running maximum."""
        return cls(F.max, value, per)

    @classmethod
    def min(cls, value: Column | str) -> "Running":
        """Create a running minimum."""
        return cls(F.min, value)


def with_running_totals(
    rows: DataFrame,
    ordering: Ordering,
    *,
    include_own: bool = True,
    carry_from: DataFrame | None = None,
    **totals: Running,
) -> DataFrame:
    """Add running aggregates within each group. Duplicates aren't removed.

    Each slice is seeded with one extra row that holds the totals of the preceding slices, so its
    window can be evaluated independently.

    Args:
        carry_from: A cheaper DataFrame than `rows` that has the same slices with the same totals.
    """
    values = {name: as_column(total.value) for name, total in totals.items()}
    sliced = ordering.label(rows if carry_from is None else carry_from).withColumns(
        values
    )
    combined = ordering.label(rows).withColumns({**values, "_is_row": lit(True)})
    running_columns = []
    for per in sorted({total.per for total in totals.values()}):
        sub_ordering = Ordering(
            [*ordering.keys, *per], ["_is_row", *ordering.by], ordering.slices
        )
        aggregates = {
            name: total.aggregate for name, total in totals.items() if total.per == per
        }
        seed_rows = _preceding_slice_totals(
            sliced, sub_ordering, aggregates
        ).withColumn("_is_row", lit(False))
        combined = combined.unionByName(seed_rows, allowMissingColumns=True)
        running_window = sub_ordering.within_slice().rowsBetween(
            _FIRST_ROW, 0 if include_own else -1
        )
        running_columns.append(
            {name: agg(name).over(running_window) for name, agg in aggregates.items()}
        )
    combined = combined.repartition(*ordering.slice_key)
    for columns in running_columns:
        combined = combined.withColumns(columns)
    return combined.filter("_is_row").drop("_is_row", *ordering.slice_columns)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`; return a `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def _apply_window_across_slices(
    sliced: DataFrame, ordering: Ordering, window_columns: WindowColumns, reach: int
) -> DataFrame:
    """Compute `window_columns` per slice, then recompute rows whose frame crosses a slice boundary.

    The second window reads only the boundary rows of each slice. Both branches share one shuffle.
    """
    window = ordering.within_slice()
    near_start = row_number().over(window) <= abs(reach)
    near_end = lead(lit(True), abs(reach)).over(window).isNull()
    needs_recompute, is_context = (
        (near_end, near_start) if reach > 0 else (near_start, near_end)
    )
    flagged = sliced.withColumns(
        {**window_columns(window), "_unsettled": needs_recompute, "_needed": is_context}
    )
    boundary_rows = (
        flagged.filter("_unsettled OR _needed")
        .withColumns(window_columns(ordering.across_slices()))
        .filter("_unsettled")
    )
    result = flagged.filter("NOT _unsettled").unionByName(boundary_rows)
    return result.drop("_unsettled", "_needed", *ordering.slice_columns)


def _preceding_slice_totals(
    sliced: DataFrame,
    ordering: Ordering,
    aggregates: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per slice, with the aggregates over all preceding slices."""
    slice_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.slice_columns)
    preceding_window = slice_window.rowsBetween(_FIRST_ROW, -1)
    return (
        sliced.groupBy(*ordering.slice_key)
        .agg(*(agg(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg(name).over(preceding_window) for name, agg in aggregates.items()}
        )
    )


def _find_skewed_buckets(
    rows: DataFrame, keys: Sequence[str], parse: Callable[[DataFrame], DataFrame]
) -> dict[int, list[int]]:
    """Map each slice length to the `_hash_bucket` of every group and period with too many rows.

    Counts are estimated from a random sample. They affect only slice boundaries, never query
    results. Hashing bounds the number of buckets while covering any number of skewed periods; a
    small period that collides with a skewed one is just split more finely than necessary.
    """
    conf = rows.sparkSession.conf
    skewed_buckets: dict[int, list[int]] = {
        period_ms: [] for period_ms in (*_PERIODS_MS, _ONE_LINE)
    }
    if _estimate_input_bytes(rows) < int(
        conf.get(_SMALL_INPUT_BYTES_SETTING, str(_SMALL_INPUT_BYTES))
    ):
        return skewed_buckets

    max_rows = int(conf.get(_MAX_SLICE_ROWS_SETTING, str(_MAX_SLICE_ROWS)))
    rows_per_sample = max(1, max_rows // _SAMPLES_PER_SLICE)
    start = when(col("length") == _ONE_LINE, col("line_number")).otherwise(
        col("time_ms") - pmod("time_ms", "length")
    )
    skewed_periods = (
        parse(rows.sample(1 / rows_per_sample, seed=0))
        .withColumn("length", explode(lit(list(skewed_buckets))))
        .groupBy(*keys, "length", start.alias("start"))
        .agg((count(start) * rows_per_sample).alias("rows"))
        .filter(col("rows") > max_rows)
        .select("length", _hash_bucket(keys, col("start")))
        .distinct()
    )
    for period_ms, bucket in skewed_periods.collect():
        skewed_buckets[period_ms].append(bucket)
    return skewed_buckets


def _hash_bucket(keys: Sequence[str], start: Column) -> Column:
    return pmod(xxhash64(*keys, start.cast("bigint")), lit(_NUM_HASH_BUCKETS))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source of `rows` from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
