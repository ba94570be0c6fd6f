"""Test that sliced windows match standard Spark windows and split skewed partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    lit,
    row_number,
)

from logscope.operators.joins import asof_join, range_join
from logscope.operators.ordering import (
    Running,
    time_ordering,
    with_bounded_window,
    with_running_totals,
)
from logscope.operators.ranking import top_k, with_rank
from tests.builders import collect_sorted_rows, table


def make_reference_window():
    return Window.partitionBy("log").orderBy(asc_nulls_last("time_ms"), "line_number")


@pytest.fixture
def events(spark):
    rng = random.Random(1)

    def sample_time_ms():
        return rng.choice([None, 5, rng.randrange(-2_000, 2_000), rng.randrange(10**7)])

    rows = [
        (rng.choice("aaab"), n * 997, sample_time_ms(), rng.randrange(9))
        for n in range(-99, 400)
    ]
    return table(
        spark, rows, "log string, line_number bigint, time_ms bigint, value int"
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("reach", [1, 4, -1, -3])
def test_bounded_window_spans_slice_boundaries(events, reach):
    def build_columns(window):
        bounded_window = window.rowsBetween(*sorted([0, reach]))
        return {"nearby": collect_list("line_number").over(bounded_window)}

    sliced_df = with_bounded_window(
        events.union(events), time_ordering(events, ["log"]), build_columns, reach
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        events.withColumns(build_columns(make_reference_window()))
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("include_own", [True, False])
def test_running_totals_span_slice_boundaries(events, include_own):
    cumulative_window = make_reference_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    sliced_df = with_running_totals(
        events,
        time_ordering(events, ["log"]),
        include_own=include_own,
        total=Running.sum("value"),
        highest=Running.max("line_number", per=("value",)),
    )
    running_max = (
        F.max("line_number")
        .over(cumulative_window.partitionBy("log", "value"))
        .alias("highest")
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        events.select(
            "*", F.sum("value").over(cumulative_window).alias("n"), running_max
        )
    )


@pytest.mark.parametrize(
    "time_ms",
    [
        "id * 1000",
        "id DIV 20",
        "id % 60000",
        "id DIV 2000",
        "7",
        "CAST(NULL AS BIGINT)",
    ],
    ids=[
        "steady",
        "one minute",
        "merged hosts",
        "one second",
        "stuck clock",
        "unreadable",
    ],
)
def test_skewed_key_is_split_for_any_timestamp_distribution(spark, configure, time_ms):
    configure(
        {"spark.logscope.smallInputBytes": 0, "spark.logscope.maxSliceRows": 50_000}
    )
    columns = ["'a' AS log", "id AS line_number", f"{time_ms} AS time_ms"]
    skewed_df = spark.range(1_000_000).selectExpr(*columns)
    ordering = time_ordering(skewed_df, ["log"])
    slice_sizes_df = ordering.cut(skewed_df).groupBy(*ordering.slice_key).count()
    slice_count, max_slice_rows = slice_sizes_df.agg(count("*"), F.max("count")).first()
    assert max_slice_rows <= 100_000
    assert slice_count <= 20_000


@pytest.mark.parametrize(
    "time_ms", ["7", "CAST(NULL AS BIGINT)"], ids=["timed", "untimed"]
)
def test_duplicate_rows_do_not_cause_task_skew(spark, configure, time_ms):
    configure({"spark.logscope.smallInputBytes": 0})
    duplicates_df = spark.range(1_000_000).selectExpr(
        "'a' log", "1 line_number", f"{time_ms} time_ms"
    )
    assert time_ordering(duplicates_df, ["log"]).spread(duplicates_df).count() == 1


def test_ranks_match_standard_window(events, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    order_by = [-col("value"), "line_number"]
    expected_df = events.withColumn(
        "n", row_number().over(Window.partitionBy("log").orderBy(order_by))
    )
    assert collect_sorted_rows(
        with_rank(events, ["log"], order_by, "n")
    ) == collect_sorted_rows(expected_df)
    for k in (1, 3):
        assert collect_sorted_rows(
            top_k(events, ["log"], order_by, k)
        ) == collect_sorted_rows(expected_df.filter(f"n <= {k}").drop("n"))


def test_asof_join_includes_events_at_the_same_position(spark):
    left_df = table(
        spark,
        [("a", 0), ("a", 5), ("a", 5), ("a", 99), (None, 5)],
        "key string, at int",
    )
    events_df = table(
        spark, [("a", 5), ("a", 1), ("b", 0), (None, 0)], "key string, at int"
    )
    joined_df = asof_join(
        left_df, events_df, ["key"], "at", 4, seen=Running.sum(lit(1))
    )
    assert collect_sorted_rows(joined_df) == [
        (None, 5, None),
        ("a", 0, None),
        ("a", 5, 2),
        ("a", 5, 2),
        ("a", 99, 2),
    ]


def test_all_oversized_slices_are_split_regardless_of_count(spark, configure):
    configure({"spark.logscope.smallInputBytes": 0, "spark.logscope.maxSliceRows": 10})
    skewed_df = spark.range(5_000 * 30).selectExpr(
        "'a' log", "id line_number", "id * 2000 time_ms"
    )
    ordering = time_ordering(skewed_df, ["log"])
    assert (
        ordering.label(skewed_df)
        .groupBy(*ordering.slice_key)
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_range_join_matches_brute_force_join(spark, as_if_huge):
    rng = random.Random(2)
    positions = [
        rng.randrange(-(4**exponent), 4**exponent)
        for exponent in range(25)
        for _ in range(6)
    ]
    points_df = table(
        spark,
        [(rng.choice("ab"), position) for position in positions],
        "key string, at bigint",
    )
    intervals = [
        (rng.choice("ac"), *rng.choices(positions[:n], k=2))
        for n in range(1, len(positions))
    ]
    intervals_df = table(spark, intervals, "key string, start bigint, end bigint")
    joined_df = range_join(
        points_df, intervals_df, ["key"], *map(col, ("at", "start", "end"))
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        points_df.join(intervals_df, "key").filter("start <= at AND at < end")
    )
