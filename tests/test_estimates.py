"""Test that approximate aggregates and samples stay within their documented error bounds."""

import math

import pytest

from logscope.analyses import queries
from logscope.analyses.messages import approx_heavy_messages
from logscope.analyses.threads import sample_thread_timelines
from logscope.sources.tables import read_entries
from tests.builders import collect_sorted_rows
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_gap_percentiles_are_within_rank_error_bound(spark, tables):
    exact_rows = fetch_sql_rows(
        tables,
        """
        -- uses: archived_entries AS entries, gaps
        SELECT service, entry_time::DATE AS day, list(working_ms ORDER BY working_ms) FROM gaps
        WHERE working_ms IS NOT NULL GROUP BY GROUPING SETS ((service, day), (service))
        ORDER BY service, day NULLS FIRST
        """,
    )
    estimates = collect_sorted_rows(queries.approx_gap_percentiles(spark, tables))
    for (*expected_key, gaps), row in zip(exact_rows, estimates, strict=True):
        *actual_key, count, max_gap, p50, p95, p99 = row
        assert (actual_key, count, max_gap) == (expected_key, len(gaps), gaps[-1])
        assert p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_rows = fetch_sql_rows(
        tables,
        """
        -- uses: archived_entries AS entries, timed
        WITH days AS (
            SELECT service, entry_time::DATE AS day, count(*) AS entries,
                list_distinct(list(nullif(account_id, ''))) AS accounts,
                count(DISTINCT nullif(ip, '')) AS ips, count(DISTINCT nullif(message, '')) AS texts
            FROM timed WHERE ms IS NOT NULL GROUP BY ALL
        )
        SELECT service, day, entries, len(accounts), ips, texts, list_unique(flatten(list(accounts)
            OVER (PARTITION BY service ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)))
        FROM days ORDER BY service, day
        """,
    )
    for exact_row, row in zip(
        exact_rows,
        collect_sorted_rows(queries.approx_distinct_callers(spark, tables)),
        strict=True,
    ):
        assert row[:3] == exact_row[:3]
        for count, estimate in zip(exact_row[3:], row[3:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    entries = spark.range(500_000).selectExpr(
        "'app.log' AS file_name",
        "id AS line_number",
        "CASE WHEN id % 500 = 0 THEN 'barely' WHEN id % 10 = 1 THEN '' ELSE string(id) END message",
    )
    heavy_hitters = collect_sorted_rows(approx_heavy_messages(entries))
    assert heavy_hitters == [("", 50_000, 500_000), ("barely", 1_000, 500_000)]


@pytest.mark.parametrize("copies", [20, 400])
def test_redelivered_rows_do_not_evict_heavy_hitters(spark, copies):
    entries = spark.range(5_000).selectExpr(
        "'app.log' AS file_name",
        "id AS line_number",
        "if(id < 10, 'barely', string(id)) AS message",
        f"explode(sequence(1, if(id < 3000, 1, {copies}))) AS delivery",
    )
    assert collect_sorted_rows(approx_heavy_messages(entries)) == [
        ("barely", 10, 5_000)
    ]


def test_samples_ten_percent_of_complete_threads_deterministically(spark, tables):
    all_rows = fetch_sql_rows(
        tables,
        """
        -- uses: archived_entries AS entries, gaps
        SELECT file_name, line_number, thread, ts_text, message, time_diff_ms
        FROM gaps ORDER BY 1, 2
        """,
    )
    sample = collect_sorted_rows(queries.sample_thread_timelines(spark, tables))
    sampled_threads, all_threads = (
        {(row[0], row[2]) for row in rows} for rows in (sample, all_rows)
    )
    assert (
        abs(len(sampled_threads) - len(all_threads) / 10)
        <= 1.5 * math.sqrt(len(all_threads)) + 1
    )
    assert sample == [row for row in all_rows if (row[0], row[2]) in sampled_threads]

    repartitioned_df = (
        read_entries(spark, tables).filter("thread <> 'main'").repartition(3)
    )
    subset_sample_df = sample_thread_timelines(repartitioned_df)
    assert collect_sorted_rows(subset_sample_df) == [
        row for row in sample if row[2] != "main"
    ]
