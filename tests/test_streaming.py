"""Check that streaming jobs update their tables for late data and restart without data loss or duplicates."""

import functools
import itertools

import pyarrow.parquet as pq
import pytest

from logscope.sources.store import Store
from logscope.streaming import (
    account_sessions,
    assembly,
    error_rates,
    leaderboards,
    stall_alerts,
    task_timeouts,
    upload_summaries,
)
from logscope.streaming.feeds import replay, watch
from tests.builders import (
    BASE_TIME,
    make_arrow_table,
    timestamp_at,
    make_entry,
    make_header,
    collect_sorted_rows,
    table,
)
from tests.stops import partitions_read

MINUTE_MS = 60_000
DAY_MS = 1_440 * MINUTE_MS


@pytest.fixture
def live(spark, tmp_path):
    """Return a factory for job runners; each runner call writes one input file and restarts the job."""

    def make_job_runner(start_job, source_table):
        input_dir = tmp_path / "inbox"
        file_ids = itertools.count()
        input_dir.mkdir()

        def run_batch(*rows) -> Store:
            pq.write_table(
                make_arrow_table(list(rows), source_table),
                input_dir / f"{next(file_ids)}.parquet",
            )
            start_job(
                watch(spark, str(input_dir), source_table), str(tmp_path / "job")
            ).awaitTermination()
            return Store(spark, str(tmp_path / "job"))

        return run_batch

    return make_job_runner


def test_entries_are_reassembled_for_late_lines_and_headers(live):
    run_batch = live(assembly.start_entry_assembly, "log_lines")

    def make_line(line_number, text):
        return ("app.log", line_number, text, BASE_TIME)

    store = run_batch(
        make_line(5_000, "early"), make_line(9_000, "last"), make_line(2, "[torn")
    )
    assert collect_sorted_rows(store.read(assembly.ENTRIES)) == []
    store = run_batch(make_line(1, make_header(0, "first")), make_line(2, "[torn"))
    assert collect_sorted_rows(store.read(assembly.ENTRIES), "message") == [
        ("first\nearly\nlast",)
    ]
    store = run_batch(make_line(7_000, make_header(1, "second")))
    assert collect_sorted_rows(store.read(assembly.ENTRIES), "message") == [
        ("first\nearly",),
        ("second\nlast",),
    ]
    assert collect_sorted_rows(store.read(assembly.QUARANTINE), "line_number") == [(2,)]


def test_stall_alerts_are_raised_updated_and_retracted(live):
    run_batch = live(stall_alerts.start_stall_alerts, "log_entries")

    def ingest_and_get_alerts(*entries):
        alerts_df = run_batch(*entries).read(stall_alerts.STALL_ALERTS)
        return collect_sorted_rows(
            alerts_df, "line_number", "resumed_line", "time_diff_ms"
        )

    assert ingest_and_get_alerts(make_entry(1, -10_000), make_entry(9, 120_000)) == []
    assert ingest_and_get_alerts(make_entry(5, 40_000)) == [(1, 5, 50_000)]
    assert ingest_and_get_alerts(make_entry(4, 39_000), make_entry(1, -10_000)) == [
        (1, 4, 49_000)
    ]
    assert ingest_and_get_alerts(make_entry(2, -9_000)) == [(2, 4, 48_000)]


def test_late_entry_merges_two_sessions(spark, live):
    zone_offsets_df = table(spark, [("UTC", 0)], "zone_offsets")
    start_job = functools.partial(
        account_sessions.start_account_sessions, zone_offsets=zone_offsets_df
    )
    run_batch = live(start_job, "log_entries")

    store = run_batch(
        *(
            make_entry(n, minute * MINUTE_MS)
            for n, minute in enumerate([0, 60, 85, 116], 1)
        )
    )
    assert store.read(account_sessions.SESSIONS).count() == 3
    store = run_batch(
        make_entry(1, 30 * MINUTE_MS, file_name="other.log"), make_entry(1, 0)
    )
    assert collect_sorted_rows(store.read(account_sessions.SESSIONS)) == [
        ("acct", timestamp_at(0), timestamp_at(85 * MINUTE_MS), 4, 0, 2),
        ("acct", timestamp_at(116 * MINUTE_MS), timestamp_at(116 * MINUTE_MS), 1, 0, 1),
    ]


def test_late_end_event_retracts_timeout(live):
    run_batch = live(task_timeouts.start_task_timeouts, "log_entries")

    def ingest_and_get_alerts(line_number, offset_ms, message):
        store = run_batch(make_entry(line_number, offset_ms, message=message))
        return collect_sorted_rows(
            store.read(task_timeouts.TASK_TIMEOUTS), "line_number", "ended_at"
        )

    assert ingest_and_get_alerts(1, 0, "begin task=a") == [(1, None)]
    assert ingest_and_get_alerts(3, 30_001, "end task=a status=ok") == [
        (1, timestamp_at(30_001))
    ]
    assert ingest_and_get_alerts(4, 90_000, "end task=a status=ok") == [
        (1, timestamp_at(30_001))
    ]
    assert ingest_and_get_alerts(2, 30_000, "end task=a status=ok") == []
    assert ingest_and_get_alerts(1, 0, "begin task=a") == []


def test_upload_is_summarized_or_quarantined_exactly_once(live):
    run_batch = live(upload_summaries.start_upload_summaries, "log_uploads")
    uploads = [
        (1, "a.log", BASE_TIME, make_header(0)),
        (2, None, BASE_TIME, make_header(0)),
    ]
    run_batch(*uploads)
    store = run_batch(*uploads, (3, "a.log", BASE_TIME, ""))
    summaries_df = store.read(upload_summaries.SUMMARIES)
    assert collect_sorted_rows(summaries_df, "upload_id", "line_count") == [
        (1, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(
        store.read(upload_summaries.QUARANTINE), "upload_id", "refusal"
    ) == [(2, "no_name")]


def start_sessions(entries, folder):
    offsets = [("UTC", 0), ("IST", 330), ("PST", -480)]
    zone_offsets_df = table(entries.sparkSession, offsets, "zone_offsets")
    return account_sessions.start_account_sessions(
        entries, folder, zone_offsets=zone_offsets_df
    )


# Job name -> (source table, start function, output table).
JOBS = {
    "top_messages": (
        "log_entries",
        leaderboards.start_top_messages,
        leaderboards.TOP_MESSAGES,
    ),
    "error_rates": (
        "log_entries",
        error_rates.start_error_rates,
        error_rates.ERROR_RATES,
    ),
    "stall_alerts": (
        "log_entries",
        stall_alerts.start_stall_alerts,
        stall_alerts.STALL_ALERTS,
    ),
    "account_sessions": ("log_entries", start_sessions, account_sessions.SESSIONS),
    "task_timeouts": (
        "log_entries",
        task_timeouts.start_task_timeouts,
        task_timeouts.TASK_TIMEOUTS,
    ),
    "assemble_entries": ("log_lines", assembly.start_entry_assembly, assembly.ENTRIES),
    "slowest_thread": (
        "log_lines",
        leaderboards.start_slowest_threads,
        leaderboards.SLOWEST_THREADS,
    ),
    "upload_summaries": (
        "log_uploads",
        upload_summaries.start_upload_summaries,
        upload_summaries.SUMMARIES,
    ),
}


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    (tmp_path / "log_entries.parquet").mkdir()
    for i in range(6):
        part_path = tmp_path / f"log_entries.parquet/{i}.parquet"
        pq.write_table(make_arrow_table([make_entry(i, 0)], "log_entries"), part_path)
    stream_df = replay(spark, str(tmp_path), "log_entries")
    leaderboards.start_top_messages(stream_df, str(tmp_path / "job")).awaitTermination()
    store = Store(spark, str(tmp_path / "job"))
    assert len(store.finished_batches) == 3
    assert collect_sorted_rows(store.read(leaderboards.TOP_MESSAGES)) == [
        ("shop", 1, "tick", 6)
    ]


def test_entries_without_timestamp_are_quarantined_exactly_once(live):
    run_batch = live(error_rates.start_error_rates, "log_entries")
    run_batch(make_entry(1, None), make_entry(2, 0, log_level="ERROR"))
    store = run_batch(make_entry(1, None), make_entry(3, 1))
    assert collect_sorted_rows(store.read(error_rates.UNTIMED_ENTRIES)) == [
        ("shop-1.log", 1, "no time")
    ]
    assert (
        collect_sorted_rows(store.read(error_rates.ERROR_RATES), "error_rate")
        == [(0.5,)] * 5
    )


def test_watermark_evicts_deduplication_state_but_preserves_counts(live):
    queries = []

    def start_with_watermark(entries, folder):
        watermarked_df = entries.withWatermark("collected_at", "1 minute")
        queries.append(leaderboards.start_top_messages(watermarked_df, folder))
        return queries[-1]

    run_batch = live(start_with_watermark, "log_entries")
    run_batch(make_entry(1, 0), make_entry(2, 1), make_entry(3, 60 * MINUTE_MS))
    store = run_batch(make_entry(3, 60 * MINUTE_MS), make_entry(4, 60 * MINUTE_MS))
    assert collect_sorted_rows(store.read(leaderboards.TOP_MESSAGES)) == [
        ("shop", 1, "tick", 4)
    ]
    state_row_counts = {
        op.operatorName: op.numRowsTotal
        for op in queries[-1].lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 2


def test_job_leaves_spark_session_config_unchanged(spark, live):
    conf_before = spark.conf.getAll
    live(leaderboards.start_top_messages, "log_entries")(make_entry(1, 0))
    assert spark.conf.getAll == conf_before


def test_late_line_updates_slowest_thread(live):
    run_batch = live(leaderboards.start_slowest_threads, "log_lines")

    def ingest_and_get_slowest_thread(*headers):
        store = run_batch(
            *[
                ("app.log", n, make_header(ms, thread=t), BASE_TIME)
                for n, ms, t in headers
            ]
        )
        return collect_sorted_rows(
            store.read(leaderboards.SLOWEST_THREADS), "thread", "ranked_threads"
        )

    assert ingest_and_get_slowest_thread(
        (1, 0, "a"), (2, 10, "a"), (4, 50, "b"), (4, 50, "b")
    ) == [("a", 1)]
    assert ingest_and_get_slowest_thread((3, 20, "b")) == [("b", 2)]


@pytest.mark.parametrize(
    ("job", "history"),
    [
        ("account_sessions", account_sessions._ACTIVITY),
        ("stall_alerts", stall_alerts._TIMELINE),
        ("assemble_entries", assembly._LINES),
    ],
)
def test_very_late_row_rescans_only_its_daily_partition(live, job, history):
    source_table, start_job, _ = JOBS[job]
    run_batch = live(start_job, source_table)

    def make_row(day, line_number):
        file_name = f"{day}.log"
        offset_ms = day * DAY_MS + DAY_MS // 2
        if source_table == "log_lines":
            return (
                file_name,
                line_number,
                make_header(offset_ms),
                timestamp_at(offset_ms),
            )
        return make_entry(line_number, offset_ms, file_name=file_name)

    run_batch(*(make_row(day, 1) for day in range(12)))
    with partitions_read(history) as scanned_days:
        run_batch(make_row(2, 2), make_row(12, 1))
    assert {day - BASE_TIME.timestamp() // 86_400 for day in scanned_days} == {2, 12}
