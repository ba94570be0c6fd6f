"""Test that incremental job results are unaffected by batch order, reruns and crashes."""

from datetime import date

import pytest

from logscope.plans import (
    entry_archive,
    gap_table,
    publishing,
    report_migration,
    retention,
    upload_reports,
    upload_store,
)
from logscope.plans.requests import answer_file_names
from logscope.sources.csv_reports import ReportNotFoundError
from logscope.sources.store import Store
from tests.builders import (
    BASIC_FINDINGS,
    BASIC_LOG,
    BASE_TIME,
    timestamp_at,
    make_entry,
    make_header,
    collect_sorted_rows,
    table,
)
from tests.stops import SimulatedCrash, partitions_read, stop_at_commit

DAY_MS = 24 * 3_600_000
WEEK_MS = 7 * DAY_MS


def test_store_keeps_latest_upload_regardless_of_batch_order(spark, tmp_path):
    newer = [
        (1, "a.log", timestamp_at(9), "\ufeffnew\r\n"),
        (2, "../a.log", timestamp_at(9), "x"),
    ]
    older = [(3, "a.log", timestamp_at(0), "old"), (4, "a.log", timestamp_at(99), None)]
    for name, batches in {"one": [newer, older, newer], "two": [older, newer]}.items():
        store_dir = str(tmp_path / name)
        for batch in batches:
            upload_store.store_uploads(table(spark, batch, "log_uploads"), store_dir)
        assert (
            collect_sorted_rows(upload_store.read_stored_files(spark, store_dir))
            == newer[:1]
        )
        assert collect_sorted_rows(
            upload_store.read_upload_outcomes(spark, store_dir), "upload_id", "outcome"
        ) == [
            (1, "stored"),
            (2, "refused"),
            (3, "replaced"),
            (4, "refused"),
        ]
    rejections = collect_sorted_rows(
        upload_store.read_rejected_uploads(spark, store_dir), "upload_id", "refusal"
    )
    assert rejections == [(2, "path_in_name"), (4, "broken_transfer")]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["one", "two"]


def test_upload_reports_resume_and_drop_superseded_uploads(spark, tmp_path):
    store_dir = str(tmp_path)
    uploads = [
        (1, "kept.log", timestamp_at(0), make_header(0, "kept")),
        (2, "swapped.log", timestamp_at(0), BASIC_LOG),
        (3, "emptied.log", timestamp_at(0), BASIC_LOG),
        (4, "swapped.log", timestamp_at(5), make_header(0, "swapped")),
        (5, "emptied.log", timestamp_at(5), ""),
        (6, "kept.log", timestamp_at(-5), BASIC_LOG),
    ]
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        upload_reports.process_uploads(table(spark, uploads, "log_uploads"), store_dir)
    assert upload_reports.read_summaries(spark, store_dir).count() == 3

    upload_reports.process_uploads(table(spark, uploads, "log_uploads"), store_dir)
    assert len(Store(spark, store_dir).finished_batches) == 2
    assert collect_sorted_rows(
        upload_reports.read_summaries(spark, store_dir), "upload_id"
    ) == [(1,), (4,)]
    assert collect_sorted_rows(
        upload_reports.read_report_rows(spark, store_dir), "file_name", "message"
    ) == [
        ("kept.log", "kept"),
        ("swapped.log", "swapped"),
    ]


def test_gap_table_resumes_and_ignores_replays(spark, tmp_path):
    store_dir = str(tmp_path)
    entries = [
        make_entry(1, 0),
        make_entry(3, 900),
        make_entry(2, 100, collected_at=timestamp_at(WEEK_MS)),
    ]
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        gap_table.merge_weekly_batches(table(spark, entries, "log_entries"), store_dir)
    gaps = collect_sorted_rows(
        gap_table.read_gap_table(spark, store_dir), "line_number", "time_diff_ms"
    )
    assert gaps == [(1, 900), (3, None)]

    first_week = date(2026, 1, 5)
    second_week = date(2026, 1, 12)
    for batch in (entries, entries * 2):
        gap_table.merge_weekly_batches(table(spark, batch, "log_entries"), store_dir)
        assert collect_sorted_rows(
            gap_table.read_gap_table(spark, store_dir).drop("file_name", "thread")
        ) == [
            (1, 100, 900, first_week, second_week),
            (2, 800, 800, second_week, None),
            (3, None, None, first_week, None),
        ]


@pytest.fixture
def collected(spark):
    texts = [
        "banner",
        make_header(0),
        "[torn",
        make_header(WEEK_MS),
        "tail",
        make_header(None),
    ]
    lines = [
        (name, n, t, BASE_TIME)
        for name in ("a-1", "-1")
        for n, t in enumerate(texts, start=1)
    ]
    return table(spark, lines, "log_lines")


def test_archive_is_fully_rebuilt_and_partitioned_by_service_and_day(
    spark, collected, tmp_path
):
    store_dir = str(tmp_path)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        entry_archive.build_entry_archive(collected, store_dir)
    for _ in range(2):
        entry_archive.build_entry_archive(collected, store_dir)

    assert entry_archive.read_archive(spark, store_dir).count() == 6
    for service in ("a", ""):
        partition_df = entry_archive.read_archive(
            spark, store_dir, service, date(2026, 1, 12)
        )
        assert collect_sorted_rows(partition_df, "service", "message") == [
            (service, "tick\ntail")
        ]
    assert list(tmp_path.glob("entries/*/service=a/log_day=2026-01-12"))
    quarantined_df = entry_archive.read_quarantine(spark, store_dir).filter(
        "file_name = 'a-1'"
    )
    assert collect_sorted_rows(quarantined_df, "line_number", "kind") == [
        (1, "preamble"),
        (3, "malformed"),
    ]


def test_archive_with_missing_lines_is_not_published(
    spark, collected, tmp_path, monkeypatch
):
    original_assemble = entry_archive.assemble_entries
    monkeypatch.setattr(
        entry_archive,
        "assemble_entries",
        lambda lines_df: original_assemble(lines_df.filter("line_number <> 5")),
    )
    with pytest.raises(entry_archive.UnaccountedLinesError):
        entry_archive.build_entry_archive(collected, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        entry_archive.read_archive(spark, str(tmp_path))


def test_migration_deduplicates_entries_and_is_idempotent(spark, tmp_path):
    def make_csv_record(line_number, gap, message):
        return f'"{line_number}","{gap}","ts","t","","INFO","c","1","{message}"\n'

    # Synthetic report with one duplicated entry and three malformed records.
    source_dir = tmp_path / "old"
    store_dir = str(tmp_path / "new")
    (source_dir / "app").mkdir(parents=True)
    (source_dir / "app/_SUCCESS").write_text("")
    (source_dir / "app/notes.txt").write_text(
        make_csv_record(8, "", "not a report") * 2
    )
    (source_dir / "app/part-0.csv").write_text(
        make_csv_record("lineNumber", "time_diff_ms", "message")
        + make_csv_record(1, "0.0", "first")
        + '"2","short"\n'
        + make_csv_record(1, "1.0E7", 'first\n\\"tail\\\\')
        + make_csv_record("N/A", "", "x")
        + make_csv_record(3, "1.5", "x")
        + make_csv_record(4, "", "null")
    )
    for _ in range(2):
        report_migration.migrate_saved_reports(spark, str(source_dir), store_dir)
        migrated_df = report_migration.read_migrated_reports(spark, store_dir)
        assert collect_sorted_rows(
            migrated_df,
            "line_number",
            "time_diff_ms",
            "account_id",
            "message",
            "copies",
        ) == [
            (1, 10_000_000, "", 'first\n"tail\\', 2),
            (4, None, "", "null", 1),
        ]
        assert collect_sorted_rows(
            report_migration.read_quarantine(spark, store_dir).drop("record")
        ) == [
            ("app", "part-0.csv", reason)
            for reason in ("bad_gap", "bad_line_number", "wrong_field_count")
        ]


def test_file_names_are_resolved_as_of_given_timestamp(spark):
    uploads_df = table(
        spark,
        [(1, "a.log", timestamp_at(0), BASIC_LOG), (2, "a.log", timestamp_at(9), "")],
        "log_uploads",
    )
    found, missing = collect_sorted_rows(
        answer_file_names(["a.log", "b.log"], uploads_df, timestamp_at(5))
    )
    assert found[:-1] == (1, "a.log", 1, True, 9, *BASIC_FINDINGS, "a")
    assert found[-1] == "Log file processed successfully."
    assert missing[:5] == (2, "b.log", None, False, 0)
    assert missing[-1].startswith("Error processing log file: ")


def test_distinct_batches_of_equal_size_are_both_committed(spark, tmp_path):
    for start in (1, 3):
        batch = [make_entry(number, number * 100) for number in (start, start + 1)]
        gap_table.merge_weekly_batches(
            table(spark, batch, "log_entries"), f"{tmp_path}/gaps"
        )
        uploads = [
            (number, f"{number}.log", timestamp_at(0), "x") for number in (0, start, 9)
        ]
        upload_reports.process_uploads(
            table(spark, uploads, "log_uploads"), f"{tmp_path}/logs", 1
        )
    gaps = collect_sorted_rows(
        gap_table.read_gap_table(spark, f"{tmp_path}/gaps"),
        "line_number",
        "time_diff_ms",
    )
    assert gaps == [(1, 100), (2, 100), (3, 100), (4, None)]
    assert upload_reports.read_summaries(spark, f"{tmp_path}/logs").count() == 4


def test_late_arriving_entry_reads_only_adjacent_day_partitions(spark, tmp_path):
    def merge_entries(*day_offsets):
        entries = [
            make_entry(int(day * 10), int(day * DAY_MS), collected_at=BASE_TIME)
            for day in day_offsets
        ]
        gap_table.merge_weekly_batches(
            table(spark, entries, "log_entries"), str(tmp_path)
        )

    merge_entries(*range(0, 30, 2))
    with partitions_read(gap_table.GAPS) as scanned_days:
        merge_entries(3.5, 40)
    assert {day - BASE_TIME.timestamp() // 86_400 for day in scanned_days} == {2, 4, 28}
    gaps = dict(
        collect_sorted_rows(
            gap_table.read_gap_table(spark, str(tmp_path)),
            "line_number",
            "time_diff_ms",
        )
    )
    assert [gaps[line] / DAY_MS for line in (0, 20, 35, 40, 280)] == [
        2,
        1.5,
        0.5,
        2,
        12,
    ]


def test_migration_reads_hidden_files(spark, tmp_path):
    for member in ("_batch/part.csv", "app/_old.csv", "app/.csv"):
        (tmp_path / "old" / member).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old" / member).write_text(
            '"heading"\n"1","","t","t","","INFO","c","1","m"\n'
        )
    records_df = report_migration.read_saved_reports(
        spark, f"{tmp_path}/old", f"{tmp_path}/bad"
    )
    members = collect_sorted_rows(records_df, "report_name", "member_name")
    assert members == [("_batch", "part.csv"), ("app", ".csv"), ("app", "_old.csv")]


def test_retention_keeps_errors_and_counts_each_expired_entry_once(spark, tmp_path):
    store_dir = str(tmp_path)
    old_entries = [make_entry(1, 0, log_level="ERROR"), make_entry(2, 10, message="é")]
    entries = [
        *old_entries,
        *old_entries,
        make_entry(3, 60_010),
        make_entry(4, DAY_MS),
        make_entry(5, 14 * DAY_MS),
    ]
    retention.store_entries(table(spark, entries, "log_entries"), store_dir)
    for after_commit in (False, True):
        with stop_at_commit(1, after=after_commit), pytest.raises(SimulatedCrash):
            retention.expire_entries(spark, store_dir)
    retention.store_entries(table(spark, entries, "log_entries"), store_dir)
    retention.expire_entries(spark, store_dir)

    retained = collect_sorted_rows(
        retention.read_retained_entries(spark, store_dir), "line_number", "time_diff_ms"
    )
    assert retained == [(1, 10), (4, 13 * DAY_MS), (5, None)]
    first_day_totals = (
        "shop",
        date(2026, 1, 5),
        1,
        2,
        10,
        60_000,
        len("étick".encode()),
    )
    assert (
        collect_sorted_rows(retention.retention_totals(spark, store_dir))[0]
        == first_day_totals
    )
    with pytest.raises(ValueError, match="other entries"):
        retention.store_entries(table(spark, old_entries, "log_entries"), store_dir)


def test_report_name_resolves_to_latest_request_regardless_of_batching(spark, tmp_path):
    uploads = [
        (1, "a.log", timestamp_at(0), BASIC_LOG),
        (2, "a.log", timestamp_at(5), ""),
    ]
    uploads.append((3, "a.txt", timestamp_at(0), make_header(0)))
    uploads_df = table(spark, uploads, "log_uploads")
    store_dir = str(tmp_path)

    def publish(*requests):
        request_rows = [
            (request_id, "process", name, timestamp_at(ms))
            for request_id, name, ms in requests
        ]
        publishing.publish_reports(
            table(spark, request_rows, "file_requests"), uploads_df, store_dir
        )
        published_df = publishing.read_published_reports(spark, store_dir)
        return collect_sorted_rows(
            published_df, "report_name", "request_id", "upload_id", "message"
        )

    assert publish((1, "a.log", 1), (2, "a.txt", 1), (3, "a.gone", 2)) == [
        ("a", 2, 3, "tick")
    ]
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        publish((4, "a.log", 5))
    assert publish((4, "a.log", 5)) == publish((9, "a.log", 4)) == [("a", 4, 2, None)]
    assert (
        len(publishing.fetch_report(spark, store_dir, "a").read_text().splitlines())
        == 1
    )
    assert (
        "tick"
        in publishing.fetch_report(spark, store_dir, "a.txt", "file_name").read_text()
    )
    with pytest.raises(ReportNotFoundError):
        publishing.fetch_report(spark, store_dir, "b")
