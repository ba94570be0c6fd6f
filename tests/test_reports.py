"""Tests for the log processing job and its CSV reports."""

import csv
import gzip
import json
from pathlib import Path

import pytest

from logscope.plans.export_reports import export_gap_reports
from logscope.plans.process_logs import process_log_files
from logscope.sources.csv_reports import (
    REPORT_SCHEMA,
    ReportNotFoundError,
    clear_reports,
    find_log,
    read_report_csv,
    write_report_csv,
)
from logscope.workspace import materialize, get_shared_dir, write_table
from tests.builders import (
    BASIC_FINDINGS,
    BASIC_LOG,
    make_header,
    make_lines_df,
    collect_sorted_rows,
    table,
)

EDGE_CASE_TEXTS = [
    *("", " ", " a ", "a,b", '"', '""', "\\", '\\"'),
    *("a\nb\n", "\r", "a\r\nb", "null", "#", "📦\x00"),
]


@pytest.fixture
def logs(tmp_path) -> Path:
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "app.log").write_text(BASIC_LOG)
    return log_dir


def test_job_outputs_summary_reports_and_rejected_input(spark, logs, tmp_path):
    (logs / "old.log.gz").write_bytes(gzip.compress(BASIC_LOG.encode()))
    # Synthetic bad input: a truncated line and a plain-text file with a .gz extension.
    (logs / "torn").write_text("[04-01-25 10:00\n")
    (logs / "broken.gz").write_text("plain")

    result = process_log_files(
        spark, [str(logs)], str(tmp_path / "out"), single_file=True
    )

    assert collect_sorted_rows(result.summary) == [
        ("app.log", 9, *BASIC_FINDINGS, "app"),
        ("old.log", 9, *BASIC_FINDINGS, "old"),
        ("torn", 1, None, None, None, "torn"),
    ]
    assert collect_sorted_rows(result.rejected_lines) == [
        ("torn", 1, "[04-01-25 10:00", "too_few_fields")
    ]
    unreadable_json = "".join(
        path.read_text() for path in tmp_path.glob("out/runs/*/unreadable/*.json")
    )
    assert json.loads(unreadable_json)["path"] == f"file:{logs}/broken.gz"

    [report_path] = tmp_path.glob("out/reports/file_name=app.log/*.csv")
    assert report_path.read_text().splitlines()[:2] == [
        '"lineNumber","time_diff_ms","timestamp_initial","thread","accountId","logLevel",'
        '"className","classLineNumber","message"',
        '"2","1250","04-01-25 10:00:00:000","main","a1","INFO","app.Boot","10","start"',
    ]


def test_rerun_overwrites_only_reports_of_reprocessed_logs(spark, logs, tmp_path):
    output_dir = str(tmp_path / "out")
    for name in ("kept.log", "wiped.log", "truncated.log"):
        (logs / name).write_text(make_header(0, name))
    process_log_files(spark, [str(logs)], output_dir)

    (logs / "app.log").write_text(make_header(0, "new"))
    (logs / "wiped.log").write_text("only a banner")
    (logs / "truncated.log").write_text("")
    rerun_paths = [
        f"{logs}/{name}" for name in ("app.log", "wiped.log", "truncated.log")
    ]
    reports_dir = process_log_files(spark, rerun_paths, output_dir).reports_folder

    assert collect_sorted_rows(
        read_report_csv(spark, reports_dir), "file_name", "message"
    ) == [
        ("app.log", "new"),
        ("kept.log", "kept.log"),
    ]


def test_job_without_readable_input_reports_unreadable_paths(spark, tmp_path):
    result = process_log_files(spark, [f"{tmp_path}/*.log"], str(tmp_path / "out"))
    assert collect_sorted_rows(result.summary) == []
    assert collect_sorted_rows(result.unreadable) == [
        (f"{tmp_path}/*.log", "not found")
    ]


def test_job_rejects_output_dir_overlapping_input(spark, logs, tmp_path):
    (tmp_path / "link").symlink_to(logs)
    for output_dir in (logs, tmp_path, tmp_path / "link", logs / "out", logs / "x/.."):
        with pytest.raises(ValueError, match="output folder"):
            process_log_files(spark, [str(logs)], str(output_dir))
    assert [path.name for path in logs.iterdir()] == ["app.log"]


def test_reports_round_trip_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = [
        ("a/b [1].log", n, n or None, *[text] * 7)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    report_df = table(spark, rows, f"file_name string, {REPORT_SCHEMA}")
    write_report_csv(report_df, str(tmp_path), single_file=True)

    assert collect_sorted_rows(read_report_csv(spark, str(tmp_path))) == rows
    assert (
        collect_sorted_rows(read_report_csv(spark, str(tmp_path), "a/b [1].log"))
        == rows
    )
    [path] = tmp_path.glob("*/*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [record["message"] for record in csv.DictReader(file)] == EDGE_CASE_TEXTS


def test_large_report_is_split_into_ordered_part_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [("app.log", n, 0, *["x"] * 7) for n in reversed(range(1_000))]
    write_report_csv(
        table(spark, rows, f"file_name string, {REPORT_SCHEMA}"), str(tmp_path)
    )
    parts = [
        path.read_text().splitlines()[1:] for path in sorted(tmp_path.glob("*/*.csv"))
    ]
    assert max(map(len, parts)) < 250
    assert [int(record[0]) for part in parts for record in csv.reader(part)] == list(
        range(1_000)
    )


def test_missing_report_raises_report_not_found_error(spark, tmp_path):
    with pytest.raises(ReportNotFoundError, match="No reports in"):
        read_report_csv(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ReportNotFoundError, match="No report for 'app.log'"):
        read_report_csv(spark, str(tmp_path), "app.log")


def test_export_overwrites_previous_output_but_not_its_input(spark, tmp_path):
    reports_dir = str(tmp_path / "reports")
    lines_df = write_table(make_lines_df(spark, BASIC_LOG), str(tmp_path / "my lines"))
    with pytest.raises(ValueError, match="holds the input"):
        export_gap_reports(lines_df, str(tmp_path))

    export_gap_reports(lines_df, reports_dir)
    export_gap_reports(lines_df, reports_dir)
    assert read_report_csv(spark, reports_dir).count() == 6
    export_gap_reports(make_lines_df(spark, "only a banner"), reports_dir)
    assert read_report_csv(spark, reports_dir, "app.log").count() == 0


def test_reports_round_trip_with_edge_case_file_names(spark, tmp_path):
    names = ["", "007", "__HIVE_DEFAULT_PARTITION__", "app.log", "/" * 80, "é" * 41]
    names += ["n" * 300, "m" + "n" * 299, "/".join(["folder" * 10] * 6)]
    rows = sorted((name, 1, None, *["x"] * 7) for name in names)
    for _ in range(2):
        write_report_csv(
            table(spark, rows, f"file_name string, {REPORT_SCHEMA}"), str(tmp_path)
        )
    assert collect_sorted_rows(read_report_csv(spark, str(tmp_path))) == rows
    assert collect_sorted_rows(
        read_report_csv(spark, str(tmp_path), "n" * 300), "file_name"
    ) == [("n" * 300,)]


def test_find_log_resolves_report_name_unless_ambiguous(spark, tmp_path):
    rows = [(name, 1, None, *["x"] * 7) for name in ("app.log", "db.log", "db.txt")]
    write_report_csv(
        table(spark, rows, f"file_name string, {REPORT_SCHEMA}"), str(tmp_path)
    )
    assert find_log(spark, str(tmp_path), "app") == "app.log"
    with pytest.raises(ReportNotFoundError, match="'db.log' or 'db.txt'"):
        find_log(spark, str(tmp_path), "db")


def test_clearing_many_reports_triggers_few_spark_jobs(spark, tmp_path):
    rows = [(f"{i}.log", 1, None, *["x"] * 7) for i in range(200)]
    report_df = table(spark, rows, f"file_name string, {REPORT_SCHEMA}")
    write_report_csv(report_df, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    baseline_job_id = max(tracker.getJobIdsForGroup())
    clear_reports(report_df.filter("file_name <> '7.log'"), str(tmp_path))
    assert max(tracker.getJobIdsForGroup()) - baseline_job_id < 15
    assert collect_sorted_rows(read_report_csv(spark, str(tmp_path)), "file_name") == [
        ("7.log",)
    ]


def test_job_cleans_up_only_its_own_intermediate_tables(spark, logs, tmp_path):
    existing_df = materialize(make_lines_df(spark, BASIC_LOG))
    paths_before = set(Path(get_shared_dir(spark)).glob("*/*"))
    result = process_log_files(spark, [str(logs)], str(tmp_path / "out"))
    assert set(Path(get_shared_dir(spark)).glob("*/*")) == paths_before
    assert collect_sorted_rows(result.summary, "line_count") == [(existing_df.count(),)]
