"""Tests for the command-line interface."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logscope import cli
from logscope.sources.store import Store
from logscope.streaming.account_sessions import SESSIONS
from tests.builders import (
    BASIC_FINDINGS,
    BASIC_LOG,
    make_arrow_table,
    make_entry,
    make_header,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a command with the test SparkSession; return its exit code and stdout plus stderr."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main([*map(str, args)]), "".join(capsys.readouterr()))


def test_process_then_report(run, tmp_path):
    log_path = tmp_path / "app.log"
    output_dir = tmp_path / "out"
    log_path.write_text(BASIC_LOG)
    exit_code, output = run(
        "process", log_path, tmp_path / "missing.log", "--output", output_dir
    )
    assert exit_code == cli.EXIT_SKIPPED_INPUTS
    assert all(finding in output for finding in BASIC_FINDINGS)

    for name in ("app.log", "app"):
        exit_code, output = run("report", name, "--reports", output_dir / "reports")
        assert exit_code == 0 and "app.Boot" in output
    exit_code, output = run("report", "other.log", "--reports", output_dir / "reports")
    assert exit_code == cli.EXIT_BAD_REQUEST and "No report for 'other.log'" in output


def test_upload_then_answer(run, tmp_path):
    log_path = tmp_path / "my app.log"
    store_dir = tmp_path / "store"
    log_path.write_text(BASIC_LOG)
    for _ in range(2):
        assert run("upload", log_path, "--store", store_dir)[1].count("|stored") == 1
    _, output = run("answer", "my app.log", "other.log", "--store", store_dir)
    assert all(finding in output for finding in BASIC_FINDINGS)
    assert "nothing had been uploaded as 'other.log'" in output


def test_upload_answer_then_download_by_report_name(run, tmp_path):
    input_dir = tmp_path / "inbox"
    store_args = ["--store", tmp_path / "store"]
    input_dir.mkdir()
    (input_dir / "app.log").write_text(make_header(0, "from the log"))
    (input_dir / "app.txt").write_text(make_header(0, "from the text"))
    (input_dir / "_packed.gz").write_bytes(gzip.compress(b"x"))
    assert "not_utf8_text" in run("upload", input_dir, *store_args)[1]

    def download(*args) -> str:
        return Path(
            run("download", *args, *store_args)[1].strip().removeprefix("file:")
        ).read_text()

    assert run("download", "app", *store_args)[0] == cli.EXIT_BAD_REQUEST
    run("answer", "app.txt", "app.log", *store_args)
    assert "from the log" in download("app")
    assert "from the text" in download("app.txt", "--by-file-name")


def test_ingest_and_expire(run, odd_tables, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/app.log").write_text(BASIC_LOG)
    assert (
        "loaded" in run("ingest", tmp_path / "logs", "--output", tmp_path / "lines")[1]
    )
    assert (
        "freed_bytes"
        in run("expire", "--tables", odd_tables, "--store", tmp_path / "kept")[1]
    )


def test_list_search_and_query(run, odd_tables, tmp_path):
    assert "slowest_thread" in run("list")[1]
    assert "PoolDrained" in run("search", "pooldrained", "--tables", odd_tables)[1]
    assert (
        run("query", "line_count", "--tables", odd_tables, "--output", tmp_path / "n")[
            0
        ]
        == 0
    )
    assert pq.read_table(tmp_path / "n").column_names == ["file_name", "line_count"]


def test_stream(spark, run, odd_tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([make_entry(1, 0)], "log_entries"),
        tmp_path / "inbox/0.parquet",
    )
    path_args = ["--watch", tmp_path / "inbox", "--output", tmp_path / "job"]
    command = ["stream", "account-sessions", *path_args]
    assert run(*command)[0] == cli.EXIT_BAD_REQUEST
    assert run(*command, "--tables", odd_tables)[0] == 0
    assert Store(spark, str(tmp_path / "job")).read(SESSIONS).count() == 1
