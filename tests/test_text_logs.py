"""Tests for reading log files. All corrupt files used here are synthetic."""

import bz2
import gzip
import random
import zlib
from unittest import mock

import pytest
from pyspark.sql.functions import substring_index

from logscope.sources.files import read_files
from logscope.sources.paths import Location
from logscope.sources.text_logs import number_lines, scan_logs
from tests.builders import BASIC_LOG, collect_sorted_rows

NUMBERED_LINES = list(enumerate(BASIC_LOG.splitlines(), start=1))


def read(spark, *paths, **options):
    return number_lines(scan_logs(spark, [str(path) for path in paths]), **options)


@pytest.mark.parametrize("split_bytes", [41, 1 << 27])
def test_lines_are_independent_of_file_format_and_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    log_bytes = BASIC_LOG.encode()
    files = {
        "bom.log": b"\xef\xbb\xbf" + log_bytes,
        "cr.log": log_bytes.replace(b"\n", b"\r"),
        "crlf.log": log_bytes.replace(b"\n", b"\r\n"),
        "open.log": log_bytes[:-1],
        "packed.log.gz": gzip.compress(log_bytes),
        "squeezed.log.bz2": bz2.compress(log_bytes),
    }
    for name, content in {**files, "empty.log": b""}.items():
        (tmp_path / name).write_bytes(content)
    names = [name.removesuffix(".gz").removesuffix(".bz2") for name in files]
    assert collect_sorted_rows(read(spark, tmp_path)) == [
        (name, *line) for name in names for line in NUMBERED_LINES
    ]


def test_log_names_are_relative_to_common_parent_dir(spark, tmp_path):
    names = ["a/app.log", "a/app.log.gz", "a/x=1/50% a+b [1] é.log", "ab/app.log"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(b"x") if name.endswith(".gz") else b"x"
        )
    overlapping_paths = [
        tmp_path / "a",
        tmp_path / names[2],
        tmp_path / "ab/*.log",
        tmp_path / "a",
    ]
    assert collect_sorted_rows(read(spark, *overlapping_paths)) == [
        (name, 1, "x") for name in names
    ]
    assert collect_sorted_rows(read(spark, tmp_path / names[2]), "file_name") == [
        ("50% a+b [1] é.log",)
    ]


def test_line_numbers_continue_across_files_with_same_log_name(spark, tmp_path):
    (tmp_path / "app.part2").write_text("c\n")
    (tmp_path / "app.part1").write_text("a\nb")
    lines_df = read(spark, tmp_path, name_of=lambda path: substring_index(path, ".", 1))
    assert collect_sorted_rows(lines_df) == [
        ("app", 1, "a"),
        ("app", 2, "b"),
        ("app", 3, "c"),
    ]


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "app.log").write_bytes(b"caf\xe9!\n")
    assert collect_sorted_rows(read(spark, tmp_path), "line_text") == [("caf\ufffd!",)]


def test_unreadable_files_are_reported_and_fully_excluded(spark, tmp_path):
    (tmp_path / "good.log").write_text("fine\n")
    (tmp_path / "cut off.log.gz").write_bytes(
        gzip.compress(BASIC_LOG.encode() * 5_000)[:-50]
    )
    (tmp_path / "fake.log.gz").write_text("not gzip at all\n")
    Location(spark, f"{tmp_path}/bit rot 1%.log").write_text(
        "written with a checksum\n"
    )
    (tmp_path / "bit rot 1%.log").write_text("altered with a checksum\n")

    scan = scan_logs(spark, [str(tmp_path), f"{tmp_path}/missing.log"])
    assert collect_sorted_rows(number_lines(scan)) == [("good.log", 1, "fine")]
    assert sorted(
        path.rpartition("/")[2] for path, _ in collect_sorted_rows(scan.unreadable)
    ) == [
        "bit rot 1%.log",
        "cut off.log.gz",
        "fake.log.gz",
        "missing.log",
    ]


@pytest.mark.parametrize(
    "early", [True, False], ids=["before planning", "before reading"]
)
def test_files_deleted_after_listing_trigger_single_rescan(spark, tmp_path, early):
    paths = [tmp_path / f"app [{i}].log" for i in range(6)]
    for path in paths:
        path.write_text("x")

    def delete_files_and_read(*args):
        lines_df = None if early else read_files(*args)
        for path in paths[1:]:
            path.unlink(missing_ok=True)
        return read_files(*args) if early else lines_df

    with mock.patch(
        "logscope.sources.text_logs.read_files", wraps=delete_files_and_read
    ) as mock_read:
        scan = scan_logs(spark, [str(path) for path in paths])
    scan_calls = [
        call
        for call in mock_read.call_args_list
        if call.args[2] is mock_read.call_args.args[2]
    ]
    assert (len(scan_calls), collect_sorted_rows(scan.unreadable, "reason")) == (
        2,
        [("not found",)] * 5,
    )
    assert collect_sorted_rows(number_lines(scan)) == [("app [0].log", 1, "x")]


def test_corrupt_files_trigger_single_retry_of_affected_group_only(spark, tmp_path):
    log_bytes = random.Random(0).randbytes(9_000).hex().encode()
    codecs = [
        ("gz", gzip.compress),
        ("bz2", bz2.compress),
        ("deflate", zlib.compress),
    ] * 20
    for i, (suffix, compress) in enumerate(codecs):
        content = compress(log_bytes)
        (tmp_path / f"{i:02}.{suffix}").write_bytes(
            content[:-99] if i < 20 else content
        )

    with mock.patch(
        "logscope.sources.text_logs.read_files", wraps=read_files
    ) as mock_read:
        scan = scan_logs(spark, [str(tmp_path)], files_per_group=30)
    n_attempted, n_probed, n_retried, n_other_group = (
        len(c.args[1]) for c in mock_read.call_args_list if c.args[1]
    )
    assert (n_attempted, n_probed, n_retried, n_other_group) == (30, 30, 10, 30)
    assert collect_sorted_rows(number_lines(scan)) == [
        (str(n), 1, log_bytes.decode()) for n in range(20, 60)
    ]


def test_reads_hidden_files_and_skips_only_metadata_files(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    (tmp_path / "_spool").mkdir()
    names = [".old 1%+é.log", "_debug.log", "_spool/app.log", "app.log"]
    for name in (*names, "_SUCCESS", ".gone.log.crc"):
        (tmp_path / name).write_text(BASIC_LOG)
    scan = scan_logs(spark, [str(tmp_path)])
    assert collect_sorted_rows(number_lines(scan)) == [
        (name, *line) for name in names for line in NUMBERED_LINES
    ]
    assert (
        collect_sorted_rows(scan.files, "status")
        == [("loaded",)] * 4 + [("skipped",)] * 2
    )
    assert read(spark, tmp_path / "_debug.log").count() == len(NUMBERED_LINES)


def test_reads_dir_on_non_default_file_system(spark, tmp_path):
    for name in ("_debug.log", "app.log"):
        (tmp_path / name).write_text("x")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./logs", tmp_path.as_uri()
    )
    assert collect_sorted_rows(read(spark, "viewfs://far/logs")) == [
        ("_debug.log", 1, "x"),
        ("app.log", 1, "x"),
    ]
