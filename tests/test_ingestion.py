"""Test log ingestion against a Python reference that decompresses each file and counts its lines."""

import gzip
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logscope.plans import ingestion
from tests.builders import collect_sorted_rows
from tests.stops import SimulatedCrash, stop_at_commit


def is_header(line: str) -> bool:
    *fields, tail = line.split(" ", 6)
    has_fields = len(fields) == 6 and fields[2] != "" and min(map(len, fields[3:])) >= 2
    return has_fields and tail.find(":") >= 6 and " - " in tail


def expected_row(path: str, content: bytes) -> tuple:
    if Path(path).name == "_SUCCESS" or path.endswith(".crc"):
        return (path, "skipped", *[None] * 5)
    try:
        decompressed = gzip.decompress(content) if path.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return (path, "unreadable", *[None] * 5)
    lines = re.split("\r\n|\r|\n", decompressed.decode("utf-8-sig", "replace"))
    lines = lines if lines[-1] else lines[:-1]
    header_flags = [is_header(line) for line in lines if line.startswith("[")]
    clean_line_sizes = [len(line.encode()) for line in lines if "\ufffd" not in line]
    header_counts = header_flags.count(True), header_flags.count(False)
    return (
        path,
        "loaded",
        len(lines),
        *header_counts,
        len(lines) - len(clean_line_sizes),
        sum(clean_line_sizes),
    )


def read_log_files(tables_dir: str) -> dict[str, bytes]:
    return dict(
        zip(*pq.read_table(f"{tables_dir}/log_files.parquet").to_pydict().values())
    )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_every_file_is_accounted_for_after_crash_recovery(
    spark, request, tmp_path, tables
):
    files = read_log_files(request.getfixturevalue(tables))
    source_dir = tmp_path / "logs"
    for path, content in files.items():
        (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / path).write_bytes(content)
    with stop_at_commit(1, after=tables == "odd_tables"), pytest.raises(SimulatedCrash):
        ingestion.ingest_log_folder(spark, str(source_dir), f"{tmp_path}/out")
    store = ingestion.ingest_log_folder(spark, str(source_dir), f"{tmp_path}/out")

    expected = sorted(expected_row(*file) for file in files.items())
    assert collect_sorted_rows(store.read(ingestion.FILES)) == expected
    assert store.read(ingestion.LINES).count() == sum(row[2] or 0 for row in expected)
    quarantined = collect_sorted_rows(
        store.read(ingestion.QUARANTINE).dropna(), "file_path"
    )
    assert quarantined == [row[:1] for row in expected if row[1] == "unreadable"]
    assert {path: (source_dir / path).read_bytes() for path in files} == files


def test_rejects_missing_input_dir_and_nested_output_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_log_folder(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    with pytest.raises(ValueError, match="inside the input"):
        ingestion.ingest_log_folder(spark, str(tmp_path), f"{tmp_path}/out")
