"""Main job: process raw text logs into CSV reports and one summary row per log.

<output>/reports/file_name=<log>/*.csv    the latest report for each log
<output>/runs/<time>-<id>/summary         Parquet: line counts and findings
<output>/runs/<time>-<id>/rejected_lines  Parquet: malformed header lines
<output>/runs/<time>-<id>/unreadable      JSON: missing or corrupt inputs
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logscope.operators.findings import analyze_lines, summarize
from logscope.operators.parsing import rejected_lines
from logscope.operators.timing import REPORT_COLUMNS
from logscope.sources.csv_reports import clear_reports, write_report_csv
from logscope.sources.paths import Location, validate_output_location
from logscope.sources.text_logs import (
    NamingFunction,
    log_names,
    number_lines,
    scan_logs,
)
from logscope.workspace import materialize, scratch_scope, write_table


@dataclass(frozen=True)
class ProcessedLogs:
    """Results and output locations of a `process_log_files` run."""

    summary: DataFrame
    rejected_lines: DataFrame
    unreadable: DataFrame
    reports_folder: str
    run_folder: str


@scratch_scope()
def process_log_files(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    *,
    single_file: bool = False,
    name_of: NamingFunction | None = None,
) -> ProcessedLogs:
    """Analyze the logs in `inputs` and write the results under `output`.

    Malformed lines and unreadable files don't fail the job. A rerun overwrites only the reports of
    the logs that it reads.

    Args:
        inputs: Plain or compressed text files, folders of them, or glob patterns.
        single_file: Write each report as exactly one CSV file; see `write_report_csv`.
        name_of: Function that maps paths to log names; see `number_lines`.

    Raises:
        ValueError: If `output` contains an input, or is inside one and would be read on a rerun.
    """
    destination = Location(spark, output)
    validate_output_location(
        destination,
        [match for path in inputs for match in Location(spark, path).matches()],
    )

    reports_folder = destination / "reports"
    run_folder = (
        destination / f"runs/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )

    scan = scan_logs(spark, inputs)
    scan.unreadable.write.json(str(run_folder / "unreadable"))

    lines = number_lines(scan, name_of)
    gaps = materialize(
        analyze_lines(lines).select("file_name", *REPORT_COLUMNS), "gaps"
    )
    summary = write_table(summarize(lines, gaps), str(run_folder / "summary"))
    rejected = write_table(rejected_lines(lines), str(run_folder / "rejected_lines"))
    if reports_folder.exists():
        logs_with_entries = summary.filter("most_frequent_message IS NOT NULL")
        logs_without_entries = log_names(scan, name_of).join(
            logs_with_entries, "file_name", "anti"
        )
        clear_reports(logs_without_entries, str(reports_folder))
    write_report_csv(gaps, str(reports_folder), single_file=single_file)
    return ProcessedLogs(
        summary, rejected, scan.unreadable, str(reports_folder), str(run_folder)
    )
