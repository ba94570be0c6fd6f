"""Export collected logs as CSV gap reports."""

from pyspark.sql import DataFrame

from logscope.operators.findings import analyze_lines
from logscope.operators.timing import REPORT_COLUMNS
from logscope.sources.csv_reports import (
    clear_reports,
    check_no_input_overwrite,
    write_report_csv,
)
from logscope.sources.paths import Location
from logscope.workspace import materialize, scratch_scope


@scratch_scope()
def export_gap_reports(
    collected: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write a report for each log in `collected` that has entries, overwriting any existing one.

    Use `read_report_csv` to read them back.
    """
    check_no_input_overwrite(collected, folder)
    gaps = materialize(
        analyze_lines(collected).select("file_name", *REPORT_COLUMNS), "gaps"
    )
    if Location(collected.sparkSession, folder).exists():
        all_logs, logs_with_entries = (
            df.select("file_name").distinct() for df in (collected, gaps)
        )
        clear_reports(all_logs.subtract(logs_with_entries), folder)
    write_report_csv(gaps, folder, single_file=single_file)
