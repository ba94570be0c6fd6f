"""Analyze multi-threaded application logs on Spark."""

import argparse
import functools
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from logscope.analyses.raw_lines import search_log_lines
from logscope.catalog import QUERIES
from logscope.plans import ingestion, retention
from logscope.plans.process_logs import process_log_files
from logscope.plans.publishing import fetch_report, publish_reports
from logscope.plans.requests import answer_process_requests, process_requests
from logscope.plans.upload_store import (
    read_rejected_uploads,
    store_uploads,
    read_stored_files,
    read_upload_outcomes,
)
from logscope.session import build_session
from logscope.sources.csv_reports import find_log, read_report_csv, report_folder
from logscope.sources.tables import LINE_KEY, read_entries, read_lines, read_table
from logscope.sources.text_logs import read_as_uploads
from logscope.streaming.account_sessions import start_account_sessions
from logscope.streaming.assembly import start_entry_assembly
from logscope.streaming.error_rates import start_error_rates
from logscope.streaming.feeds import watch
from logscope.streaming.leaderboards import start_slowest_threads, start_top_messages
from logscope.streaming.stall_alerts import start_stall_alerts
from logscope.streaming.task_timeouts import start_task_timeouts
from logscope.streaming.upload_summaries import start_upload_summaries

# For every streaming job, the kind of rows that it watches and how to start it.
_STREAMS = {
    "entries": ("log_lines", start_entry_assembly),
    "slowest-threads": ("log_lines", start_slowest_threads),
    "upload-summaries": ("log_uploads", start_upload_summaries),
    "top-messages": ("log_entries", start_top_messages),
    "stall-alerts": ("log_entries", start_stall_alerts),
    "error-rates": ("log_entries", start_error_rates),
    "account-sessions": ("log_entries", start_account_sessions),
    "task-timeouts": ("log_entries", start_task_timeouts),
}

EXIT_BAD_REQUEST = 2
EXIT_SKIPPED_INPUTS = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.run(options) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"logscope: {error}", file=sys.stderr)
        return EXIT_BAD_REQUEST


def _process(options: argparse.Namespace) -> int:
    """Analyze text logs, write their CSV reports and show their findings."""
    result = process_log_files(
        build_session(), options.inputs, options.output, single_file=options.single_file
    )
    result.summary.orderBy("file_name").show(truncate=False, vertical=True)
    print(
        f"Reports: {result.reports_folder}\nSummary and rejected lines: {result.run_folder}"
    )
    if result.unreadable.isEmpty():
        return 0
    result.unreadable.show(truncate=False)
    return EXIT_SKIPPED_INPUTS


def _report(options: argparse.Namespace) -> None:
    """Show where a log's CSV report lies, and its first rows."""
    spark = build_session()
    file_name = find_log(spark, options.reports, options.name)
    read_report_csv(spark, options.reports, file_name).orderBy("line_number").show()
    print(report_folder(spark, options.reports, file_name))


def _ingest(options: argparse.Namespace) -> int:
    """Load a folder of logs into a table of lines, and account for every file."""
    store = ingestion.ingest_log_folder(build_session(), options.input, options.output)
    store.read(ingestion.FILES).groupBy("status").count().orderBy("status").show()
    return 0 if store.read(ingestion.QUARANTINE).isEmpty() else EXIT_SKIPPED_INPUTS


def _expire(options: argparse.Namespace) -> None:
    """Reduce the old routine entries of an entry store to daily totals."""
    spark = build_session()
    if options.tables:
        retention.store_entries(read_entries(spark, options.tables), options.store)
    retention.expire_entries(spark, options.store, options.keep_days)
    retention.retention_totals(spark, options.store).orderBy(
        "collected_day", "service"
    ).show()


def _upload(options: argparse.Namespace) -> None:
    """Put files into a log store, where each replaces the older file of its name."""
    spark = build_session()
    uploads = read_as_uploads(spark, options.inputs)
    store_uploads(uploads, options.store)
    outcomes = read_upload_outcomes(spark, options.store).join(
        uploads, "upload_id", "semi"
    )
    reasons = read_rejected_uploads(spark, options.store).select("upload_id", "refusal")
    outcomes.join(reasons, "upload_id", "left").show(truncate=False)


def _answer(options: argparse.Namespace) -> None:
    """Summarize files of a log store by name, and publish their CSV reports."""
    spark = build_session()
    requests = process_requests(spark, options.file_names)
    uploads = read_stored_files(spark, options.store)
    publish_reports(requests, uploads, options.store)
    answers = answer_process_requests(requests, uploads).orderBy("request_id")
    answers.show(len(options.file_names), truncate=False, vertical=True)


def _download(options: argparse.Namespace) -> None:
    """Print the path of the CSV file that a report name stands for in a log store."""
    by = "file_name" if options.by_file_name else "report_name"
    print(fetch_report(build_session(), options.store, options.name, by))


def _search(options: argparse.Namespace) -> None:
    """Search the collected lines for a text."""
    lines = read_lines(build_session(), options.tables)
    _write_or_show(
        search_log_lines(lines, options.text, options.context).orderBy(*LINE_KEY),
        options,
    )


def _query(options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    _write_or_show(QUERIES[options.name](build_session(), options.tables), options)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:26}{inspect.getdoc(query)}")


def _stream(options: argparse.Namespace) -> None:
    """Run or resume a streaming job on a watched folder of Parquet files."""
    spark = build_session()
    table, start = _STREAMS[options.job]
    if start is start_account_sessions:
        if options.tables is None:
            raise ValueError("account-sessions needs --tables for the zone offsets")
        zone_offsets = read_table(spark, options.tables, "zone_offsets")
        start = functools.partial(start, zone_offsets=zone_offsets)
    stream = watch(spark, options.watch, table, options.files_per_batch)
    start(stream, options.output, options.every).awaitTermination()


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    on_tables = argparse.ArgumentParser(add_help=False)
    on_tables.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    on_tables.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(run=run)
        return added

    process = command(_process)
    process.add_argument(
        "inputs", nargs="+", help="log files, folders or glob patterns"
    )
    process.add_argument(
        "--output", required=True, help="the folder for reports and summaries"
    )
    process.add_argument(
        "--single-file", action="store_true", help="write one CSV file per log"
    )

    report = command(_report)
    report.add_argument(
        "name", help="a log's file name, or the report name from its summary"
    )
    report.add_argument(
        "--reports", required=True, help="the folder that holds the reports"
    )

    ingest = command(_ingest)
    ingest.add_argument("input", help="the folder that holds the logs")
    ingest.add_argument("--output", required=True, help="the folder for the tables")

    expire = command(_expire)
    expire.add_argument("--store", required=True, help="the folder of the entry store")
    expire.add_argument(
        "--tables", help="start the store from the entries in this folder"
    )
    expire.add_argument(
        "--keep-days", type=int, default=14, help="how long routine entries stay"
    )

    upload = command(_upload)
    upload.add_argument(
        "inputs", nargs="+", help="plain log files, folders or glob patterns"
    )
    upload.add_argument("--store", required=True, help="the folder of the log store")

    answer = command(_answer)
    answer.add_argument("file_names", nargs="+")
    answer.add_argument("--store", required=True, help="the folder of the log store")

    download = command(_download)
    download.add_argument("name", help="the report name that an answer gave out")
    download.add_argument("--store", required=True, help="the folder of the log store")
    download.add_argument(
        "--by-file-name", action="store_true", help="take the name as a file's"
    )

    search = command(_search, on_tables)
    search.add_argument("text")
    search.add_argument(
        "--context", type=int, default=2, help="lines to show around each hit"
    )

    command(_query, on_tables).add_argument(
        "name", choices=sorted(QUERIES), metavar="name"
    )
    command(_list)

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--watch", required=True, help="the folder in which new files land"
    )
    stream.add_argument(
        "--output", required=True, help="the folder for tables and checkpoint"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at once"
    )
    stream.add_argument("--tables", help="the folder that holds the zone offsets")
    return parser
