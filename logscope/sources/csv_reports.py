"""Lossless CSV storage for gap reports, with one `file_name=<log>` partition per log.

File names that may be too long for a directory name are shortened to a suffix and a hash. The
`_names` Parquet table next to the partitions maps them back to the full names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    when,
)

from logscope.functions.names import extract_report_name
from logscope.operators.joins import lookup_join
from logscope.sources.paths import (
    Location,
    decoded_path,
    literal_pattern,
    uri_to_path,
    check_no_overlap,
)
from logscope.sources.tables import LINE_KEY

# Maps report columns to their CSV headers, in output order.
CSV_HEADERS = {
    "line_number": "lineNumber",
    "time_diff_ms": "time_diff_ms",
    "ts_text": "timestamp_initial",
    "thread": "thread",
    "account_id": "accountId",
    "log_level": "logLevel",
    "class_name": "className",
    "class_line": "classLineNumber",
    "message": "message",
}
NUMBER_COLUMNS = ("line_number", "time_diff_ms")
TEXT_COLUMNS = tuple(name for name in CSV_HEADERS if name not in NUMBER_COLUMNS)

_COLUMN_TYPES = {
    name: "bigint" if name in NUMBER_COLUMNS else "string" for name in CSV_HEADERS
}
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())
_CSV_SCHEMA = ", ".join(
    f"{CSV_HEADERS[name]} {dtype}" for name, dtype in _COLUMN_TYPES.items()
)

# Quotes are escaped by doubling, as spreadsheets expect, and whitespace is never trimmed.
_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Directory names are limited to 255 bytes, and escaping can triple a name's length. Shortened
# names are longer than this threshold, so they never collide with unshortened ones.
_MAX_NAME_BYTES = 80
_NAME_END_CHARS = 20
# Spark reads both of these partition values back as null.
_UNUSABLE_NAMES = ("", "__HIVE_DEFAULT_PARTITION__")
_NAME_MAPPING_SCHEMA = "short_name string, full_name string"


class ReportNotFoundError(FileNotFoundError):
    """Raised when no report exists for the requested log."""


def write_report_csv(
    report: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write a gap report as CSV, partitioned by log, with every field quoted.

    Only the partitions of logs in `report` are overwritten. Rows are sorted by line number, and a
    large log is written in parallel to multiple numbered files. `report` is evaluated more than
    once, so materialize it first if it is expensive to compute.

    Args:
        single_file: Write exactly one file per log, suitable for download. Each log is then
            written by a single task.

    Raises:
        ValueError: If `folder` contains an input file of `report`.
    """
    check_no_input_overwrite(report, folder)
    df = _with_short_names(report, folder)
    partitioned = (
        df.repartition("file_name") if single_file else df.repartitionByRange(*LINE_KEY)
    )
    columns = (col(name).alias(header) for name, header in CSV_HEADERS.items())
    _overwrite_partitions(
        partitioned.sortWithinPartitions(*LINE_KEY).select("file_name", *columns),
        folder,
    )


def clear_reports(logs: DataFrame, folder: str) -> None:
    """Truncate the existing reports of `logs`, which no longer have entries, to the header row."""
    _write_headers(
        logs.join(reported_logs(logs.sparkSession, folder), "file_name", "semi"), folder
    )


def write_empty_reports(logs: DataFrame, folder: str) -> None:
    """Write a header-only report for each log in `logs` that has no report yet."""
    _write_headers(
        logs.join(reported_logs(logs.sparkSession, folder), "file_name", "anti"), folder
    )


def read_report_csv(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Read all reports in `folder`, or only the report for `name`, as resolved by `find_log`.

    Raises:
        ReportNotFoundError: If the directory or report does not exist.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if name is None:
        df = reader.csv(
            _existing_root_pattern(spark, folder), f"{_CSV_SCHEMA}, file_name string"
        )
        df = _with_full_names(df, folder)
    else:
        file_name = find_log(spark, folder, name)
        df = reader.csv(
            literal_pattern(report_folder(spark, folder, file_name)), _CSV_SCHEMA
        )
        df = df.withColumn("file_name", lit(file_name))
    report = df.select(
        "file_name", *(col(header).alias(name) for name, header in CSV_HEADERS.items())
    )
    # CSV can't distinguish nulls from empty strings, and an entry's text fields are never null.
    return report.fillna("")


def find_log(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve `name` to a log that has a report, matching by file name and then by report name.

    Raises:
        ReportNotFoundError: If no log matches, or if several logs share that report name.
    """
    if report_folder(spark, folder, name).is_folder():
        return name
    logs = reported_logs(spark, folder).filter(extract_report_name() == name)
    matches = [log["file_name"] for log in logs.orderBy("file_name").head(2)]
    if len(matches) == 1:
        return matches[0]
    hint = (
        f"; ask for one file, such as {matches[0]!r} or {matches[1]!r}"
        if matches
        else ""
    )
    raise ReportNotFoundError(
        f"No report for {name!r} in {Location(spark, folder)}{hint}"
    )


def reported_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of every log that has a report, without opening any report files."""
    files = spark.read.load(
        _existing_root_pattern(spark, folder), "binaryFile", recursiveFileLookup=True
    )
    path = decoded_path("_metadata.file_path")
    escaped_name = regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    logs = files.select(decoded_path(escaped_name).alias("file_name")).filter(
        "file_name <> ''"
    )
    return _with_full_names(logs.distinct(), folder)


def report_folder(spark: SparkSession, folder: str, file_name: str) -> Location:
    """Return a log's partition directory. Spark escapes the name, preventing path traversal."""
    short_name = (
        spark.range(0, 1, numPartitions=1)
        .select(_shorten_name(lit(file_name)))
        .first()[0]
    )
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return Location(spark, folder) / catalog_utils.getPartitionPathString(
        "file_name", short_name
    )


def check_no_input_overwrite(rows: DataFrame, folder: str) -> None:
    """Raise `ValueError` if `folder` contains an input file of `rows`."""
    spark = rows.sparkSession
    input_folders = {uri_to_path(uri).rpartition("/")[0] for uri in rows.inputFiles()}
    check_no_overlap(
        Location(spark, folder), (Location(spark, path) for path in input_folders)
    )


def _existing_root_pattern(spark: SparkSession, folder: str) -> str:
    root = Location(spark, folder)
    if not root.is_folder():
        raise ReportNotFoundError(f"No reports in {root}")
    return literal_pattern(root)


def _overwrite_partitions(rows: DataFrame, folder: str, header: bool = True) -> None:
    writer = rows.write.partitionBy("file_name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**_CSV_OPTIONS).csv(str(folder), mode="overwrite", header=header)


def _write_headers(logs: DataFrame, folder: str) -> None:
    """Write the header as each log's only data row, since Spark skips empty partitions."""
    log_names = _with_short_names(logs.select("file_name").distinct(), folder)
    header_columns = (lit(header).alias(header) for header in CSV_HEADERS.values())
    _overwrite_partitions(
        log_names.select("file_name", *header_columns), folder, header=False
    )


def _shorten_name(name: Column) -> Column:
    suffix = regexp_replace(right(name, lit(_NAME_END_CHARS)), r"[^\w.-]", "_")
    short_name = concat(lpad(suffix, _NAME_END_CHARS, "_"), lit("~"), sha2(name, 256))
    is_valid = (octet_length(name) <= _MAX_NAME_BYTES) & ~name.isin(*_UNUSABLE_NAMES)
    return when(is_valid, name).otherwise(short_name)


def _with_short_names(rows: DataFrame, folder: str) -> DataFrame:
    """Shorten `file_name` where needed, first appending any new mappings to `_names`."""
    file_name = col("file_name")
    new_mappings = rows.select(_shorten_name(file_name), file_name).toDF(
        "short_name", "full_name"
    )
    new_mappings = new_mappings.filter("short_name <> full_name").distinct()
    if (existing_mappings := _read_name_mapping(rows.sparkSession, folder)) is not None:
        new_mappings = new_mappings.subtract(existing_mappings)
    if not new_mappings.isEmpty():
        new_mappings.write.parquet(f"{folder}/_names", mode="append")
    return rows.withColumn("file_name", _shorten_name(file_name))


def _with_full_names(rows: DataFrame, folder: str) -> DataFrame:
    if (mappings := _read_name_mapping(rows.sparkSession, folder)) is None:
        return rows
    full_names = mappings.distinct().toDF("file_name", "full_name")
    joined = lookup_join(rows, full_names, ["file_name"], "left")
    return joined.withColumn("file_name", coalesce("full_name", "file_name")).drop(
        "full_name"
    )


def _read_name_mapping(spark: SparkSession, folder: str) -> DataFrame | None:
    mapping_path = Location(spark, folder) / "_names"
    if not mapping_path.exists():
        return None
    return spark.read.schema(_NAME_MAPPING_SCHEMA).parquet(
        literal_pattern(mapping_path)
    )
