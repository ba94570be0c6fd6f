"""Read CSV reports written by a legacy service, stored as `<report>/<member>.csv`.

They have the same columns as a gap report, but escape quotes with a backslash and format gaps as
floating-point numbers such as `1700.0` or `1.0E7`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_csv,
    when,
    zeroifnull,
)

from logscope.sources.csv_reports import CSV_HEADERS, TEXT_COLUMNS
from logscope.sources.files import list_files, read_files, source_path
from logscope.sources.paths import Location

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"

# Raise `maxColumns` because a long message missing its opening quote is split at every comma.
_CSV_OPTIONS = {
    "header": True,
    "escape": "\\",
    "multiLine": True,
    "lineSep": "\n",
    "maxColumns": 1 << 18,
}

Layout = Callable[[Column], tuple[Column, Column]]


def folder_per_report(path: Column) -> tuple[Column, Column]:
    """Split a path into report name (directory) and member name (file); the default `Layout`."""
    return regexp_replace(path, r"/?[^/]*\z", ""), substring_index(path, "/", -1)


def scan_saved_reports(
    spark: SparkSession, folder: str, layout: Layout = folder_per_report
) -> DataFrame:
    """Read all `.csv` members under `folder`, including those whose names start with `_` or `.`.

    Malformed records have an error code in `problem` and their text in `record`. They don't affect
    adjacent records unless they contain an unclosed quote. Materialize the result before selecting
    columns, since Spark only validates the field count when no columns are pruned.

    Args:
        layout: Maps a file's path relative to `folder` to its report and member names.
    """
    root = Location(spark, folder)
    if not root.is_folder():
        raise FileNotFoundError(f"There is no folder {root}")
    schema = ", ".join(f"{name} string" for name in (*CSV_HEADERS, "unparsed"))
    relative_path = substr(
        source_path("_metadata.file_path"), lit(len(str(root).rstrip("/")) + 2)
    )
    report_name, member_name = layout(relative_path)

    def read_csv(reader: DataFrameReader, patterns: list[str]) -> DataFrame:
        return (
            reader.options(recursiveFileLookup=True, **_CSV_OPTIONS)
            .csv(patterns, schema, columnNameOfCorruptRecord="unparsed")
            .filter(member_name.endswith(".csv"))
            .withColumns({"report_name": report_name, "member_name": member_name})
        )

    files = [
        file
        for file in list_files(spark, root)
        if file.size and not file.is_bookkeeping
    ]
    raw_records = read_files(spark, files, read_csv).fillna("", list(CSV_HEADERS))
    raw_line_number = col("line_number")
    raw_gap = col("time_diff_ms")
    line_number = when(
        raw_line_number.rlike(_INTEGER_PATTERN), raw_line_number.try_cast("bigint")
    )
    error_code = (
        when(col("unparsed").isNotNull(), "wrong_field_count")
        .when(col("line").isNull(), "bad_line_number")
        .when(col("gap").isNull() & (raw_gap != ""), "bad_gap")
    )
    record_text = coalesce(
        "unparsed", to_csv(struct(*CSV_HEADERS), {"quoteAll": "true"})
    )
    return (
        raw_records.withColumns(
            {"line": line_number, "gap": _parse_exact_integer(raw_gap)}
        )
        .withColumn("problem", error_code)
        .select(
            "report_name",
            "member_name",
            col("line").alias("line_number"),
            col("gap").alias("time_diff_ms"),
            *TEXT_COLUMNS,
            "problem",
            when(col("problem").isNotNull(), record_text).alias("record"),
        )
    )


def good_records(records: DataFrame) -> DataFrame:
    """Return the valid, typed records with their report and member names, keeping duplicates."""
    return records.filter(col("problem").isNull()).drop("problem", "record")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their source and error code."""
    return records.filter(col("problem").isNotNull()).select(
        "report_name", "member_name", "problem", "record"
    )


def _parse_exact_integer(text: Column) -> Column:
    """Parse decimal or scientific notation to a bigint, or null if it is not an exact integer."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    decimal_pos = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    is_integer = text.rlike(_DECIMAL_PATTERN) & (
        (num_digits == 0) | (num_digits <= decimal_pos)
    )
    return when(is_integer, text.try_cast("decimal(38, 0)").try_cast("bigint"))
