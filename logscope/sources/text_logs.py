"""Read plain or compressed text logs in parallel and assign per-file line numbers."""

import os.path
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from logscope.sources.files import (
    File,
    group_files,
    list_files,
    read_files,
    source_path,
    source_path_of,
)
from logscope.sources.paths import Location, literal_pattern
from logscope.workspace import materialize, new_scratch_path

NamingFunction = Callable[[Column], Column]

_RAW_SCHEMA = "uri string, split_start bigint, row_id bigint, line_text string"
_OUTCOME_TYPE = pa.struct(
    [(name, pa.string()) for name in ("path", "status", "reason")]
)
_SPLIT_KEY = ["uri", "split_start"]
# File extensions that Spark decompresses automatically (case-insensitive).
_COMPRESSION_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_FAILED_READ_PATTERN = re.compile(
    r"\[(?P<reason>FAILED_READ_FILE[\w.]*)\] [\w ]+ file (?P<uri>\S+)\.\s"
)

# Maximum bytes per core in a file group, sized to keep all cores busy.
_GROUP_BYTES_PER_CORE = 1 << 30
# Files up to this size are safe to load into memory after decompression.
_TINY_FILE_BYTES = 1 << 10
# These delimiters cannot occur in Latin-1, so each file parses as one CSV field, which is pruned.
_SINGLE_FIELD_OPTIONS = {
    "encoding": "ISO-8859-1",
    "sep": "Ā",
    "quote": "ā",
    "lineSep": "Ă",
}
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Enough for over 100 TB of text at Spark's default split size.
_MAX_BROADCAST_SPLITS = 1_000_000


@dataclass(frozen=True)
class LogScan:
    """The result of scanning log files.

    Attributes:
        raw: One row per line: the file's `uri`, the `split_start` offset of its input split, a
            `row_id` that increments within that split, and the `line_text`.
        files: One row per input: its `path`, its `status` (`loaded`, `skipped` for marker and
            checksum files, or `unreadable`), and the failure `reason` if it is unreadable.
        root: The deepest directory containing all inputs. Log names are paths relative to it.
    """

    raw: DataFrame
    files: DataFrame
    root: str

    @property
    def unreadable(self) -> DataFrame:
        """The `path` and failure `reason` of each missing or corrupt input."""
        return self.files.filter("status = 'unreadable'").drop("status")


def scan_logs(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    compressed: tuple[str, ...] | None = None,
    verify_checksums: bool = True,
    files_per_group: int = 10_000,
) -> LogScan:
    """Read files, directories (recursively) or globs into one row per line, including blank lines.

    The text is read once and staged as a compressed table in the shared directory. Downstream
    steps therefore see a consistent snapshot even if a log is still growing, and can parallelize
    over data from non-splittable gzip files. Names starting with `_` or `.` are not treated as
    hidden. Empty files produce no rows.

    A file that fails to read is excluded entirely and reported. Files are read in groups, and only
    a failed group is retried: one pass finds its corrupt files, and another reads the rest.

    Args:
        compressed: If set, decompress only files with one of these suffixes (case-sensitive).
        verify_checksums: Whether to verify local files against their Hadoop `.crc` sidecar files.
    """
    matches = {str(path): Location(spark, path).matches() for path in paths}
    inputs = _deduplicate_locations(
        [location for locations in matches.values() for location in locations]
    )
    missing = [
        (path, "unreadable", "not found")
        for path, locations in matches.items()
        if not locations
    ]
    outcomes = [_outcomes_to_arrow(missing)]
    staging_dirs = []

    options = {} if verify_checksums else _NO_CHECKSUM_OPTIONS
    max_group_bytes = _GROUP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    for group in group_files(
        _list_input_files(spark, inputs), files_per_group, max_group_bytes
    ):
        log_files = [
            _flag_misnamed(f, compressed)
            for f in group
            if f.size and not f.is_bookkeeping
        ]
        staging_dir, failures = _stage_files(spark, log_files, options)
        staging_dirs.append(literal_pattern(staging_dir))
        outcomes.append(
            _outcomes_to_arrow(
                [_outcome_row(file, failures.get(file.path)) for file in group]
            )
        )

    raw = spark.read.schema(_RAW_SCHEMA).parquet(*staging_dirs)
    return LogScan(
        raw, spark.createDataFrame(pa.concat_tables(outcomes)), _common_folder(inputs)
    )


def number_lines(scan: LogScan, name_of: NamingFunction | None = None) -> DataFrame:
    """Return scanned lines as `file_name`, `line_number` (1-based, contiguous) and `line_text`.

    To avoid sorting the lines, each line number is computed as the position within its split plus
    the line counts of the file's preceding splits, taken from a table with one row per split.

    Args:
        name_of: Maps a file path, relative to the scan root, to a log name. Files that map to the
            same name are concatenated in path order. By default each file is a separate log, named
            by its relative path without the compression suffix.
    """
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("path", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = zeroifnull(F.sum("lines").over(preceding_splits))
    splits = (
        scan.raw.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .withColumn("path", source_path("uri"))
    )
    offsets = _with_file_name(splits, scan.root, name_of).select(
        *_SPLIT_KEY,
        "file_name",
        (preceding_line_count + 1 - col("first_id")).alias("shift"),
    )
    offsets = materialize(offsets, "splits")
    can_broadcast = offsets.count() <= _MAX_BROADCAST_SPLITS
    lines = scan.raw.join(
        broadcast(offsets) if can_broadcast else offsets, _SPLIT_KEY
    ).select(
        "file_name", (col("row_id") + col("shift")).alias("line_number"), "line_text"
    )
    # Materialize the result of a shuffle join so that downstream actions don't repeat the shuffle.
    return lines if can_broadcast else materialize(lines, "lines")


def log_names(scan: LogScan, name_of: NamingFunction | None = None) -> DataFrame:
    """Return the `file_name` of every loaded log, including empty logs."""
    loaded_files = scan.files.filter("status = 'loaded'")
    return (
        _with_file_name(loaded_files, scan.root, name_of).select("file_name").distinct()
    )


def read_as_uploads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read small files as `log_uploads` rows, using the modification time as the upload time.

    The raw bytes are preserved so the store can reject invalid UTF-8. The upload ID is a hash of
    path, modification time and size, so an unchanged file keeps its ID. Empty files are skipped.

    Raises:
        FileNotFoundError: If one of `paths` matches nothing.
    """

    def read_uploads(reader: DataFrameReader, patterns: list[str]) -> DataFrame:
        path = source_path("_metadata.file_path")
        return reader.load(patterns, "binaryFile").select(
            xxhash64(path, "modificationTime", "length").alias("upload_id"),
            substring_index(path, "/", -1).alias("file_name"),
            col("modificationTime").alias("uploaded_at"),
            col("content").cast("string").alias("file_text"),
        )

    inputs = []
    for path in paths:
        if not (matches := Location(spark, path).matches()):
            raise FileNotFoundError(f"{path} not found")
        inputs += matches
    files = [
        file
        for file in _list_input_files(spark, _deduplicate_locations(inputs))
        if not file.is_bookkeeping
    ]
    return read_files(spark, files, read_uploads)


def _list_input_files(spark: SparkSession, inputs: list[Location]) -> Iterator[File]:
    return (file for location in inputs for file in list_files(spark, location))


def _stage_files(
    spark: SparkSession, files: list[File], options: dict
) -> tuple[str, dict[str, str]]:
    """Stage a file group as Parquet. Return the staging directory and failure reasons by path."""

    def read_lines(reader: DataFrameReader, patterns: list[str]) -> DataFrame:
        strict_reader = reader.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False, **options
        )
        return strict_reader.text(patterns, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
            make_valid_utf8("value").alias("line_text"),
        )

    failures: dict[str, str] = {}
    while True:
        staging_dir = new_scratch_path(spark, "lines")
        try:
            read_files(spark, files, read_lines).write.parquet(staging_dir)
            return staging_dir, failures
        except (Py4JJavaError, PySparkException) as error:
            new_failures = _find_missing_files(spark, files)
            if not failures:
                new_failures |= _find_corrupt_files(
                    spark,
                    [file for file in files if file.path not in new_failures],
                    options,
                )
            if error_match := _FAILED_READ_PATTERN.search(str(error)):
                new_failures.setdefault(
                    source_path_of(error_match["uri"]), error_match["reason"]
                )
            if new_failures.keys() <= failures.keys():
                raise
            failures |= new_failures
            files = [file for file in files if file.path not in failures]


def _find_missing_files(spark: SparkSession, files: list[File]) -> dict[str, str]:
    """Find files that were removed after listing, e.g. by log rotation."""
    missing_paths = {file.path for file in files}
    parent_dirs = [
        Location(spark, parent)
        for parent in {os.path.dirname(path) for path in missing_paths}
    ]
    existing_dirs = [
        parent for parent in _deduplicate_locations(parent_dirs) if parent.exists()
    ]
    missing_paths.difference_update(
        file.path for file in _list_input_files(spark, existing_dirs)
    )
    return dict.fromkeys(missing_paths, "not found")


def _find_corrupt_files(
    spark: SparkSession, files: list[File], options: dict
) -> dict[str, str]:
    """Find files that cannot be read to the end, in a single parallel pass.

    Each file is read as a single record, so a corrupt file yields no row. Tiny files use
    `wholetext`, since they may be valid but empty once decompressed; all others are streamed.
    Large uncompressed files are not probed, because a single task would have to read the whole
    file. They are identified from the read error instead.
    """

    def read_intact_paths(
        candidates: list[File], file_format: str, **format_options
    ) -> DataFrame:
        def read_paths(reader: DataFrameReader, patterns: list[str]) -> DataFrame:
            lenient_reader = reader.options(
                ignoreCorruptFiles=True, ignoreMissingFiles=True, **options
            )
            records = lenient_reader.load(
                patterns, file_format, "value string", **format_options
            )
            return records.select(source_path("_metadata.file_path"))

        return read_files(spark, candidates, read_paths)

    files_to_probe = [
        f for f in files if f.size <= _GROUP_BYTES_PER_CORE or _is_compressed(f)
    ]
    intact_tiny = read_intact_paths(
        [f for f in files_to_probe if f.size <= _TINY_FILE_BYTES],
        "text",
        wholetext=True,
    )
    larger_files = [f for f in files_to_probe if f.size > _TINY_FILE_BYTES]
    intact_larger = read_intact_paths(
        larger_files, "csv", multiLine=True, columnPruning=True, **_SINGLE_FIELD_OPTIONS
    )
    intact_paths = {
        path for (path,) in intact_tiny.union(intact_larger).distinct().collect()
    }
    return {
        f.path: "damaged or not accessible"
        for f in files_to_probe
        if f.path not in intact_paths
    }


def _is_compressed(file: File) -> bool:
    return file.name.lower().endswith(_COMPRESSION_SUFFIXES) and not file.misnamed


def _flag_misnamed(file: File, compressed: tuple[str, ...] | None) -> File:
    is_plain = compressed is not None and not file.name.endswith(compressed)
    return file._replace(misnamed=is_plain and _is_compressed(file))


def _outcome_row(file: File, failure_reason: str | None) -> tuple[str, str, str | None]:
    status = (
        "unreadable"
        if failure_reason
        else "skipped" if file.is_bookkeeping else "loaded"
    )
    return file.path, status, failure_reason


def _outcomes_to_arrow(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, _OUTCOME_TYPE))


def _with_file_name(
    files: DataFrame, root: str, name_of: NamingFunction | None
) -> DataFrame:
    relative_path = substr("path", lit(len(root) + 1))
    return files.withColumn("file_name", (name_of or _uncompressed_name)(relative_path))


def _uncompressed_name(path: Column) -> Column:
    """Strip the compression suffix (`app.log.gz` -> `app.log`) unless the name would collide."""
    name = regexp_replace(
        path, rf"({'|'.join(map(re.escape, _COMPRESSION_SUFFIXES))})\z", ""
    )
    name_window = Window.partitionBy(name)
    return when(
        F.min(path).over(name_window) == F.max(path).over(name_window), name
    ).otherwise(path)


def _deduplicate_locations(locations: list[Location]) -> list[Location]:
    """Drop duplicate and nested locations so that no file is read twice."""
    unique_locations: list[Location] = []
    for location in sorted(locations, key=lambda loc: f"{loc}/"):
        if not unique_locations or not f"{location}/".startswith(
            f"{unique_locations[-1]}/"
        ):
            unique_locations.append(location)
    return unique_locations


def _common_folder(inputs: list[Location]) -> str:
    prefix = os.path.commonprefix(
        [f"{loc}/" if loc.is_folder() else str(loc) for loc in inputs]
    )
    return prefix[: prefix.rfind("/") + 1]
