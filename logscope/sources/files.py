"""List and read all files in a directory, including those that Spark treats as hidden.

Spark skips files whose names start with `_` or `.`, even when they are requested explicitly. These
files are read through Hadoop ViewFs instead, with each one mounted under a visible alias. No data
is copied, and hidden files are split and decompressed like any other file.
"""

import functools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_collections import JavaArray
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, unhex

from logscope.sources.paths import Location, decoded_path, literal_pattern, uri_to_path

ReadFunction = Callable[[DataFrameReader, list[str]], DataFrame]

# Matches the string representation of a Hadoop `FileStatus`.
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)\w+\{path=(.*/.*); isDirectory=(true|false)(?:; length=(\d+))?"
)
_MOUNTED_URI_PATTERN = r"^viewfs://logscope-\w+/x([0-9a-f]+)"
_MOUNTS_PER_VIEW = 1_000


class File(NamedTuple):
    """A file's fully qualified path and size in bytes.

    Attributes:
        misnamed: Whether to read the file as uncompressed despite its compression extension.
    """

    path: str
    size: int
    misnamed: bool = False

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self.path.rpartition("/")[2]

    @property
    def is_bookkeeping(self) -> bool:
        """Whether this is a job success marker or a checksum file."""
        return self.name == "_SUCCESS" or self.name.endswith(".crc")

    @property
    def needs_alias(self) -> bool:
        """Whether Spark would skip or misread the file under its original name."""
        return (
            self.misnamed
            or self.name.startswith(("_", "."))
            or self.name.endswith("._COPYING_")
        )


def list_files(spark: SparkSession, root: Location) -> Iterator[File]:
    """Recursively list the files under `root`, or yield `root` itself if it is a file.

    Each level of the directory tree is listed in one JVM call and transferred as a single string.
    """
    split = spark._jvm.java.util.regex.Pattern.compile("\0").split
    to_paths = spark._jvm.org.apache.hadoop.util.StringUtils.stringToPath
    fs = root.unfiltered_file_system()
    pending_paths = [str(root)]
    while pending_paths:
        statuses = fs.listStatus(to_paths(split("\0".join(pending_paths))))
        pending_paths = []
        for path, is_folder, size in sorted(_parse_file_statuses(spark, statuses)):
            if is_folder:
                pending_paths.append(path)
            else:
                yield File(path, size)


def read_files(
    spark: SparkSession, files: Sequence[File], read: ReadFunction
) -> DataFrame:
    """Read exactly the given files, including hidden ones. Spark returns no rows for empty files.

    Args:
        read: Loads a list of paths with the given reader. It can identify a row's source file with
            `source_path("_metadata.file_path")`.
    """
    dfs = [
        read(spark.read, [literal_pattern(f.path) for f in files if not f.needs_alias])
    ]
    for group in group_files(
        (file for file in files if file.needs_alias), _MOUNTS_PER_VIEW
    ):
        mount_table = f"logscope-{uuid.uuid4().hex}"
        mounts = {
            f"fs.viewfs.mounttable.{mount_table}.link./{_hex_encoded_name(file)}": quote(
                file.path, "/:@"
            )
            for file in group
        }
        reader = spark.read.options(**mounts).option(
            "fs.viewfs.mount.links.as.symlinks", False
        )
        dfs.append(read(reader, [f"viewfs://{mount_table}/*"]))
    return functools.reduce(DataFrame.unionByName, dfs)


def source_path(uri: Column | str) -> Column:
    """Resolve a `_metadata.file_path` from `read_files` to the original `File.path`."""
    hex_path = nullif(regexp_extract(uri, _MOUNTED_URI_PATTERN, 1), lit(""))
    return coalesce(unhex(hex_path).cast("string"), decoded_path(uri))


def source_path_of(uri: str) -> str:
    """Resolve a single URI, such as one from an error message, the same way as `source_path`."""
    match = re.match(_MOUNTED_URI_PATTERN, uri)
    return bytes.fromhex(match[1]).decode() if match else uri_to_path(uri)


def group_files(
    files: Iterable[File], max_files: int, max_bytes: float = float("inf")
) -> Iterator[list[File]]:
    """Group consecutive files, starting a new group once either limit is reached."""
    group, group_bytes = [], 0
    for file in files:
        group.append(file)
        group_bytes += file.size
        if len(group) >= max_files or group_bytes >= max_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _parse_file_statuses(
    spark: SparkSession, statuses: JavaArray
) -> Iterator[tuple[str, bool, int]]:
    """Parse each status string into (path, is_folder, size), falling back to slower JVM calls."""
    serialized = spark._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0")
    for index, status_text in enumerate(filter(None, serialized.split("\0"))):
        if match := _FILE_STATUS_PATTERN.match(status_text):
            yield match[1], match[2] == "true", int(match[3] or 0)
        else:
            status = statuses[index]
            yield status.getPath().toString(), status.isDirectory(), status.getLen()


def _hex_encoded_name(file: File) -> str:
    """Build an alias from the hex-encoded path and the extension Spark uses to select a codec."""
    extension = "" if file.misnamed else re.search(r"(\.[A-Za-z0-9]+)?\Z", file.name)[0]
    return f"x{file.path.encode().hex()}{extension}"
