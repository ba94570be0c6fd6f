"""Path and file utilities for any Hadoop file system: local, HDFS or an object store."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


class Location:
    """A fully qualified path, normalized so that equivalent paths have the same string form."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text.rstrip('/')}/{name}")

    def holds(self, other: "Location") -> bool:
        """Return whether `other` is this path or a descendant, after resolving local symlinks."""
        return f"{other._resolved()}/".startswith(self._resolved().rstrip("/") + "/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def unfiltered_file_system(self) -> JavaObject:
        """Return the raw Hadoop file system, without the wrapper that hides checksum files."""
        checksum_fs_class = self._spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem
        is_checksum_fs = is_instance_of(
            self._spark.sparkContext._gateway, self._files, checksum_fs_class
        )
        return self._files.getRawFileSystem() if is_checksum_fs else self._files

    def matches(self) -> list["Location"]:
        """Return this path if it exists; otherwise expand it as a glob pattern."""
        if self.exists():
            return [self]
        statuses = self._files.globStatus(self._path) or []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Move a completed file to `target` with a single rename, failing if `target` exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target} has been written by someone else")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller just created."""
        self._files.delete(self._path, True)

    def _resolved(self) -> str:
        if self._files.getUri().getScheme() != "file":
            return self._text
        local_file = self._spark._jvm.java.io.File(self._path.toUri().getPath())
        return f"file:{local_file.getCanonicalPath()}"


def check_no_overlap(output: Location, inputs: Iterable[Location]) -> None:
    """Raise `ValueError` if writing to `output` could overwrite any of the `inputs`."""
    for location in inputs:
        if output.holds(location):
            raise ValueError(f"The output folder {output} holds the input {location}")


def validate_output_location(output: Location, inputs: Iterable[Location]) -> None:
    """Run `check_no_overlap` and also reject an `output` that the next run would read as input."""
    for location in inputs:
        check_no_overlap(output, [location])
        if location.holds(output):
            raise ValueError(
                f"The output folder {output} lies inside the input {location}"
            )


def literal_pattern(path: Location | str) -> str:
    """Escape glob characters in a path, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded Spark input file URI to the string form of a `Location`."""
    return unquote(re.sub(r"^([^/]+:)///", r"\1/", uri))


def decoded_path(uri: Column | str) -> Column:
    """Decode a percent-encoded `_metadata.file_path` column to the string form of a `Location`."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
