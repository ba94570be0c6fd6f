"""Validate, version, parse and deduplicate uploaded log files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from logscope.functions.headers import is_free_text, is_header
from logscope.operators.findings import log_findings
from logscope.operators.joins import having_keys, lookup_join
from logscope.operators.parsing import split_lines, with_entry_fields
from logscope.operators.timing import REPORT_COLUMNS, parse_timestamps
from logscope.workspace import materialize

_BLOCK_BYTES = 2_048


def rejection_reason() -> Column:
    """Return the reason an upload fails validation, or null if it is valid."""
    name = col("file_name")
    return (
        when(col("file_text").isNull(), "broken_transfer")
        .when(name.isNull() | (name == ""), "no_name")
        .when(name.isin(".", "..") | name.contains("/"), "path_in_name")
        .when(~is_valid_utf8("file_text"), "not_utf8_text")
    )


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Filter to complete UTF-8 uploads with a valid file name."""
    return uploads.filter(rejection_reason().isNull())


def upload_version() -> Column:
    """Return the version key for uploads of a file name. The highest supersedes all others."""
    return struct("uploaded_at", "upload_id")


def superseding_uploads(uploads: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest accepted upload per file name, if newer than the version in `current`.

    Only IDs and timestamps are aggregated, so the contents of a frequently re-uploaded file are
    never shuffled into a single task.
    """
    accepted = accepted_uploads(uploads)
    stored_versions = current.select("file_name", upload_version().alias("stored"))
    newer_versions = (
        accepted.groupBy("file_name")
        .agg(F.max(upload_version()).alias("newest"))
        .join(stored_versions, "file_name", "left")
        .filter("stored IS NULL OR newest > stored")
    )
    return accepted.join(newer_versions.select("newest.upload_id"), "upload_id", "semi")


def upload_entries(uploads: DataFrame, key_column: str = "upload_id") -> DataFrame:
    """Return the gap report rows of each upload. `key_column` must uniquely identify an upload."""
    return (
        _parse_upload_segments(uploads, key_column)
        .filter("line_number IS NOT NULL")
        .select(key_column, *REPORT_COLUMNS)
    )


def summarize_uploads(uploads: DataFrame) -> DataFrame:
    """Replace each upload's text with its `log_findings` and its line and entry counts.

    Each text is read, shuffled and split once. An empty file gets counts of 0.
    """
    counts = {name: col(name) for name in ("line_count", "malformed_lines")}
    counts["entry_count"] = isnotnull("line_number").cast("int")
    findings = log_findings(
        _parse_upload_segments(uploads, "upload_id"), "upload_id", **counts
    )
    return (
        uploads.drop("file_text")
        .join(findings, "upload_id", "left")
        .fillna(0, list(counts))
    )


def redundant_uploads(uploads: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Match each non-empty upload to the longest upload that has its full text as a prefix.

    `relation` is `kept` if the match is the upload itself, `copy` if the texts are equal, and
    `prefix` if the match is `extra_bytes` longer. Ties are broken by the lowest ID.

    To avoid pairwise comparison, each text is split into blocks, and each block is keyed by a
    digest of all preceding text (`stem`). An upload can only match blocks that share the prefix
    digest of its own last block. Those blocks are truncated to each distinct last-block length, of
    which there are at most `block_bytes`, and grouped to find the longest text for each prefix.
    """
    size = length("bytes").cast("bigint")
    upload_blocks = (
        uploads.filter(col("file_text") != "")
        .select("upload_id", col("file_text").cast("binary").alias("bytes"))
        .select(
            "upload_id",
            size.alias("size"),
            _split_blocks("bytes", block_bytes).alias("block"),
        )
        .withColumn("stem", _prefix_digests("block"))
    )
    last_block = element_at("block", -1)
    last_block_digests = materialize(
        upload_blocks.select(
            "upload_id",
            "size",
            element_at("stem", -1).alias("stem"),
            length(last_block).alias("length"),
            _digest(last_block).alias("ending"),
        ),
        "endings",
    )
    last_block_lengths = last_block_digests.groupBy("stem").agg(
        collect_set("length").alias("lengths")
    )
    longest_matches = (
        upload_blocks.select("upload_id", "size", inline(arrays_zip("stem", "block")))
        .transform(having_keys, last_block_digests.select("stem"))
        .groupBy("stem", "block")
        .agg(F.min(struct(-col("size"), "upload_id", "size")).alias("kept"))
        .transform(lookup_join, last_block_lengths, ["stem"])
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("block"))
        .groupBy("stem", _digest(substring("block", 1, "length")).alias("ending"))
        .agg(F.min("kept").alias("kept"))
    )
    extra_bytes = col("kept.size") - col("size")
    return lookup_join(last_block_digests, longest_matches, ["stem", "ending"]).select(
        "upload_id",
        col("kept.upload_id").alias("kept_upload_id"),
        when(col("kept.upload_id") == col("upload_id"), "kept")
        .when(extra_bytes == 0, "copy")
        .otherwise("prefix")
        .alias("relation"),
        extra_bytes.alias("extra_bytes"),
    )


def _parse_upload_segments(uploads: DataFrame, key_column: str) -> DataFrame:
    """Return a row per entry with its gap and line counts, plus a null-field row for any preamble.

    An upload is a single value, so it fits in one task. Its windows and aggregations need no
    slicing, and all reuse the initial repartition by `key_column`.
    """
    running_window = Window.partitionBy(key_column).orderBy("line_number")
    thread_window = Window.partitionBy(key_column, "thread").orderBy(
        "time_ms", "line_number"
    )
    header_line = when(isnotnull("header"), col("line_number"))
    continuation = when(is_free_text(), struct("line_number", "line_text"))
    return (
        split_lines(uploads.repartition(key_column), key_column)
        .withColumn("header", when(is_header(), col("line_text")))
        .withColumn("entry", F.max(header_line).over(running_window))
        .groupBy(key_column, "entry")
        .agg(
            count("*").alias("line_count"),
            count_if(~is_free_text() & isnull("header")).alias("malformed_lines"),
            F.max("header").alias("line_text"),
            sort_array(collect_list(continuation))["line_text"].alias("continuations"),
        )
        .withColumnRenamed("entry", "line_number")
        .transform(with_entry_fields)
        .transform(parse_timestamps)
        .withColumn(
            "time_diff_ms", lead("time_ms").over(thread_window) - col("time_ms")
        )
    )


def _split_blocks(data_column: str, block_bytes: int) -> Column:
    starts = sequence(lit(1), greatest(length(data_column), lit(1)), lit(block_bytes))
    return transform(starts, lambda start: substring(data_column, start, block_bytes))


def _prefix_digests(blocks_column: str) -> Column:
    """Return, for each block, a chained digest of all preceding blocks."""
    return aggregate(
        F.slice(blocks_column, 1, F.size(blocks_column) - 1),
        array(lit(b"")),
        lambda digests, block: array_append(
            digests, _digest(concat(element_at(digests, -1), block))
        ),
    )


def _digest(data: Column) -> Column:
    return unhex(sha2(data, 256))
