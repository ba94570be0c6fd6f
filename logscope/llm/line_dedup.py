"""Line-level deduplication: remove lines shared by many documents, such as notices and menus.

Lines are counted by their 128-bit hashes. The distinct hashes are sharded, and each shard is
indexed by a minimal perfect hash over fingerprint and count arrays. Document lines are looked up in
those arrays, so line text is never shuffled or joined.

Texts are split on line feeds; a null or empty text is one empty line. Lines are compared after
trimming ASCII whitespace and lowercasing ASCII letters.
"""

import math
from collections.abc import Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from xxhash import xxh3_128_digest

from logscope.llm.arrays import sizes_to_offsets
from logscope.llm.columns import (
    make_struct,
    text_digest,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    left_join_lookup,
)
from logscope.llm.perfect_hash import ARRAY_DTYPES, MAX_COUNT, CountTable
from logscope.operators.joins import lookup_join
from logscope.workspace import materialize

_SHARD_SCHEMA = "shard bigint, " + ", ".join(f"{name} binary" for name in ARRAY_DTYPES)
_RESULT_SCHEMA = (
    "kept_text string, n_lines bigint, n_dropped bigint, max_line_docs bigint"
)
_BLANK_LINE_HASH = bytes(16)


class LineIndex(NamedTuple):
    """A sharded index of each line's document frequency.

    Attributes:
        shards: One row per non-empty `shard`, with the arrays of its `CountTable`.
        min_docs: Minimum document frequency. Rarer lines are not indexed and count as 0.
        size: Total size of all arrays in bytes.
    """

    shards: DataFrame
    shard_count: int
    min_docs: int
    size: int


def build_line_index(
    docs: DataFrame,
    min_docs: int = 1,
    lines_per_shard: int = 500_000,
    text: str = "text",
) -> LineIndex:
    """Index the document frequency of non-blank lines that occur in at least `min_docs` rows.

    A line counts once per row, and duplicate rows count as separate documents. Counts are partially
    aggregated within each task, so very frequent lines do not cause skew.
    """
    lines = docs.select(inline(_distinct_hashes(text)))
    line_counts = lines.groupBy("high", "low").count().filter(col("count") >= min_docs)
    line_counts = materialize(line_counts, "line-counts")
    shard_count = max(1, math.ceil(line_counts.count() / lines_per_shard))

    def index_shard(shard: tuple, rows: pa.Table) -> pa.Table:
        table = CountTable.build(_extract_keys(rows), rows["count"].to_numpy())
        return pa.Table.from_pylist([{"shard": shard[0].as_py(), **table.to_bytes()}])

    by_shard = line_counts.withColumn("shard", pmod("high", lit(shard_count))).groupBy(
        "shard"
    )
    shards = materialize(
        by_shard.applyInArrow(index_shard, _SHARD_SCHEMA), "line-index"
    )
    size_bytes = shards.agg(F.sum(sum(map(octet_length, ARRAY_DTYPES)))).first()[0]
    return LineIndex(shards, shard_count, min_docs, size_bytes or 0)


def remove_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = 64 * 2**20,
    probes_per_task: int = 2_000_000,
    text: str = "text",
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least `min_docs` documents.

    Blank lines are always kept. No rows are dropped, even if all of their text is removed.

    Args:
        index: An index from `build_line_index`, built on this or another corpus. Defaults to an
            index of the lines in `docs` that meet the `min_docs` threshold.
        max_broadcast_bytes: Maximum index size to broadcast. For a larger index, line hashes are
            shuffled to the matching shards instead.
        probes_per_task: Target number of hash lookups per shard replica when not broadcasting.

    Returns:
        `docs` with `kept_text`, the remaining lines; `n_lines`, the original line count;
        `n_dropped`; and `max_line_docs`, the highest document frequency of any dropped line, or 0.
    """
    if not 1 <= min_docs <= MAX_COUNT:
        raise ValueError(f"min_docs must be between 1 and {MAX_COUNT}, not {min_docs}")
    index = index or build_line_index(docs, min_docs, text=text)
    if index.min_docs > min_docs:
        raise ValueError(
            f"The index only knows lines that {index.min_docs} documents share"
        )
    if index.size <= max_broadcast_bytes:
        return _probe_broadcast_index(docs, index, min_docs, text)
    return _probe_sharded_index(docs, index, min_docs, probes_per_task, text)


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_docs: int, text: str
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_count = index.shard_count

    @arrow_udf(_RESULT_SCHEMA)
    def filter_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = {
            row["shard"]: CountTable.from_bytes(row) for row in broadcast_shards.value
        }
        for texts in batches:
            keys, offsets = _line_keys(texts)
            shard_ids = keys[:, 0].view(np.int64) % shard_count
            counts = np.zeros(len(keys), np.int64)
            for shard_id, table in tables.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                counts[indices] = table.lookup(keys[indices])
            yield _drop_shared_lines(
                texts, np.where(counts >= min_docs, counts, 0), offsets
            )

    return with_struct_fields(docs, filter_lines(_utf8(text)))


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_docs: int, probes_per_task: int, text: str
) -> DataFrame:
    """Remove shared lines using salted lookups against the index shards.

    Each shard is replicated in proportion to its probe count, spreading hot keys across tasks.
    """
    probes = docs.select(
        text_digest(text).alias("digest"), inline(_distinct_hashes(text))
    )
    probes = probes.withColumn("shard", pmod("high", lit(index.shard_count)))
    probes = materialize(probes, "line-probes")
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / probes_per_task).alias("copies")
    )
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    salted_probes = lookup_join(
        probes.withColumn("copy", salt), replica_counts, ["shard"]
    )
    salted_probes = salted_probes.withColumn("copy", pmod("copy", "copies")).drop(
        "copies"
    )
    replicas = lookup_join(index.shards, replica_counts, ["shard"])
    replicas = replicas.withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    ).drop("copies")

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(shard_probes), np.int64)
        if len(shard):
            counts = CountTable.from_bytes(shard.to_pylist()[0]).lookup(
                _extract_keys(shard_probes)
            )
        with_counts = shard_probes.select(["digest", "high", "low"]).append_column(
            "docs", pa.array(counts)
        )
        return with_counts.filter(counts >= min_docs)

    @arrow_udf(_RESULT_SCHEMA)
    def filter_lines(texts: pa.Array, shared_lines: pa.Array) -> pa.Array:
        matches = pa.Table.from_struct_array(shared_lines.flatten())
        count_by_hash = dict(
            zip(map(bytes, _extract_keys(matches)), matches["docs"].to_pylist())
        )
        keys, offsets = _line_keys(texts)
        counts = np.array([count_by_hash.get(bytes(key), 0) for key in keys], np.int64)
        return _drop_shared_lines(texts, counts, offsets)

    temp_column = unique_column_name(docs, "shared_lines")
    shared_lines = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(
            probe_shard, "digest binary, high bigint, low bigint, docs bigint"
        )
        .groupBy("digest")
        .agg(
            collect_set(make_struct(high=col("high"), low=col("low"), docs=col("docs")))
        )
    )
    joined = left_join_lookup(
        docs, text_digest(text), shared_lines.toDF("digest", temp_column)
    )
    return with_struct_fields(joined, filter_lines(_utf8(text), temp_column)).drop(
        temp_column
    )


def _utf8(text: str) -> Column:
    return text_or_empty(text).cast("binary")


def _distinct_hashes(text: str) -> Column:
    @arrow_udf("array<struct<high: bigint, low: bigint>>")
    def hash_distinct_lines(texts: pa.Array) -> pa.Array:
        unique_hashes = [
            sorted(set(_hash_lines(value.as_py())) - {_BLANK_LINE_HASH})
            for value in texts
        ]
        keys, offsets = _stack_hashes(unique_hashes)
        hash_structs = pa.StructArray.from_arrays(
            list(keys.view(np.int64).T), ["high", "low"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hash_structs)

    return hash_distinct_lines(_utf8(text))


def _hash_lines(text: bytes) -> list[bytes]:
    stripped = map(bytes.strip, text.lower().split(b"\n"))
    return [xxh3_128_digest(line) if line else _BLANK_LINE_HASH for line in stripped]


def _stack_hashes(hashes: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(map(b"".join, hashes)), np.uint64).reshape(-1, 2)
    return keys, sizes_to_offsets([len(lines) for lines in hashes])


def _line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of all lines and the offsets that delimit each text's keys."""
    return _stack_hashes([_hash_lines(value.as_py()) for value in texts])


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _drop_shared_lines(
    texts: pa.Array, counts: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Drop the lines with a nonzero count."""
    keep_mask = (counts == 0).tolist()
    kept_texts = [
        b"\n".join(compress(value.as_py().split(b"\n"), keep_mask[start:end]))
        for value, (start, end) in zip(texts, pairwise(offsets))
    ]
    fields = {
        "kept_text": pa.array(kept_texts, pa.string()),
        "n_lines": np.diff(offsets),
        "n_dropped": np.add.reduceat(np.sign(counts), offsets[:-1]),
        "max_line_docs": np.maximum.reduceat(counts, offsets[:-1]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
