"""TF-IDF vectors of word shingles, with corpus-wide document frequencies.

Nearly every shingle in a corpus is unique, so one row per shingle would shuffle many times the
input size. Instead, texts are partitioned into *blocks* of bounded size, and shingle hashes are
range-partitioned into *shards*. Each block emits one packed, sorted run of distinct hashes and
counts per shard, and the shard returns frequencies only for shingles found in multiple texts. Even
a shingle that occurs in every text costs only one entry per block.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from logscope.llm.arrays import sizes_to_offsets, hash_ngrams, hash_words, pack, unpack

# Text averages about one shingle per six bytes, so this makes shards about as large as blocks.
_BLOCKS_PER_SHARD = 2

_COUNTS_SCHEMA = "shard int, block int, first bigint, hashes binary, counts binary"
_FREQUENCIES_SCHEMA = "block int, places binary, frequencies binary"
_VECTORS_SCHEMA = "digest binary, keys binary, weights binary, shared array<double>, total array<double>"

# Each text is weighted twice: with standard IDF and with median-capped IDF.
NUM_WEIGHTINGS = 2

Sketch = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_vectors(
    texts: DataFrame,
    distinct_digests: DataFrame,
    shingle_size: int,
    min_shared: float,
    block_bytes: int,
    sketch: Sketch,
) -> DataFrame:
    """Compute a vector for each distinct text that shares at least `min_shared` of its weight.

    A shingle's weight is tf * (1 + ln((1 + N) / (1 + df))), where N and df count distinct texts.
    Shingles unique to a text are merged into one key, which doesn't affect similarities. A text's
    shared weight fraction is an upper bound on its weighted Jaccard similarity to any other text,
    so pruned texts cannot reach a similarity of `min_shared`.

    The more near duplicates a text has, the lower its shingle weights, while each duplicate's edits
    keep a high IDF. A second weighting therefore caps each IDF at the text's median. Edits then
    have the same weight as the surrounding text regardless of the number of duplicates, and
    boilerplate is still down-weighted.

    Args:
        texts: All rows, with `digest`, `text`, and a numeric partition key `home` that spreads
            duplicates evenly.
        distinct_digests: One row per `digest`, with the `home` of one of its rows and its `bytes`.
        sketch: Computes a vector's `buckets`. Applied here to avoid a second Python worker per task.

    Returns:
        `digest`; the packed, sorted `keys`; and, for each weighting, their `weights` and the
        `shared` and `total` weight.
    """
    text_count, total_bytes = distinct_digests.agg(count("*"), F.sum("bytes")).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    block_count = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))
    shard_count = max(parallelism, block_count // _BLOCKS_PER_SHARD)

    # A marker row with null text assigns each digest to one block, so it is counted only once.
    markers = distinct_digests.select(
        "home", "digest", lit(None).cast("string").alias("text")
    )
    blocks = texts.unionByName(markers).select(
        pmod("home", lit(block_count)).cast("int").alias("block"), "digest", "text"
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(shingle_size, shard_count, block)

    def compute_vectors(block: pa.Table, shared_freqs: pa.Table) -> pa.Table:
        vectors = _compute_block_tfidf(
            shingle_size, text_count, min_shared, block, shared_freqs
        )
        buckets = [
            sketch(*vector)
            for vector in unpack_vectors(vectors["keys"], vectors["weights"])
        ]
        return vectors.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))

    counts = blocks.groupBy("block").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    doc_freqs = counts.groupBy("shard").applyInArrow(
        _sum_shard_frequencies, _FREQUENCIES_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(doc_freqs.groupBy("block"))
    return cogrouped.applyInArrow(
        compute_vectors, f"{_VECTORS_SCHEMA}, buckets array<bigint>"
    )


def unpack_vectors(
    keys: pa.Array, weights: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unpack each `shingle_vectors` row into keys and a weight matrix with one row per weighting."""
    return [
        (
            np.frombuffer(key_bytes, np.uint64),
            np.frombuffer(weight_bytes).reshape(NUM_WEIGHTINGS, -1),
        )
        for key_bytes, weight_bytes in zip(keys.to_pylist(), weights.to_pylist())
    ]


def _extract_block_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's assigned digests, their distinct shingles, term counts and text offsets."""
    digests = block["digest"].to_pylist()
    has_text = block["text"].is_valid().to_pylist()
    row_by_digest = {digest: row for row, digest in enumerate(digests) if has_text[row]}
    assigned_digests = sorted(
        digest for row, digest in enumerate(digests) if not has_text[row]
    )
    row_indices = pa.array(
        [row_by_digest[digest] for digest in assigned_digests], pa.int64()
    )
    words, _, offsets = hash_words(block["text"].take(row_indices))
    keys = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for start, end in pairwise(offsets):
        unique_keys, term_counts = np.unique(
            hash_ngrams(words[start:end], shingle_size), return_counts=True
        )
        keys.append(unique_keys)
        counts.append(term_counts)
    sizes = [len(unique_keys) for unique_keys in keys[1:]]
    return (
        assigned_digests,
        np.concatenate(keys),
        np.concatenate(counts),
        sizes_to_offsets(sizes),
    )


def _count_block_shingles(
    shingle_size: int, shard_count: int, block: pa.Table
) -> pa.Table:
    """Count the block's texts per shingle, returning one packed run per shard.

    `first` is the run's start offset in the block's sorted hashes.
    """
    hashes, counts = np.unique(
        _extract_block_shingles(block, shingle_size)[1], return_counts=True
    )
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)
    shards, run_starts = np.unique(shard_ids.astype(np.int32), return_index=True)
    offsets = np.append(run_starts, len(hashes))
    return pa.table(
        {
            "shard": shards,
            "block": np.full(len(shards), block["block"][0].as_py(), np.int32),
            "first": run_starts,
            "hashes": pack(hashes, offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _sum_shard_frequencies(runs: pa.Table) -> pa.Table:
    """Return the indices and document frequencies of each block's shared shingles."""
    hashes, offsets = unpack(runs["hashes"], np.uint64)
    counts, _ = unpack(runs["counts"], np.uint32)
    _, shingle_indices = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, counts)[shingle_indices]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    shifts = np.repeat(runs["first"].to_numpy() - offsets[:-1], np.diff(shared_offsets))
    columns = {
        "block": runs["block"],
        "places": pack((shared_indices + shifts).astype(np.uint32), shared_offsets),
        "frequencies": pack(doc_freqs[shared_indices], shared_offsets),
    }
    return pa.table(columns).filter(np.diff(shared_offsets) > 0)


def _compute_block_tfidf(
    shingle_size: int,
    text_count: int,
    min_shared: float,
    block: pa.Table,
    shared_freqs: pa.Table,
) -> pa.Table:
    digests, keys, term_counts, offsets = _extract_block_shingles(block, shingle_size)
    unique_keys, shingle_indices = np.unique(keys, return_inverse=True)
    doc_freqs = np.ones(len(unique_keys))
    doc_freqs[unpack(shared_freqs["places"], np.uint32)[0]] = unpack(
        shared_freqs["frequencies"], float
    )[0]
    doc_freqs = doc_freqs[shingle_indices]
    idfs = 1 + np.log((1 + text_count) / (1 + doc_freqs))

    vectors = []
    for digest, (start, end) in zip(digests, pairwise(offsets)):
        is_shared = doc_freqs[start:end] > 1
        tf, idf = term_counts[start:end], idfs[start:end]
        # Unshared shingles have the highest IDF, so term counts alone can prune most texts early.
        if not is_shared.any() or tf[is_shared].sum() < min_shared * tf.sum():
            continue
        weights = tf * np.stack([idf, np.minimum(idf, np.median(np.repeat(idf, tf)))])
        vector_keys = keys[start:end][is_shared]
        vector_weights = weights[:, is_shared]
        shared = vector_weights.sum(axis=1)
        unshared = weights[:, ~is_shared].sum(axis=1)
        total = shared + unshared
        if (shared < min_shared * total).all():
            continue
        if unshared.any():
            unshared_key = np.frombuffer(digest, np.uint64)[0]
            insert_idx = np.searchsorted(vector_keys, unshared_key)
            vector_keys = np.insert(vector_keys, insert_idx, unshared_key)
            vector_weights = np.insert(vector_weights, insert_idx, unshared, axis=1)
        vectors.append(
            (digest, vector_keys.tobytes(), vector_weights.tobytes(), shared, total)
        )

    binary_fields = [(name, pa.binary()) for name in ("digest", "keys", "weights")]
    sum_fields = [(name, pa.list_(pa.float64())) for name in ("shared", "total")]
    return pa.Table.from_struct_array(
        pa.array(vectors, pa.struct([*binary_fields, *sum_fields]))
    )
