"""Executor-side NumPy helpers for hashing words and serializing arrays to binary columns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**20
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def iter_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into chunks of about 1 MiB to keep intermediate arrays small."""
    for batch in batches:
        step = max(1, len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1))
        yield from (batch[start : start + step] for start in range(0, len(batch), step))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `offsets` into one binary value."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flattened values and row offsets. Inverse of `pack`."""
    buffers = column.to_pylist()
    values = np.frombuffer(b"".join(buffers), dtype)
    return values, sizes_to_offsets(
        np.fromiter(map(len, buffers), np.int64, len(buffers)) // values.itemsize
    )


def hash_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of word hashes and byte lengths, plus each text's offsets into them.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *lowered, b" " * 8])
    in_word = _IS_WORD_BYTE[np.frombuffer(joined, np.uint8)]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks. A word's hash is the sum of its chunk hashes.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    word_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offsets = (np.arange(len(word_indices)) - chunk_offsets[word_indices]) << 3
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    chunks = uint64_view[starts[word_indices] + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    chunk_hashes = mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes = np.add.reduceat(chunk_hashes, chunk_offsets[:-1])

    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in lowered], np.int64)
    )
    return hashes, lengths, np.searchsorted(starts, text_starts)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each word n-gram. Non-empty input shorter than `ngram_size` yields a single hash."""
    count = max(len(word_hashes) - ngram_size + 1, 1)
    hashes = word_hashes[:count].copy()
    for offset in range(1, min(ngram_size, len(word_hashes))):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
