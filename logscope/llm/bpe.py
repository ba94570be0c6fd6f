"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Both operations run row by row, without a shuffle. The vocabulary is loaded on the driver and
broadcast; its size depends only on the vocabulary file, not on the corpus.
"""

import heapq
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from logscope.llm.arrays import sizes_to_offsets, iter_chunks
from logscope.llm.columns import text_or_empty, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization splits text into words. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NO_MERGE = sys.maxsize
_SHORT_WORD_BYTES = 128
_WORD_CACHE_SIZE = 300_000


class Vocabulary(NamedTuple):
    """A byte-level BPE model.

    Attributes:
        tokens: Token bytes, indexed by token ID.
        byte_ids: Token ID of each byte value.
        ranks: Merge rank of each mergeable pair of token IDs. Lower ranks merge first.
        merged_ids: Token ID produced by each merge, indexed by rank.
        special_ids: IDs of special tokens, such as an end-of-text marker, which are never split.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]


def load_vocabulary(path: Path | str | None = None) -> Vocabulary:
    """Load a `tokenizer.json` file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Raises:
        ValueError: If the file is not a plain byte-level BPE tokenizer.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as themselves and maps the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    token_to_id, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
    }
    tokens |= {token_id: content.encode() for content, token_id in special_ids.items()}
    return Vocabulary(
        tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        byte_ids=[
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ],
        ranks={
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[token_to_id[left + right] for left, right in merges],
        special_ids=special_ids,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize text into a `token_ids` column, without truncation, padding or inserted tokens.

    Special tokens that appear in the text are encoded as their IDs. Null or empty text yields an
    empty array. Duplicate rows are preserved.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _CachedWordEncoder(Vocabulary(*broadcast_vocab.value)).encode_all,
            iter_chunks(batches),
        )

    return docs.withColumn("token_ids", encode_udf(text_or_empty(text_col)))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a `decoded` text column, including special tokens.

    Null and unknown IDs are skipped, a null array yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _CachedWordEncoder(Vocabulary(*broadcast_vocab.value)).decode_all,
            iter_chunks(batches),
        )

    return rows.withColumn("decoded", decode_udf(token_ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _CachedWordEncoder(Vocabulary(*broadcast_vocab.value))
        for ids in map(codec.encode_all, iter_chunks(batches)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode_all(ids)], ["token_ids", "decoded"]
            )

    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))


def merge_short_word(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a word's token IDs in place, keeping pair ranks in a contiguous array.

    Each step scans for the lowest-ranked pair, merges it and updates the two adjacent ranks.
    """
    get_rank = vocabulary.ranks.get
    ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        pos = ranks.index(min_rank)
        ids[pos] = merged_id = vocabulary.merged_ids[min_rank]
        del ids[pos + 1], ranks[pos]
        if pos > 0:
            ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
        if pos < len(ranks):
            ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
    return ids


def merge_long_word(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply the same merges as `merge_short_word`, using a heap to avoid quadratic time."""
    get_rank, ids = vocabulary.ranks.get, [None, *ids, None]
    prev_pos = array("i", range(-1, len(ids)))
    next_pos = array("i", range(1, len(ids) + 1))
    # Encode each candidate merge as a single integer that sorts by rank, then by position.
    size = len(ids)
    ranks = enumerate(map(get_rank, pairwise(ids)))
    heap = sorted(rank * size + pos for pos, rank in ranks if rank is not None)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        right = next_pos[pos]
        if get_rank((ids[pos], ids[right])) != rank:
            continue
        ids[pos], ids[right] = vocabulary.merged_ids[rank], None
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                heapq.heappush(heap, rank * size + left)
    return [token_id for token_id in ids if token_id is not None]


class _CachedWordEncoder(dict):
    """BPE codec with a bounded cache that maps words to packed 32-bit token IDs."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
        recent_chars = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
        )
        self._has_recent = re.compile(
            f"[{recent_chars[0]}-{recent_chars[-1]}](?<=[{recent_chars}])"
        ).search
        self._words = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        unicode16_classes = {
            "letter": rf"[\p{{L}}--[{recent_chars}]]",
            "digit": rf"[\p{{N}}--[{recent_chars}]]",
        }
        self._older_words = regex.compile(
            _PRETOKENIZE_PATTERN.format(**unicode16_classes), regex.VERSION1
        )
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        byte_ids = [self._vocabulary.byte_ids[byte] for byte in word.encode()]
        if len(byte_ids) > _SHORT_WORD_BYTES:
            return array("i", merge_long_word(byte_ids, self._vocabulary)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = packed = array(
            "i", merge_short_word(byte_ids, self._vocabulary)
        ).tobytes()
        return packed

    def encode_all(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = sizes_to_offsets([len(packed) // ids.itemsize for packed in encoded])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        # The unsigned cast puts null and negative IDs out of range. All out-of-range IDs are
        # clamped to the last token, which is empty.
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = pa.array(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0)), pa.int32()
        )
        byte_strings = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b""
        ).to_pylist()
        return pa.array(
            [utf8.decode(errors="replace") for utf8 in byte_strings], pa.string()
        )

    def _encode(self, text: str) -> bytes:
        encoded = []
        word_pattern = self._older_words if self._has_recent(text) else self._words
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                encoded.append(
                    array("i", [self._vocabulary.special_ids[segment]]).tobytes()
                )
            else:
                encoded.extend(
                    map(
                        self.__getitem__,
                        word_pattern.findall(segment, concurrent=False),
                    )
                )
        return b"".join(encoded)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec["normalizer"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    )
