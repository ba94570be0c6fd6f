"""Numeric features that describe a text's style, independent of its topic."""

import string
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logscope.llm.arrays import hash_ngrams, hash_words, iter_chunks
from logscope.llm.columns import text_or_empty
from logscope.llm.quality_rules import COMMON_WORDS

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": " \t",
    "line_feed_share": "\n",
    "pause_share": ".,;:",
    "emphasis_share": "!?",
    "symbol_share": "#$%&*<>[\\]^`{|}~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "common_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "unfinished_line_share",
    "log_words",
    "log_word_length",
    "log_byte_entropy",
)


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` over the full text as an array. All are 0 for a null or empty text.

    Proportions are square-root transformed to stabilize their variance.
    """

    @arrow_udf("array<double>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        class_bytes = (list(chars.encode()) for chars in _BYTE_CLASSES.values())
        class_masks = np.array(
            [np.bincount(codes, minlength=256) for codes in class_bytes], float
        )
        common_hashes = np.unique(
            hash_words(pa.array(map(" ".join, COMMON_WORDS.values())))[0]
        )
        rows = []
        for chunk in iter_chunks([texts]):
            words, lengths, offsets = hash_words(chunk)
            is_common = (
                common_hashes[
                    np.searchsorted(common_hashes, words) % len(common_hashes)
                ]
                == words
            )
            for value, span in zip(chunk, starmap(slice, pairwise(offsets))):
                utf8 = value.as_buffer().to_pybytes()
                rows.append(
                    _compute_statistics(
                        utf8, words[span], lengths[span], is_common[span], class_masks
                    )
                )
        return pa.array(rows, pa.list_(pa.float64()))

    return compute_batch_statistics(text_or_empty(text))


def _compute_statistics(
    utf8: bytes,
    words: np.ndarray,
    lengths: np.ndarray,
    is_common: np.ndarray,
    class_masks: np.ndarray,
) -> np.ndarray:
    byte_shares = np.bincount(np.frombuffer(utf8, np.uint8), minlength=256) / max(
        len(utf8), 1
    )
    nonzero_shares = byte_shares[byte_shares > 0]
    word_counts = np.unique(words, return_counts=True)[1]
    ngram_hashes = np.sort(hash_ngrams(words, 5))
    word_stats = [
        np.count_nonzero(is_common),
        np.count_nonzero(lengths > 15),
        len(words) - len(word_counts),
        word_counts.max(initial=0),
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(ngram_hashes[1:] == ngram_hashes[:-1]),
    ]
    lines = list(filter(None, map(bytes.strip, utf8.split(b"\n"))))
    line_stats = [
        len(lines) - len(set(lines)),
        sum(line[-1] not in b'.!?"' for line in lines),
    ]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    shares = [
        class_masks @ byte_shares,
        np.divide(word_stats, n_words),
        np.divide(line_stats, n_lines),
    ]
    magnitudes = [
        len(words),
        lengths.sum() / n_words,
        -(nonzero_shares @ np.log2(nonzero_shares)),
    ]
    return np.concatenate([np.sqrt(np.concatenate(shares)), np.log1p(magnitudes)])
