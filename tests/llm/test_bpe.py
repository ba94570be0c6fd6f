"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logscope.llm import bpe
from logscope.llm.queries import token_round_trips
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    collect_column_by_id,
    make_documents_df,
    read_document_texts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_reference_tokenizer(spark, corpus, library):
    texts = read_document_texts(corpus)
    encodings = library.encode_batch(texts, add_special_tokens=False)
    assert collect_sorted_rows(token_round_trips(spark, corpus)) == [
        (
            doc_id,
            len(encoded.ids),
            sha256(",".join(map(str, encoded.ids))),
            sha256(text),
        )
        for doc_id, (text, encoded) in enumerate(zip(texts, encodings))
    ]


def test_special_tokens_whitespace_and_unicode_match_reference(
    spark, vocabulary, library
):
    rng = random.Random(0)
    pieces = [
        "<|endoftext|>",
        "<|",
        "'s",
        "'S",
        "'ll",
        "the",
        "12",
        *"  \n\t\x1c\x85\xa0\u3000²é😀",
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1_000)]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts += [
        "".join(f"{chr(code)}'s" for code in code_points[i::100]) for i in range(100)
    ]
    expected = [
        encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        collect_column_by_id(
            bpe.encode(make_documents_df(spark, texts), vocabulary), "token_ids"
        )
        == expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(500)
    ]
    rows = list(enumerate([*sequences, None, [None, -1, 64]]))
    ids_df = table(spark, rows, "doc_id int, ids array<int>")
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert (
        collect_column_by_id(bpe.decode(ids_df, vocabulary, "ids"), "decoded")
        == expected
    )


@settings(deadline=None)
@given(st.text("aeinst=-", max_size=300))
def test_heap_merge_matches_rank_array_merge(vocabulary, word):
    token_ids = [vocabulary.byte_ids[byte] for byte in word.encode()]
    assert bpe.merge_long_word(token_ids, vocabulary) == bpe.merge_short_word(
        token_ids, vocabulary
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
