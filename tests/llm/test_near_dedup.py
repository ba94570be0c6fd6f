"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

import itertools
import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest

from logscope.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from logscope.llm.queries import near_duplicates
from logscope.llm.weighted_minhash import (
    weighted_minhash_signature,
    weighted_jaccard,
    pairwise_weighted_jaccard,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    collect_column_by_id,
    make_documents_df,
    replace_words,
    generate_text,
    read_document_texts,
)


def brute_force_classes(texts: list[str]) -> list[int]:
    shingles = {}
    for text in texts:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[text] = Counter(" ".join(words[i : i + 5]) for i in starts)
    doc_freqs = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        key: 1 + math.log((1 + len(shingles)) / (1 + freq))
        for key, freq in doc_freqs.items()
    }
    tfidf_weights, capped_weights = {}, {}
    for text, counts in shingles.items():
        median_idf = (
            statistics.median(idf[key] for key in counts.elements()) if counts else 0
        )
        tfidf_weights[text] = {key: tf * idf[key] for key, tf in counts.items()}
        capped_weights[text] = {
            key: tf * min(idf[key], median_idf) for key, tf in counts.items()
        }

    classes = {text: texts.index(text) for text in shingles}
    for weights in (tfidf_weights, capped_weights):
        totals = {
            text: sum(doc_weights.values()) for text, doc_weights in weights.items()
        }
        for left, right in itertools.combinations(shingles, 2):
            if min(totals[left], totals[right]) > 0.79 * max(
                totals[left], totals[right]
            ):
                shared_keys = shingles[left].keys() & shingles[right].keys()
                overlap = sum(
                    min(weights[left][key], weights[right][key]) for key in shared_keys
                )
                if round(overlap / (totals[left] + totals[right] - overlap), 12) >= 0.8:
                    low, high = sorted((classes[left], classes[right]))
                    classes = {
                        text: low if old == high else old
                        for text, old in classes.items()
                    }
    return [classes[text] for text in texts]


@pytest.mark.parametrize("size", [3, 40, 3_000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys = np.sort(rng.integers(0, 2**64, size, np.uint64))
    left = (keys[1:], rng.gamma(1, 9, size - 1))
    right = (keys[:-1], rng.gamma(4, 2, size - 1))
    match_rate = np.mean(
        weighted_minhash_signature(*left, 4_000)
        == weighted_minhash_signature(*right, 4_000)
    )
    assert match_rate == pytest.approx(weighted_jaccard(*left, *right), abs=0.03)


def test_weighted_jaccard_matches_formula():
    left = np.array([1, 2, 9], np.uint64), np.array([1.0, 4.0, 2.0])
    right = np.array([2, 3], np.uint64), np.array([3.0, 5.0])
    assert weighted_jaccard(*left, *right) == 3 / (1 + 4 + 5 + 2)


def test_computes_signatures_and_similarities_per_weighting():
    keys = np.array([1, 2, 9], np.uint64)
    weights = np.array([[1.0, 4.0, 2.0], [1.0, 2.0, 2.0]])
    expected_signatures = [
        weighted_minhash_signature(keys, row, 50).tolist() for row in weights
    ]
    assert weighted_minhash_signature(keys, weights, 50).tolist() == expected_signatures

    other = np.array([2, 3], np.uint64), np.array([[3.0, 5.0], [3.0, 4.0]])
    assert weighted_jaccard(keys, weights, *other).tolist() == [3 / 12, 2 / 10]
    (similarities,) = pairwise_weighted_jaccard(
        [(keys, weights)], [other, (keys, weights)]
    )
    assert similarities.tolist() == [[3 / 12, 1], [2 / 10, 1]]


def test_classes_match_brute_force(spark, corpus):
    expected = brute_force_classes(read_document_texts(corpus))
    assert len(set(expected)) < len(expected)
    assert collect_column_by_id(near_duplicates(spark, corpus), "class_id") == expected


def test_large_lsh_buckets_match_brute_force(spark, as_if_huge):
    """Cover similar clusters that share buckets, and a transitive chain with no central text."""
    rng = random.Random(0)
    shared_prefix = generate_text(0, 150)
    texts = []
    for cluster_seed in range(1, 5):
        base = f"{shared_prefix} {generate_text(cluster_seed, 60)}"
        texts += [
            replace_words(base, *rng.sample(range(210), n % 4), mark=f"m{n}")
            for n in range(25)
        ]
    words = generate_text(9, 400).split()
    texts += [" ".join(words[start : start + 150]) for start in range(0, 200, 10)]

    settings = NearDedupSettings(
        bands=16, rows_per_band=1, block_bytes=10_000, tile_size=7
    )
    expected = brute_force_classes(texts)
    assert expected[-1] == 100 and len(set(expected)) >= 5
    assert (
        collect_column_by_id(
            near_duplicate_classes(make_documents_df(spark, texts), settings),
            "class_id",
        )
        == expected
    )


@pytest.mark.parametrize("copies", [30, 600])
def test_near_duplicates_share_one_class_regardless_of_count(spark, copies):
    """Each copy retains 131 of the original 146 shingles. Edits are synthetic, and some repeat."""
    rng = random.Random(0)
    text = generate_text(0, 150)
    group = [text]
    for n in range(copies):
        group.append(
            replace_words(text, *rng.sample(range(5, 145, 5), 3), mark=f"m{n % 40}")
        )
    unrelated = [generate_text(seed, 150) for seed in range(1, 200)]

    classes = collect_column_by_id(
        near_duplicate_classes(make_documents_df(spark, group + unrelated)), "class_id"
    )
    assert classes == [0] * len(group) + list(
        range(len(group), len(group) + len(unrelated))
    )


def test_boilerplate_does_not_merge_or_split_classes(spark):
    menu = generate_text(0, 80)
    footer = generate_text(1, 50)
    texts = [f"{menu} {generate_text(seed, 100)} {footer}" for seed in range(2, 202)]
    texts.append(f"{menu} {generate_text(2, 100)}")
    assert collect_column_by_id(
        near_duplicate_classes(make_documents_df(spark, texts)), "class_id"
    ) == [*range(200), 0]


def test_keeps_one_row_per_class(spark):
    text = generate_text(1, 300)
    other = generate_text(2)
    rows = [
        (5, text),
        (3, replace_words(text, 7)),
        (None, text.upper()),
        (4, other),
        (4, other),
    ]
    rows += [(None, "no id"), (None, "no id"), (8, None), (9, ""), (4, "same id")]
    deduped_df = drop_near_duplicates(table(spark, rows, "doc_id bigint, text string"))
    assert collect_sorted_rows(deduped_df) == [
        (None, "no id"),
        rows[1],
        (4, other),
        (4, "same id"),
        (8, None),
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_classes(
            make_documents_df(spark, []), NearDedupSettings(threshold=80)
        )
