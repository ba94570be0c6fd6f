"""Tests for the document quality classifier."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logscope.llm.quality_classifier import (
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from logscope.llm.queries import quality_scores
from logscope.llm.tables import SCHEMAS, read_corpus_table
from logscope.llm.text_statistics import STATISTICS, text_statistics
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import collect_column_by_id, make_documents_df


def test_classifies_held_out_documents_accurately(spark, sample_tables):
    labels = read_corpus_table(spark, sample_tables, "labels")
    held_out_df = (
        quality_scores(spark, sample_tables).filter("held_out").join(labels, "doc_id")
    )
    score, predicted, quality = np.array(
        collect_sorted_rows(held_out_df, "score", "predicted", "quality")
    ).T
    assert min(np.mean(predicted[quality == label] == label) for label in (0, 1)) >= 0.9
    assert np.mean((score - quality) ** 2) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, odd_corpus, tmp_path):
    labels = pq.read_table(f"{odd_corpus}/labels.parquet")
    flipped_labels = labels.to_pylist()
    for row in flipped_labels:
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1:
            row["quality"] = int(not row["quality"])
    shutil.copy(f"{odd_corpus}/documents.parquet", tmp_path)
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    scores = collect_column_by_id(quality_scores(spark, odd_corpus), "score")
    assert scores[0] == scores[1] and 0 <= min(scores) < max(scores) <= 1
    assert collect_column_by_id(
        quality_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(scores)


def test_fit_matches_ridge_regression_with_approximate_gaussian_kernel(spark):
    points = np.random.default_rng(0).normal(size=(300, len(STATISTICS)))
    labels = (abs(points[:, 0]) < 0.7).astype(float)
    statistics = pa.array(list(points))
    train_df = spark.createDataFrame(
        pa.table({"statistics": statistics, "label": labels})
    )
    model = fit_quality_model(train_df.repartition(5), ridge=0.5)

    features = model.features(statistics)
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(257), features.T @ labels
    )
    assert model.weights == pytest.approx(expected)
    scaled = points / points.std(axis=0)
    kernel = np.exp(
        -((scaled[:, None] - scaled) ** 2).sum(axis=2) / (4 * len(STATISTICS))
    )
    assert np.mean(abs(features @ features.T - 1 - kernel)) < 0.07


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    _, probs = fit_isotonic_curve(
        [(0.0, 2, 0), (0.1, 1, 1), (0.2, 3, 0), (0.3, 4, 3), (0.4, 1, 1)]
    )
    assert list(probs) == [0, 0.25, 0.25, 0.75, 1]


def test_scores_default_to_half_without_labels(spark):
    scores_df = score_quality(
        make_documents_df(spark, ["a", None]), table(spark, [], SCHEMAS["labels"])
    )
    assert collect_column_by_id(scores_df, "score") == [0.5, 0.5]


def test_text_statistics_match_expected_values(spark):
    docs = make_documents_df(spark, ["The the CAT.\nx1\nx1", None])
    text_stats, null_stats = collect_column_by_id(
        docs.withColumn("all", text_statistics("text")), "all"
    )
    shares = {name: value**2 for name, value in zip(STATISTICS, text_stats)}
    expected = {
        "upper_share": 4 / 18,
        "common_word_share": 2 / 5,
        "stutter_share": 2 / 5,
    }
    expected |= {"repeated_line_share": 1 / 3, "unfinished_line_share": 2 / 3}
    assert {name: shares[name] for name in expected} == pytest.approx(expected)
    assert not any(null_stats)
