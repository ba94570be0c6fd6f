"""A document quality classifier trained on text statistics.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", 2007)
turn ridge regression with a Gaussian kernel into a small linear system. Each partition computes
partial sums of the normal equations, so training uses all labelled rows without iterating. The sums
are aggregated per fold, giving out-of-fold scores for isotonic calibration without retraining.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, stddev_pop, xxhash64

from logscope.llm.text_statistics import STATISTICS, text_statistics
from logscope.workspace import materialize

_FOLDS = 4
_SCORE_BINS = 500
_EXAMPLES_PER_TASK = 200_000
# Lower bound on the standard deviation, so scaling doesn't over-amplify near-constant statistics.
_MIN_SPREAD = 0.02


class QualityModel(NamedTuple):
    """A fitted quality model whose size depends only on the number of features.

    Attributes:
        frequencies, phases: Parameters that map the raw statistics to Fourier features.
        weights: Ridge coefficients of those features, followed by the intercept.
        raw_scores, chances: The calibration curve, as raw scores and their probabilities.
    """

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_scores: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per list of statistics."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        fourier_features = math.sqrt(2 / len(self.phases)) * np.cos(
            values @ self.frequencies + self.phases
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text with these statistics is high quality."""

        @arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            scores = self.features(values) @ self.weights
            return pa.array(np.interp(scores, self.raw_scores, self.chances))

        return predict_probability(statistics)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Train a model on `labels`, then return the id and `score` of every row in `docs`.

    Scores depend only on the text, and null text is treated as empty. Duplicate rows are
    preserved. Each text is read once, and only its statistics are shuffled.

    Args:
        labels: Ids with a `quality` of 1 for good and 0 for bad. Null ids and qualities are
            ignored, and multiple labels for the same id are averaged.
        options: Passed to `fit_quality_model`.
    """
    doc_stats = docs.select(
        col(doc_id).alias("id"), text_statistics(text).alias("statistics")
    )
    doc_stats = materialize(doc_stats, "text-statistics")
    mean_labels = labels.groupBy(col(doc_id).alias("id")).agg(
        avg("quality").alias("label")
    )
    model = fit_quality_model(doc_stats.join(mean_labels, "id"), **options)
    return doc_stats.select(
        col("id").alias(doc_id), model.score("statistics").alias("score")
    )


def fit_quality_model(
    examples: DataFrame, feature_count: int = 256, ridge: float = 0.05, seed: int = 0
) -> QualityModel:
    """Fit a model on the `text_statistics` of all `examples` that have a `label`.

    The kernel bandwidth is the typical distance between two examples, after scaling each of the
    `statistics` to unit variance. With no training examples, every score is 0.5.
    """
    examples = examples.select("statistics", col("label").cast("double")).dropna(
        subset="label"
    )
    # Assign duplicate texts to the same fold to prevent leakage into out-of-fold scores.
    examples = examples.withColumn("fold", pmod(xxhash64("statistics"), lit(_FOLDS)))
    examples = materialize(examples, "quality-examples")
    stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    count, *stddevs = examples.agg(
        F.count("*"), *(F.round(expr, 6) for expr in stddev_exprs)
    ).first()
    bandwidths = np.array([max(stddev or 0, _MIN_SPREAD) for stddev in stddevs])
    bandwidths *= math.sqrt(2 * len(STATISTICS))

    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTICS), feature_count)) / bandwidths[:, None]
    )
    model = QualityModel(frequencies, rng.uniform(0, 2 * math.pi, feature_count))

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(
        max(parallelism, math.ceil(count / _EXAMPLES_PER_TASK))
    )
    fold_grams = _normal_equations(examples, model)
    total_gram = fold_grams.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_gram - fold_gram, ridge) for fold_gram in fold_grams]
    )
    raw_scores, probabilities = fit_isotonic_curve(
        _score_histogram(examples, model, out_of_fold_weights)
    )
    return model._replace(
        weights=_solve_ridge(total_gram, ridge),
        raw_scores=raw_scores,
        chances=probabilities,
    )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to the labels with the pool adjacent violators algorithm.

    Args:
        bins: Tuples of (score, example count, label sum), in ascending order of score.
    """
    pools: list[tuple[int, float, float]] = []
    for _, count, label_sum in bins:
        num_bins = 1
        while pools and pools[-1][2] * count >= label_sum * pools[-1][1]:
            num_bins, count, label_sum = map(
                sum, zip(pools.pop(), (num_bins, count, label_sum))
            )
        pools.append((num_bins, count, label_sum))
    probabilities = [
        label_sum / count
        for num_bins, count, label_sum in pools
        for _ in range(num_bins)
    ]
    return np.array([score for score, _, _ in bins] or [0.0]), np.array(
        probabilities or [0.5]
    )


def _normal_equations(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    size = len(model.phases) + 2
    upper_indices = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_grams = np.zeros((_FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack(
                [model.features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                fold_grams[fold] += fold_rows.T @ fold_rows
        cells = fold_grams[:, *np.triu_indices(size)].ravel()
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    fold_grams = np.zeros((_FOLDS, size, size))
    fold_grams[:, *upper_indices] = fold_grams[:, *upper_indices[::-1]] = (
        cells["value"].to_numpy().reshape(_FOLDS, -1)
    )
    return fold_grams


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + ridge * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _score_histogram(
    examples: DataFrame, model: QualityModel, out_of_fold_weights: np.ndarray
) -> list:
    """Return (score, example count, label sum) for each fixed-width bin of out-of-fold scores."""

    @arrow_udf("double")
    def predict_binned_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            model.features(statistics) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(np.clip(scores, -0.5, 1.5) * _SCORE_BINS) / _SCORE_BINS
        )

    scored = examples.select(
        predict_binned_score("statistics", "fold").alias("score"), "label"
    )
    return sorted(scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect())
