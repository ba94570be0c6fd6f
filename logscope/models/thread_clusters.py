"""Cluster threads by behavior to distinguish workers, pollers, timers and error-prone threads."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from logscope.functions.levels import is_error
from logscope.operators.counting import percentile, with_cumulative_counts
from logscope.operators.timing import timeline, with_gaps
from logscope.sources.tables import THREAD_KEY
from logscope.workspace import materialize

FEATURES = ("volume", "pace", "error_share")

_MAX_FIT_ATTEMPTS = 4


class LooseClustersWarning(UserWarning):
    """The threads do not form the requested number of compact clusters."""


def thread_behavior(entries: DataFrame, min_gaps: int = 5) -> DataFrame:
    """Compute features for each thread with at least `min_gaps` gaps: `volume` (log of the entry
    count), `pace` (log1p of the median gap) and `error_share` (fraction of error entries).
    """
    gap = col("time_diff_ms")
    histogram = (
        with_gaps(timeline(entries, is_error()))
        .groupBy(*THREAD_KEY, gap)
        .agg(
            count(gap).alias("frequency"),
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
        )
    )
    # A thread's gaps sum to its lifetime, so even over a century it has fewer than three million
    # distinct gap values, and its histogram fits in a single task.
    return (
        with_cumulative_counts(histogram, THREAD_KEY, "time_diff_ms")
        .filter(col("size") >= min_gaps)
        .groupBy(*THREAD_KEY)
        .agg(
            ln(F.sum("entries")).alias("volume"),
            log1p(percentile("time_diff_ms", 50)).alias("pace"),
            (F.sum("errors") / F.sum("entries")).alias("error_share"),
        )
    )


def thread_behavior_clusters(entries: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return `thread_behavior` with a `cluster_id` from k-means on the standardized features."""
    threads = materialize(thread_behavior(entries), "threads")
    stat_exprs = [struct(avg(n), stddev_pop(n), F.min(n) < F.max(n)) for n in FEATURES]
    thread_count, *feature_stats = threads.agg(count("*"), *stat_exprs).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        if has_variance
    ]
    if not standardized:
        return threads.withColumn("cluster_id", lit(0))
    points = threads.withColumn("features", array_to_vector(array(*standardized)))
    model = _fit_kmeans(
        points, num_clusters, total_spread=thread_count * len(standardized)
    )
    return model.transform(points).drop("features")


def _fit_kmeans(
    points: DataFrame, num_clusters: int, total_spread: float
) -> KMeansModel:
    """Fit k-means, retrying with new seeds because it can converge to a poor local optimum.

    Accept the first model that has no empty clusters and explains at least half of `total_spread`,
    the total sum of squares. If no attempt qualifies, warn and return the lowest-cost model.
    """
    candidates = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=2**31 - 1, tol=1e-3)
        model = kmeans.setPredictionCol("cluster_id").fit(points)
        if (
            model.summary.trainingCost <= total_spread / 2
            and _count_nonempty_clusters(model) == num_clusters
        ):
            return model
        candidates.append(model)
    best_model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    num_nonempty = _count_nonempty_clusters(best_model)
    unexplained_ratio = best_model.summary.trainingCost / total_spread
    message = f"Threads fill {num_nonempty} of {num_clusters} clusters, which leave {unexplained_ratio:.0%} of the spread"
    warnings.warn(message, LooseClustersWarning, stacklevel=3)
    return best_model


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
