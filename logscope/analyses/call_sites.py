"""Code profiling based on logging statements: latency and control flow.

A *call site* is a (`class_name`, `class_line`) pair. Each working gap is attributed to the call
site of the entry that precedes it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    split,
    try_divide,
)

from logscope.functions.names import extract_service
from logscope.operators.counting import (
    gap_histogram,
    global_aggregate,
    percentile,
    sum_where,
    with_cumulative_counts,
)
from logscope.operators.graphs import page_rank
from logscope.operators.joins import with_group_totals
from logscope.operators.timing import working_gaps
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY
from logscope.workspace import materialize

FROM_SITE = ["from_class", "from_line"]
TO_SITE = ["to_class", "to_line"]


def call_site_latency(entries: DataFrame) -> DataFrame:
    """Compute the working gap total, mean, exact percentiles and time share per call site."""
    gap_count = F.sum("frequency")
    total_ms = F.sum(col("time_diff_ms") * col("frequency"))
    site_stats = (
        gap_histogram(working_gaps(entries, *CALL_SITE_KEY), CALL_SITE_KEY)
        .groupBy(*CALL_SITE_KEY)
        .agg(
            gap_count.alias("gaps"),
            total_ms.alias("total_ms"),
            (total_ms / gap_count).alias("mean_ms"),
            *(percentile("time_diff_ms", p).alias(f"p{p}_ms") for p in (50, 95, 99)),
            F.max("time_diff_ms").alias("max_ms"),
        )
    )
    site_stats = materialize(site_stats, "sites")
    return site_stats.withColumn(
        "time_share",
        try_divide("total_ms", global_aggregate(site_stats, F.sum("total_ms"))),
    )


def gap_outliers(
    entries: DataFrame, min_gaps: int = 20, min_score: float = 10
) -> DataFrame:
    """Return entries whose working gap is far above the median for their call site.

    `score` is the distance from the median in units of median absolute deviation (MAD), which is
    robust to outliers and floored at 1 ms. Sites with fewer than `min_gaps` gaps are skipped.
    """
    gaps = working_gaps(entries, *CALL_SITE_KEY).select(
        *LINE_KEY, *CALL_SITE_KEY, "time_diff_ms"
    )
    gaps = materialize(gaps, "gaps")
    site_window = Window.partitionBy(*CALL_SITE_KEY)
    diff_from_median = col("time_diff_ms") - col("median_ms")
    deviations = (
        gap_histogram(gaps, CALL_SITE_KEY)
        .filter(col("size") >= min_gaps)
        .withColumn("median_ms", percentile("time_diff_ms", 50).over(site_window))
        .withColumn("deviation", F.abs(diff_from_median))
    )
    site_baselines = (
        with_cumulative_counts(deviations, CALL_SITE_KEY, "deviation")
        .groupBy(*CALL_SITE_KEY, "median_ms")
        .agg(percentile("deviation", 50).alias("mad_ms"))
    )
    return (
        gaps.join(materialize(site_baselines, "sites"), CALL_SITE_KEY)
        .withColumn("score", diff_from_median / greatest("mad_ms", lit(1)))
        .filter(col("score") > min_score)
        .select(*gaps.columns, "median_ms", "mad_ms", "score")
    )


def call_site_steps(entries: DataFrame) -> DataFrame:
    """Return one row per working gap, with its source and target call sites."""
    steps = working_gaps(entries, *CALL_SITE_KEY, **dict(zip(TO_SITE, CALL_SITE_KEY)))
    return steps.withColumnsRenamed(dict(zip(CALL_SITE_KEY, FROM_SITE)))


def call_site_transitions(entries: DataFrame) -> DataFrame:
    """Build the control flow graph of call sites, with transition counts and latency per edge."""
    edges = materialize(
        call_site_steps(entries)
        .groupBy(*FROM_SITE, *TO_SITE)
        .agg(
            count("*").alias("transitions"),
            F.sum("time_diff_ms").alias("total_ms"),
            F.max("time_diff_ms").alias("max_ms"),
        ),
        "transitions",
    )
    return with_group_totals(edges, FROM_SITE, leaving=F.sum("transitions")).select(
        *edges.columns, (col("transitions") / col("leaving")).alias("share")
    )


def call_site_rank(entries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the control flow graph to find the most central call sites."""
    edges = (
        call_site_steps(entries)
        .groupBy(*FROM_SITE, *TO_SITE)
        .agg(count("*").alias("weight"))
        .select(
            array(*FROM_SITE).alias("source"), array(*TO_SITE).alias("target"), "weight"
        )
    )
    site = col("id")
    return page_rank(edges, damping).select(
        site[0].alias("class_name"), site[1].alias("class_line"), "score"
    )


def package_time_tree(entries: DataFrame) -> DataFrame:
    """Roll up each service's working time by package hierarchy, for use in a flame graph."""
    class_totals = (
        working_gaps(entries, "class_name")
        .groupBy(extract_service(), "class_name")
        .agg(count("*").alias("gaps"), F.sum("time_diff_ms").alias("total_ms"))
    )
    depths = sequence(lit(1), size(split("class_name", r"\.")))
    is_class = col("node") == col("class_name")
    return (
        class_totals.withColumn("depth", explode(depths))
        .withColumn("node", expr("substring_index(class_name, '.', depth)"))
        .groupBy("service", "node", "depth")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.sum("total_ms").alias("total_ms"),
            sum_where(is_class, "total_ms").alias("self_ms"),
        )
    )
