"""Mine frequent itemsets of call sites associated with failed activity bursts."""

import functools
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from logscope.functions.levels import is_error
from logscope.functions.times import IDLE_MS
from logscope.operators.sessions import burst_period, sessionize_spans
from logscope.operators.timing import parse_timestamps
from logscope.sources.tables import CALL_SITE_KEY, THREAD_KEY
from logscope.workspace import materialize

_BURST_COLUMNS = [*THREAD_KEY, "session_number", "failed"]


def failure_site_sets(
    entries: DataFrame,
    max_size: int = 3,
    min_failures: int = 5,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return the call site sets found in at least `min_failures` and `min_support` of failed bursts.

    A burst is failed if it logged an error; its sites come from its non-error entries. `confidence`
    is the failure rate of bursts containing the set, and `lift` is its ratio to the overall rate.

    Itemsets grow one site at a time, as in Apriori (Agrawal and Srikant, 1994): only frequent sets
    are extended, only with frequent sites, and bursts with the same frequent sites are aggregated.
    """
    burst_sites = materialize(_burst_sites(entries), "bursts")
    total_bursts, total_failed = (
        burst_sites.select(*_BURST_COLUMNS)
        .distinct()
        .agg(count("*"), count_if("failed"))
        .first()
    )
    is_frequent = col("failed_bursts") >= max(
        min_failures, math.ceil(total_failed * min_support)
    )
    count_exprs = [
        count("*").alias("bursts"),
        count_if("failed").alias("failed_bursts"),
    ]

    frequent_sites = (
        burst_sites.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(*count_exprs)
        .filter(is_frequent)
    )
    frequent_sites = materialize(frequent_sites, "sets")
    baskets = (
        burst_sites.join(frequent_sites, "site", "semi")
        .groupBy(*_BURST_COLUMNS)
        .agg(sort_array(collect_list("site")).alias("rest"))
        .groupBy("rest")
        .agg(*count_exprs)
    )
    candidates = _extend_itemsets(
        materialize(baskets, "baskets").withColumn("set", array())
    )
    frequent_itemsets = [
        frequent_sites.select(array("site").alias("set"), "bursts", "failed_bursts")
    ]
    for _ in range(max_size - 1):
        candidates = _extend_itemsets(candidates)
        support_counts = candidates.groupBy("set").agg(
            F.sum("bursts").alias("bursts"),
            F.sum("failed_bursts").alias("failed_bursts"),
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(is_frequent), "sets")
        )
        candidates = candidates.join(frequent_itemsets[-1], "set", "semi")

    confidence = col("failed_bursts") / col("bursts")
    return functools.reduce(DataFrame.unionByName, frequent_itemsets).select(
        array_join("set", " | ").alias("sites"),
        size("set").alias("set_size"),
        "bursts",
        "failed_bursts",
        confidence.alias("confidence"),
        try_divide(confidence * total_bursts, lit(total_failed)).alias("lift"),
    )


def _burst_sites(entries: DataFrame) -> DataFrame:
    """Return one row per burst and distinct `site`. Error entries have a null `site`."""
    site = when(~is_error(), concat_ws(":", *CALL_SITE_KEY)).alias("site")
    site_spans = materialize(
        parse_timestamps(entries)
        .groupBy(*THREAD_KEY, burst_period(), site)
        .agg(F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"))
        .filter("first_ms IS NOT NULL"),
        "sightings",
    )
    spans = site_spans.groupBy(*THREAD_KEY, "period").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        bool_or(col("site").isNull()).alias("failed"),
    )
    bursts = sessionize_spans(spans, THREAD_KEY, ["period"], IDLE_MS).withColumn(
        "failed",
        bool_or("failed").over(Window.partitionBy(*THREAD_KEY, "session_number")),
    )
    return (
        site_spans.join(bursts, [*THREAD_KEY, "period"])
        .select(*_BURST_COLUMNS, "site")
        .distinct()
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit a row per site in the sorted `rest`, appending it to `set` and keeping later sites."""
    return candidates.select("*", posexplode("rest").alias("index", "site")).select(
        concat("set", array("site")).alias("set"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "bursts",
        "failed_bursts",
    )
