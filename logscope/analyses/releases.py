"""Deployment analyses: latency regressions and new message templates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    max_by,
    timestamp_millis,
    unix_micros,
)

from logscope.functions.levels import is_error
from logscope.functions.messages import headline, mask_variables
from logscope.functions.names import extract_service
from logscope.operators.counting import gap_histogram, deduplicate_lines, percentile
from logscope.operators.joins import lookup_join
from logscope.operators.timing import parse_timestamps, working_gaps
from logscope.sources.tables import CALL_SITE_KEY
from logscope.workspace import materialize


def release_periods(deployments: DataFrame) -> DataFrame:
    """Return each deployment's validity interval [`live_from_us`, `live_until_us`) and predecessor.
    Deployments with the same service and timestamp are deduplicated, keeping the highest id.
    """
    service_window = Window.partitionBy("service").orderBy("live_from_us")
    return (
        deployments.groupBy("service", unix_micros("deployed_at").alias("live_from_us"))
        .agg(
            F.max("deployment_id").alias("deployment_id"),
            max_by("release_tag", "deployment_id").alias("release_tag"),
        )
        .withColumns(
            {
                "live_until_us": lead("live_from_us", default=2**63 - 1).over(
                    service_window
                ),
                "previous_id": lag("deployment_id").over(service_window),
            }
        )
    )


def join_active_release(
    rows: DataFrame, periods: DataFrame, time_ms_col: str
) -> DataFrame:
    """Join each row to its service's active release at `time_ms_col`, dropping unmatched rows.

    The release history doesn't grow with log volume, so it is small enough for Spark to broadcast.
    """
    time_us = col(time_ms_col) * 1000
    is_active = (time_us >= col("live_from_us")) & (time_us < col("live_until_us"))
    return lookup_join(rows, periods, ["service"]).filter(is_active)


def release_regressions(
    entries: DataFrame, deployments: DataFrame, min_gaps: int = 5, factor: int = 2
) -> DataFrame:
    """Compare each call site's median working gap between consecutive deployments.

    `regressed` is true if the median exceeds `factor` times the previous median and both
    deployments have at least `min_gaps` gaps.
    """
    gaps = working_gaps(entries, *CALL_SITE_KEY).withColumn(
        "service", extract_service()
    )
    periods = release_periods(deployments)
    keys = ["deployment_id", *CALL_SITE_KEY]
    medians = materialize(
        gap_histogram(join_active_release(gaps, periods, "time_ms"), keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("gaps"),
            percentile("time_diff_ms", 50).alias("median"),
        ),
        "medians",
    )
    medians_before = medians.toDF(
        "previous_id", *CALL_SITE_KEY, "gaps_before", "median_before_ms"
    )
    medians_after = medians.toDF(*keys, "gaps_after", "median_after_ms")
    has_min_gaps = least("gaps_before", "gaps_after") >= min_gaps
    exceeds_threshold = col("median_after_ms") > factor * col("median_before_ms")
    return (
        medians_after.join(periods, "deployment_id")
        .join(medians_before, ["previous_id", *CALL_SITE_KEY])
        .select(
            *keys,
            "service",
            "release_tag",
            "gaps_before",
            "gaps_after",
            "median_before_ms",
            "median_after_ms",
            (has_min_gaps & exceeds_threshold).alias("regressed"),
        )
    )


def new_messages_by_release(entries: DataFrame, deployments: DataFrame) -> DataFrame:
    """Find the message templates that a service first logged during each deployment.

    Deployments with no earlier entries for the service are excluded, since every template would
    appear new without a baseline.
    """
    template = mask_variables(headline()).alias("template")
    templates = materialize(
        deduplicate_lines(parse_timestamps(entries), "time_ms", template, is_error())
        .groupBy(extract_service(), "template")
        .agg(
            F.min("time_ms").alias("first_ms"),
            count("time_ms").alias("entries"),
            count_if(col("is_error") & col("time_ms").isNotNull()).alias("errors"),
        ),
        "templates",
    )
    service_starts = templates.groupBy("service").agg(
        F.min("first_ms").alias("service_first_ms")
    )
    periods = (
        release_periods(deployments)
        .join(service_starts, "service")
        .filter(col("service_first_ms") * 1000 < col("live_from_us"))
    )
    return join_active_release(
        templates, materialize(periods, "releases"), "first_ms"
    ).select(
        "service",
        "template",
        "deployment_id",
        "release_tag",
        timestamp_millis("first_ms").alias("first_seen"),
        "entries",
        "errors",
    )
