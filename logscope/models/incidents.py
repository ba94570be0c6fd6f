"""Detect incidents across services and rank their most likely root causes.

A period is *anomalous* for a service if its symptoms (errors and stalls) far exceed the service's
baseline rates. Overlapping or adjacent anomalous periods, across all services, form one incident.
Each incident has three kinds of suspects, each ranked by a `score` between 0 and 1:

- `service`: scored by strength of evidence and by how early its onset was, since failures cascade.
- `release`: a suspect service's score, allocated to releases in proportion to their excess
  symptoms, and discounted by how long each had been live before the onset.
- `call_site`: a suspect service's score, allocated to call sites by their excess symptoms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    ln,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from logscope.analyses.releases import release_periods
from logscope.functions.levels import is_error
from logscope.functions.names import extract_service
from logscope.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_start,
    working_gap,
)
from logscope.operators.counting import sum_columns
from logscope.operators.joins import lookup_join
from logscope.operators.ranking import with_rank
from logscope.operators.sessions import sessionize_spans
from logscope.operators.timing import parse_true_times, timeline, with_gaps
from logscope.sources.tables import CALL_SITE_KEY
from logscope.workspace import materialize

_INCIDENT_COLUMNS = ["incident_id", "started_at", "ended_at"]


@dataclass(frozen=True)
class IncidentSettings:
    """Settings for incident detection and root cause ranking.

    Attributes:
        period_ms: The length of the periods in which symptoms are counted.
        stall_ms: The minimum working gap for an entry to count as stalled.
        min_factor: The multiple of its baseline rate that a symptom must reach to count. Without
            it, even a slight increase in a high-volume service would be statistically significant.
        min_evidence: The minimum log-likelihood ratio for a period to be anomalous. Prevents random
            noise from triggering incidents in a low-volume service.
        onset_half_life_ms: The onset delay that halves a service's weight.
        release_half_life_ms: The release age at onset that halves a release's score.
    """

    period_ms: int = 30 * MINUTE_MS
    stall_ms: int = SECOND_MS
    min_factor: float = 2.0
    min_evidence: float = 7.0
    onset_half_life_ms: int = 10 * MINUTE_MS
    release_half_life_ms: int = 12 * HOUR_MS


def incident_root_causes(
    entries: DataFrame,
    deployments: DataFrame,
    zone_offsets: DataFrame,
    settings: IncidentSettings = IncidentSettings(),
) -> DataFrame:
    """Return one row per incident and suspect, with the suspect's observed `errors` and `stalls`
    and their `expected` total."""
    symptom_counts = materialize(
        _count_symptoms(entries, deployments, zone_offsets, settings), "symptoms"
    )
    anomalies = materialize(
        _find_anomalous_periods(symptom_counts, settings), "troubled"
    )
    anomalies = materialize(
        anomalies.join(_assign_incidents(anomalies, settings), "period"), "incidents"
    )
    services = materialize(_score_suspect_services(anomalies, settings), "suspects")

    suspects = services.withColumn("suspect_kind", lit("service"))
    releases = _score_suspect_releases(symptom_counts, anomalies, services, settings)
    sites = _score_suspect_sites(symptom_counts, anomalies, services)
    for kind, df in (("release", releases), ("call_site", sites)):
        suspects = suspects.unionByName(
            df.withColumn("suspect_kind", lit(kind)), allowMissingColumns=True
        )
    id_columns = ["service", "deployment_id", "release_tag", *CALL_SITE_KEY]
    metric_columns = ["errors", "stalls", "expected", "score"]
    ranked = with_rank(
        materialize(
            suspects.select(
                *_INCIDENT_COLUMNS, "suspect_kind", *id_columns, *metric_columns
            ),
            "suspects",
        ),
        ["incident_id", "suspect_kind"],
        [-col("score"), *id_columns],
        "suspect_rank",
    )
    return ranked.select(
        *_INCIDENT_COLUMNS, "suspect_kind", "suspect_rank", *id_columns, *metric_columns
    )


def _count_symptoms(
    entries: DataFrame,
    deployments: DataFrame,
    zone_offsets: DataFrame,
    settings: IncidentSettings,
) -> DataFrame:
    """Count entries, errors and stalls per service, period, live `release` and call site.

    Services are compared by timezone-corrected event time, or by ingestion time if that is unknown.
    """
    event_time_ms = coalesce("time_ms", unix_millis("collected_at"))
    timestamped = parse_true_times(entries, zone_offsets).withColumn(
        "true_ms", event_time_ms
    )
    release = struct("live_from_us", "deployment_id", "release_tag")
    release_histories = (
        release_periods(deployments).groupBy("service").agg(collect_list(release))
    )
    deployed_releases = F.filter(
        "releases", lambda r: r["live_from_us"] <= col("true_ms") * 1000
    )
    return (
        with_gaps(
            timeline(
                timestamped, extract_service(), "true_ms", *CALL_SITE_KEY, is_error()
            )
        )
        .transform(
            lookup_join,
            release_histories.toDF("service", "releases"),
            ["service"],
            "left",
        )
        .withColumn("period", period_start(col("true_ms"), settings.period_ms))
        .groupBy(
            "service",
            "period",
            array_max(deployed_releases).alias("release"),
            *CALL_SITE_KEY,
        )
        .agg(
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
            count_if(working_gap() >= settings.stall_ms).alias("stalls"),
        )
    )


def _find_anomalous_periods(
    symptom_counts: DataFrame, settings: IncidentSettings
) -> DataFrame:
    """Return periods where a service's symptom rates far exceed its rates over all other periods."""
    service_window = Window.partitionBy("service")

    def smoothed_baseline_count(count_col: str) -> Column:
        return F.sum(count_col).over(service_window) - col(count_col) + 1

    def log_likelihood_ratio(symptom: str) -> Column:
        """Return the Poisson log-likelihood ratio of an elevated rate versus the baseline."""
        observed = col(symptom)
        expected = col(f"expected_{symptom}")
        is_elevated = observed >= settings.min_factor * expected
        return when(
            is_elevated, observed * ln(observed / expected) - observed + expected
        ).otherwise(0)

    volume_ratio = col("entries") / smoothed_baseline_count("entries")
    return (
        symptom_counts.groupBy("service", "period")
        .agg(*sum_columns("entries", "errors", "stalls"))
        .withColumns(
            {
                f"expected_{name}": volume_ratio * smoothed_baseline_count(name)
                for name in ("errors", "stalls")
            }
        )
        .withColumns(
            {
                "expected": col("expected_errors") + col("expected_stalls"),
                "evidence": log_likelihood_ratio("errors")
                + log_likelihood_ratio("stalls"),
                "volume_share": col("entries") / F.sum("entries").over(service_window),
            }
        )
        .filter(col("evidence") >= settings.min_evidence)
    )


def _assign_incidents(anomalies: DataFrame, settings: IncidentSettings) -> DataFrame:
    """Assign each anomalous period to an incident.

    The global sort stays small because the time range bounds the number of distinct periods.
    """
    period = col("period")
    spans = anomalies.select(
        period, period.alias("first_ms"), (period + settings.period_ms).alias("last_ms")
    ).distinct()
    incident_window = Window.partitionBy("session_number")
    return sessionize_spans(spans, [], ["period"], max_pause_ms=0).select(
        period,
        col("session_number").alias("incident_id"),
        timestamp_millis("session_start_ms").alias("started_at"),
        timestamp_millis(F.max("last_ms").over(incident_window)).alias("ended_at"),
    )


def _score_suspect_services(
    anomalies: DataFrame, settings: IncidentSettings
) -> DataFrame:
    delay_ms = col("onset_ms") - unix_millis("started_at")
    services = (
        anomalies.groupBy(*_INCIDENT_COLUMNS, "service")
        .agg(
            F.min("period").alias("onset_ms"),
            *sum_columns("errors", "stalls", "expected", "evidence", "volume_share"),
        )
        .withColumn(
            "weight",
            col("evidence") * _exponential_decay(delay_ms, settings.onset_half_life_ms),
        )
    )
    totals = services.groupBy("incident_id").agg(F.sum("weight").alias("total_weight"))
    return services.join(totals, "incident_id").withColumn(
        "score", col("weight") / col("total_weight")
    )


def _score_suspect_releases(
    symptom_counts: DataFrame,
    anomalies: DataFrame,
    services: DataFrame,
    settings: IncidentSettings,
) -> DataFrame:
    suspect_key = ["incident_id", "service"]
    periods = anomalies.selectExpr(
        *suspect_key, "period", "expected / entries AS usual_rate"
    )
    excess = greatest(col("errors") + col("stalls") - col("expected"), lit(0))
    excess_share = try_divide(
        excess, F.sum(excess).over(Window.partitionBy(*suspect_key))
    )
    age_ms = greatest(col("onset_ms") - col("live_from_us") / 1000, lit(0))
    release_weight = zeroifnull(excess_share) * _exponential_decay(
        age_ms, settings.release_half_life_ms
    )
    return (
        symptom_counts.join(periods, ["service", "period"])
        .groupBy(*suspect_key, "release")
        .agg(
            *sum_columns("errors", "stalls"),
            expr("sum(entries * usual_rate) AS expected"),
        )
        .join(
            services.select(*_INCIDENT_COLUMNS, "service", "onset_ms", "score"),
            suspect_key,
        )
        .select("*", "release.*")
        .withColumn("score", col("score") * release_weight)
        .filter("release IS NOT NULL")
    )


def _score_suspect_sites(
    symptom_counts: DataFrame, anomalies: DataFrame, services: DataFrame
) -> DataFrame:
    suspect_key = ["incident_id", "service"]
    site_key = ["service", *CALL_SITE_KEY]
    num_symptoms = col("errors") + col("stalls")
    symptom_counts = symptom_counts.filter(num_symptoms > 0)
    sites = (
        symptom_counts.join(
            anomalies.select(*suspect_key, "period"), ["service", "period"]
        )
        .groupBy("incident_id", *site_key)
        .agg(*sum_columns("errors", "stalls"))
        .join(
            symptom_counts.groupBy(*site_key).agg(F.sum(num_symptoms).alias("overall")),
            site_key,
        )
        .join(
            services.select(*_INCIDENT_COLUMNS, "service", "volume_share", "score"),
            suspect_key,
        )
        .withColumn("expected", col("overall") * col("volume_share"))
        .withColumn("excess", num_symptoms - col("expected"))
        .filter("excess > 0")
    )
    sites = materialize(sites, "sites")
    totals = sites.groupBy(*suspect_key).agg(F.sum("excess").alias("total_excess"))
    return sites.join(totals, suspect_key).withColumn(
        "score", col("score") * col("excess") / col("total_excess")
    )


def _exponential_decay(elapsed_ms: Column, half_life_ms: int) -> Column:
    return F.pow(lit(0.5), elapsed_ms / half_life_ms)
