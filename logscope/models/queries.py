"""Run the models on a directory of tables. Trained models are saved in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from logscope.models import (
    alert_triage,
    burst_surprise,
    failure_sets,
    incidents,
    stall_risk,
    templates,
    thread_clusters,
    volume_forecast,
)
from logscope.sources.tables import read_entries, read_table
from logscope.workspace import new_shared_path


def stall_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the latest week's entries for stall risk with a model trained on earlier entries."""
    model_dir = new_shared_path(spark, "stall-risk")
    predictions, _ = stall_risk.train_stall_risk(
        read_entries(spark, tables_dir), model_dir
    )
    return predictions


def alert_triage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every warning and error with a model trained on engineers' labels."""
    entries = read_entries(spark, tables_dir)
    labels = read_table(spark, tables_dir, "entry_labels")
    return alert_triage.train_alert_triage(
        entries, labels, new_shared_path(spark, "alert-triage")
    )


def thread_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group threads into five clusters by volume, logging rate and error rate."""
    return thread_clusters.thread_behavior_clusters(read_entries(spark, tables_dir))


def unusual_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the latest week's activity bursts by how anomalous their call site sequences are."""
    return burst_surprise.unusual_bursts(read_entries(spark, tables_dir))


def log_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each service's hourly volume for the latest week from the preceding weeks."""
    return volume_forecast.log_volume_forecast(read_entries(spark, tables_dir))


def failure_site_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the sets of call sites associated with failures."""
    return failure_sets.failure_site_sets(read_entries(spark, tables_dir))


def learn_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each entry a learned template. Arrays are JSON-encoded to suit any output format."""
    entries = read_entries(spark, tables_dir)
    assigned = templates.assign_templates(entries, templates.learn_templates(entries))
    array_columns = ("variable_positions", "parameters")
    return assigned.withColumns({name: to_json(name) for name in array_columns})


def incident_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect incidents across services and rank their suspect services, releases and call sites."""
    return incidents.incident_root_causes(
        read_entries(spark, tables_dir),
        read_table(spark, tables_dir, "deployments"),
        read_table(spark, tables_dir, "zone_offsets"),
    )
