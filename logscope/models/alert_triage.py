"""Predict which warnings and errors are actionable, using labels from on-call engineers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from logscope.functions.levels import is_alert
from logscope.functions.messages import mask_variables
from logscope.models.classifier import (
    categorical_feature,
    fit_classifier,
    with_probability,
)
from logscope.operators.counting import deduplicate_lines
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY
from logscope.workspace import materialize

_WORD = r"[\p{L}_$.]+"

# Labeled entries whose line number is a multiple of this value are held out as the test set.
_TEST_EVERY = 5


def train_alert_triage(
    entries: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Train on `labels`, save the model to the new directory `model_dir`, and score all alerts.

    Returns every warning and error with its latest label (`actionable`), its `data_set` (`train`,
    `test` or `unlabeled`) and its `score`, the probability that it is actionable.
    """
    latest_labels = (
        labels.filter("actionable IS NOT NULL")
        .groupBy(*LINE_KEY)
        .agg(max_by("actionable", struct("labeled_at", "label_id")).alias("actionable"))
    )
    data_set = (
        when(col("actionable").isNull(), "unlabeled")
        .when(col("line_number") % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    alerts = materialize(
        _extract_alert_features(entries)
        .join(latest_labels, LINE_KEY, "left")
        .select(*LINE_KEY, data_set.alias("data_set"), "actionable", "features"),
        "alerts",
    )
    model = fit_classifier(
        alerts.filter("data_set = 'train'"), "actionable", penalty=5.0
    )
    model.save(f"{model_dir}/model")
    return with_probability(model, alerts, "score")


def score_alerts(entries: DataFrame, model_dir: str) -> DataFrame:
    """Compute the `score` of every warning and error using the model saved in `model_dir`."""
    return with_probability(
        PipelineModel.load(f"{model_dir}/model"),
        _extract_alert_features(entries),
        "score",
    )


def _extract_alert_features(entries: DataFrame) -> DataFrame:
    """Build each alert's features from its log level, call site and full tokenized message."""
    categorical_features = array(
        categorical_feature("level", "log_level"),
        categorical_feature("class", "class_name"),
        categorical_feature("site", *CALL_SITE_KEY),
    )
    tokens = regexp_extract_all(mask_variables("message"), lit(_WORD), 0)
    return deduplicate_lines(
        entries.filter(is_alert()), "log_level", *CALL_SITE_KEY, "message"
    ).select(*LINE_KEY, array_union(categorical_features, tokens).alias("features"))
