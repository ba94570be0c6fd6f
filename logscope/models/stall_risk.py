"""Predict, at the time an entry is logged, whether its thread is about to stall."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, xxhash64

from logscope.functions.messages import mask_variables
from logscope.functions.names import extract_thread_pool, extract_service
from logscope.functions.times import SECOND_MS, working_gap
from logscope.models.classifier import (
    categorical_feature,
    fit_classifier,
    with_probability,
)
from logscope.models.holdout import on_latest_days
from logscope.operators.counting import deduplicate_lines
from logscope.operators.timing import timeline, with_gaps
from logscope.sources.paths import Location
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY
from logscope.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HeldOutError:
    """Mean squared errors on the held-out days for the model and for a baseline that always predicts
    the training stall rate. Each is None if there were no examples to compute it from.
    """

    examples: int
    model: float | None
    baseline: float | None


def train_stall_risk(
    entries: DataFrame, model_dir: str, stall_ms: int = SECOND_MS, test_days: int = 7
) -> tuple[DataFrame, HeldOutError]:
    """Train a stall classifier on working gaps, holding out the last `test_days` for evaluation.

    Saves the model and its held-out error to the new directory `model_dir`. Returns the held-out
    entries, each with its `stalled` label and `stall_probability`, and the error.
    """
    examples = materialize(
        with_gaps(timeline(entries, *_input_columns()))
        .withColumn("stalled", working_gap() >= stall_ms)
        .filter("stalled IS NOT NULL")
        .drop("next_ms", "time_diff_ms"),
        "examples",
    )
    is_test = on_latest_days(examples, "time_ms", test_days)
    model = fit_classifier(
        _with_features(examples.filter(~is_test)), "stalled", penalty=1.0
    )
    model.save(f"{model_dir}/model")

    predictions = with_probability(
        model, _with_features(examples.filter(is_test)), "stall_probability"
    )
    predictions = materialize(
        predictions.select(*LINE_KEY, "stalled", "stall_probability"), "scores"
    )
    label = col("stalled").cast("double")
    train_stall_rate = examples.filter(~is_test).agg(avg(label)).first()[0]
    error = HeldOutError(
        *predictions.agg(
            count("*"),
            avg((label - col("stall_probability")) ** 2),
            avg((label - lit(train_stall_rate)) ** 2),
        ).first()
    )
    report_path = Location(entries.sparkSession, f"{model_dir}/held_out_error.json")
    report_path.write_text(json.dumps(asdict(error)))
    logger.info("Saved the stall risk model in %s: %s", model_dir, error)
    return predictions, error


def score_stall_risk(entries: DataFrame, model_dir: str) -> DataFrame:
    """Predict the `stall_probability` of every entry using the model saved in `model_dir`."""
    features_df = _with_features(
        deduplicate_lines(entries, "thread", *_input_columns())
    )
    predictions = with_probability(
        PipelineModel.load(f"{model_dir}/model"), features_df, "stall_probability"
    )
    return predictions.select(*LINE_KEY, "stall_probability")


def _input_columns() -> list[Column | str]:
    """Return the model's input columns, other than the entry's file and thread."""
    return [
        *CALL_SITE_KEY,
        "log_level",
        xxhash64(mask_variables("message")).alias("template"),
    ]


def _with_features(entries: DataFrame) -> DataFrame:
    features = array(
        categorical_feature("site", *CALL_SITE_KEY),
        categorical_feature("template", col("template").cast("string")),
        categorical_feature("level", "log_level"),
        categorical_feature("service", extract_service()),
        categorical_feature("pool", extract_thread_pool()),
    )
    return entries.withColumn("features", features)
