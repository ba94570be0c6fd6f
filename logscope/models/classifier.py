"""Logistic regression on hashed text features, shared by the stall and triage models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from logscope.workspace import materialize

_NUM_FEATURES = 1 << 16

# The optimizer runs until the loss converges. Spark requires an iteration limit, so it is set too
# high to be reached.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Build a categorical feature string, such as `site=app.Db=77`."""
    return concat_ws("=", lit(name), *values)


def fit_classifier(
    examples: DataFrame, label_col: str, penalty: float
) -> PipelineModel:
    """Fit a model that predicts the boolean `label_col` from the string array in `features`.

    Duplicate examples are first aggregated into weighted rows, so the optimizer iterates over a
    much smaller table than the logs. One featureless example per class is added to keep the model
    well defined when a class is missing or the input is empty.

    Args:
        penalty: The strength of the L2 prior. It does not scale with the dataset, so its effect
            shrinks as the number of examples grows.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>"), col("id").cast("double"), lit(1)
    )
    example_counts = examples.groupBy(
        "features", col(label_col).cast("double").alias("label")
    ).count()
    weighted_examples = materialize(example_counts.union(pseudo_examples), "examples")
    total_weight = weighted_examples.agg(F.sum("count")).first()[0]
    hashing_tf = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=_NUM_FEATURES, binary=True
    )
    regression = LogisticRegression(
        featuresCol="vector",
        weightCol="count",
        regParam=penalty / total_weight,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_UNLIMITED,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(weighted_examples)


def with_probability(
    model: PipelineModel, rows: DataFrame, output_col: str
) -> DataFrame:
    """Replace the `features` column of `rows` with the predicted positive-class probability."""
    probability = vector_to_array(col("probability"))[1].alias(output_col)
    return model.transform(rows).select(*rows.drop("features").columns, probability)
