"""Shared training, scoring and evaluation for the binary classifiers.

Examples have a numeric `features` array and, if labeled, a boolean `label`.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.timeline import Timeline, sum_before
from shoppulse.sinks.folders import Folder

REGULARIZATION = 0.01
TOLERANCE = 1e-4
# Round scores for reproducibility: further digits depend on task completion order.
SCORE_DIGITS = 10


def features(expressions: Sequence[str]) -> Column:
    """Build the `features` array column from SQL expressions."""
    return F.array(*map(F.expr, expressions)).alias("features")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def train(
    examples: DataFrame, feature_count: int, path: str
) -> LogisticRegressionModel:
    """Fit a logistic regression and save it as the latest version under `path`.

    Adds one all-zero example per class, so the fit is defined even if a class is missing.
    """
    dummy_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), feature_count), F.col("id").cast("double")
    )
    train_df = examples.select("features", F.col("label").cast("double")).union(
        dummy_examples
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(
        _with_feature_vector(train_df)
    )
    with Folder(examples.sparkSession, path).new_batch() as version_dir:
        model.save((version_dir / "fitted").path)
    return model


def load(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest model saved by `train` under `path`."""
    return LogisticRegressionModel.load(
        (Folder(spark, path).newest_batch() / "fitted").path
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of the positive class."""
    passthrough_cols = [name for name in df.columns if name != "features"]
    probability = F.bround(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return model.transform(_with_feature_vector(df)).select(
        *passthrough_cols, probability.alias("score")
    )


def evaluate_auc(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the counts of `positives` and `negatives` and the exact ROC AUC.

    Tied scores get half credit, and `auc` is null unless both classes are present.
    """
    counts_by_score = scored.groupBy("score").agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    timeline = Timeline.of(counts_by_score, [], ["score"], spread_like=scored)
    concordant_pairs = F.col("positives") * (
        F.col("lower_negatives") + F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return timeline.scan(lower_negatives=sum_before(F.col("negatives"))).rows.agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )
