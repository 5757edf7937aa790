"""Train and evaluate naive Bayes classifiers on raw pixels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.models.metrics import classification_report
from millrace.models.naive_bayes import NaiveBayes, count_feature_values
from millrace.operators.batches import with_arrays
from millrace.operators.frames import (
    create_small_dataframe,
    repartition_small_scan,
    union_by_name,
)
from millrace.plans.images.folder import is_labelled, read_tiles

_PREDICTION_SCHEMA = "predicted_label string, log_score double, probability double"


def image_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    families: Iterable[str] = ("gaussian", "laplace"),
) -> DataFrame:
    """Classify the test tiles with naive Bayes, once for each family of pixel distributions."""
    tiles = read_tiles(spark, data_dir)
    counts = count_feature_values(
        repartition_small_scan(tiles.where(is_labelled("train"))), "pixels"
    )

    def fit_and_predict(family: str) -> DataFrame:
        model = NaiveBayes.fit(counts, family)
        if model is None:
            return create_small_dataframe(
                spark,
                [],
                f"file_path string, family string, label string, {_PREDICTION_SCHEMA}",
            )
        test = tiles.where(is_labelled("test")).withColumn("family", lit(family))
        return with_arrays(
            test,
            model.classify,
            ["pixels"],
            _PREDICTION_SCHEMA,
            ["file_path", "family", "label"],
        )

    return union_by_name(map(fit_and_predict, families))


def image_kernel_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test tiles with naive Bayes, using a non-parametric kernel density estimate for each pixel."""
    return image_naive_bayes(spark, data_dir, ["kernel"]).drop("family")


def image_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Gaussian naive Bayes with a confusion matrix and per-label, macro and micro precision, recall and F1."""
    return classification_report(
        image_naive_bayes(spark, data_dir, ["gaussian"]), "label", "predicted_label"
    )
