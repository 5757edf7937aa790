"""Naive Bayes churn classifier based on tenure and charges."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from millrace.functions.numbers import flag
from millrace.models.naive_bayes import NaiveBayes, count_feature_values
from millrace.operators.batches import with_arrays
from millrace.plans.churn.features import NUMERIC_COLUMNS, read_labelled_subscribers


def churn_mixed_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = ("kernel", "gaussian", "laplace"),
) -> DataFrame:
    """Predict churn with naive Bayes, using one distribution family each for tenure, monthly and total charges."""
    complete_df = read_labelled_subscribers(spark, data_dir).dropna(
        subset=list(NUMERIC_COLUMNS)
    )
    features_df = complete_df.select(
        "subscriber_id", "label", array(*NUMERIC_COLUMNS).alias("features")
    )
    model = NaiveBayes.fit(count_feature_values(features_df, "features"), families)

    def predict_churn_probability(features: np.ndarray) -> np.ndarray:
        return model.chances(features) @ np.array(model.labels)

    scored = with_arrays(
        features_df,
        predict_churn_probability,
        ["features"],
        "probability double",
        ["subscriber_id", "label"],
    )
    return scored.withColumn("prediction", flag(col("probability") > 0.5))
