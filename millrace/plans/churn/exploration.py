"""Univariate analysis of subscriber features against churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StringType

from millrace.models.metrics import roc_pr_curve, threshold_sweep
from millrace.models.thresholds import find_best_thresholds, entropy, gini
from millrace.operators.frames import unpivot, create_small_dataframe
from millrace.operators.profiling import columns_of_type, text_profile
from millrace.plans.churn.features import (
    CATEGORICAL_CARDINALITY_THRESHOLD,
    NUMERIC_COLUMNS,
    UNKNOWN_MARKER,
    read_labelled_subscribers,
)
from millrace.sources.tables import SUBSCRIBER_CATEGORIES, read_table


def subscriber_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns (nulls, unknown markers, distinct counts and modes) and flag the categorical ones."""
    subscribers = read_table(spark, data_dir, "subscribers").drop("subscriber_id")
    profile = text_profile(
        subscribers, columns_of_type(subscribers, StringType), UNKNOWN_MARKER
    )
    return profile.withColumn(
        "is_categorical", col("distinct_count") < CATEGORICAL_CARDINALITY_THRESHOLD
    )


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn percentage for each value of each categorical column."""
    category_columns = {name: col(name) for name in SUBSCRIBER_CATEGORIES}
    return (
        unpivot(
            read_labelled_subscribers(spark, data_dir),
            category_columns,
            "column_name",
            "category_value",
            ["label"],
        )
        .dropna(subset="category_value")
        .groupBy("column_name", "category_value")
        .agg(
            count("*").alias("subscriber_count"),
            (100 * avg("label")).alias("churn_percent"),
        )
    )


def churn_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split thresholds that maximise information gain and Gini gain for each numeric feature."""
    complete_df = read_labelled_subscribers(spark, data_dir).dropna(
        subset=list(NUMERIC_COLUMNS)
    )
    best_splits = find_best_thresholds(
        complete_df,
        list(NUMERIC_COLUMNS),
        col("label"),
        {"entropy": entropy, "gini": gini},
    )
    return create_small_dataframe(
        spark,
        (
            (
                row.criterion,
                row.feature,
                row.threshold,
                row.gain,
                row.parent_impurity,
                row.is_best,
            )
            for row in best_splits
        ),
        "criterion string, feature string, threshold double, gain double, parent_impurity double, is_best boolean",
    )


def churn_roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves and their AUCs, using the monthly charge as the churn score."""
    scored = read_labelled_subscribers(spark, data_dir).dropna(subset="monthly_charges")
    return roc_pr_curve(scored, "monthly_charges", "label")


def churn_threshold_sweep(
    spark: SparkSession, data_dir: str, steps: int = 1000
) -> DataFrame:
    """Compute precision and recall at thresholds from 0 to 0.99 on the monthly charge scaled by its maximum."""
    paying_subscribers = read_labelled_subscribers(spark, data_dir).where(
        col("monthly_charges") > 0
    )
    scored = paying_subscribers.withColumn(
        "score",
        col("monthly_charges")
        / paying_subscribers.agg(F.max("monthly_charges")).scalar(),
    )
    return threshold_sweep(scored, "score", "label", 0.99, steps)
