"""K-nearest neighbours churn classifier."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from millrace.functions.numbers import flag
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.neighbour_votes import mean_by_k
from millrace.operators.encoding import Standardiser
from millrace.operators.neighbours import NeighbourIndex
from millrace.operators.splits import train_test_split
from millrace.plans.churn.features import NUMERIC_COLUMNS, read_labelled_subscribers
from millrace.workspace import materialize


def churn_knn_vote(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict churn on a 20% test set by majority vote of the k nearest neighbours in the training set.

    Distances use standardised tenure and charges, so rows missing any of them are dropped. A tie predicts 0.
    """
    complete_df = (
        read_labelled_subscribers(spark, data_dir)
        .select("subscriber_id", "label", *NUMERIC_COLUMNS)
        .dropna()
    )
    split_df = materialize(
        train_test_split(
            complete_df,
            ["subscriber_id"],
            Fraction(1, 5),
            stratify=["label"],
            seed=seed,
        )
    )
    train_df, test_df = (
        split_df.where(col("split_name") == name) for name in ("train", "test")
    )
    vector = array(
        *map(Standardiser.fit(train_df, list(NUMERIC_COLUMNS)).z_score, NUMERIC_COLUMNS)
    )
    queries = test_df.select("subscriber_id", vector, "label").toDF(
        "query_id", "vector", "label"
    )
    index = NeighbourIndex(
        train_df.select("subscriber_id", vector, "label").toDF("id", "vector", "vote"),
        k,
    )
    return (
        mean_by_k(index.search(queries), "vote", [k])
        .join(queries, "query_id")
        .select("query_id", "label", "prediction", flag(col("prediction") > 0.5))
        .toDF("subscriber_id", "label", "churned_share", "prediction")
    )
