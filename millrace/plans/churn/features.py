"""Labelling, train/test splitting and feature encoding for subscriber data."""

from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit

from millrace.functions.numbers import finite_or_null, flag, parse_decimal
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.trees import Forest, grow_forest
from millrace.operators.encoding import CategoryEncoder, Standardiser
from millrace.operators.splits import train_test_split
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SUBSCRIBER_CATEGORIES, read_table
from millrace.workspace import materialize

NUMERIC_COLUMNS = {
    "tenure": "tenure_z",
    "monthly_charges": "monthly_z",
    "total_charges": "total_z",
}
UNKNOWN_MARKER = "?"
CATEGORICAL_CARDINALITY_THRESHOLD = 5


def cast_numeric_columns(subscribers: DataFrame) -> DataFrame:
    """Cast the three numeric columns to double, with null for missing or invalid values."""
    return subscribers.withColumns(
        {
            "tenure": col("tenure").cast("double"),
            "monthly_charges": finite_or_null("monthly_charges"),
            "total_charges": finite_or_null(parse_decimal("total_charges")),
        }
    )


def with_label(subscribers: DataFrame) -> DataFrame:
    """Add a binary ``label`` column that is 1 for churned subscribers."""
    return subscribers.withColumn("label", flag(col("churn") == "Yes"))


def read_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(cast_numeric_columns(read_table(spark, data_dir, "subscribers")))


@dataclass(frozen=True)
class ModelInput:
    """Encoded subscribers: id, ``label``, ``split_name``, ``fold`` and ``features`` (category codes, then z-scores)."""

    rows: DataFrame
    categories: dict[str, list[str]]
    moments: dict[str, tuple[float, float]]

    @classmethod
    def of(
        cls, split_df: DataFrame, fit_condition: str = "split_name = 'train'"
    ) -> "ModelInput":
        """Encode split subscribers, fitting the encoder and scaler only on rows matching ``fit_condition``.

        No rows are dropped: unknown categories are encoded as -1 and missing numeric values are mean-imputed.
        """
        split_df = materialize(
            split_df.replace(UNKNOWN_MARKER, None, list(SUBSCRIBER_CATEGORIES))
        )
        encoder = CategoryEncoder.fit(
            split_df.where(fit_condition), SUBSCRIBER_CATEGORIES
        )
        scaler = Standardiser.fit(split_df.where(fit_condition), list(NUMERIC_COLUMNS))
        z_scores = array(
            *(coalesce(scaler.z_score(name), lit(0.0)) for name in NUMERIC_COLUMNS)
        )
        features = concat(encoder.codes().cast("array<double>"), z_scores)
        encoded_df = split_df.select(
            "subscriber_id", "label", "split_name", "fold", features.alias("features")
        )
        return cls(materialize(encoded_df), encoder.categories, scaler.moments)

    @property
    def width(self) -> int:
        return len(self.categories) + len(NUMERIC_COLUMNS)

    @property
    def category_counts(self) -> list[int]:
        return [len(values) for values in self.categories.values()]

    @property
    def one_hot(self) -> "OneHot":
        return OneHot(self.category_counts)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split_name") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("split_name") == "test")

    def original_value(self, name: str, encoded_value: float) -> str | float | None:
        """Decode a z-score to its original scale, or a category code (rounded down) to its category."""
        if name in self.categories:
            return (
                self.categories[name][int(encoded_value)]
                if encoded_value >= 0
                else None
            )
        mean, stddev = self.moments[name]
        return mean + stddev * encoded_value

    def grow_forest(self, rows: DataFrame, **settings: object) -> Forest:
        """Train a decision tree or forest on ``rows`` to predict churn."""
        return grow_forest(rows, classes=2, categories=self.category_counts, **settings)


@dataclass(frozen=True)
class OneHot:
    """One-hot encodes ``features`` for linear models inside tasks, to avoid storing or shuffling wide arrays."""

    sizes: list[int]

    @property
    def width(self) -> int:
        return sum(self.sizes) + len(NUMERIC_COLUMNS)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        indicators = [
            codes[:, None] == np.arange(size)
            for codes, size in zip(features.T, self.sizes)
        ]
        return np.hstack(
            [*indicators, features[:, len(self.sizes) :]], dtype=np.float32
        )


def split_subscribers(
    spark: SparkSession, data_dir: str, test_fraction: Fraction, **options: object
) -> DataFrame:
    return train_test_split(
        read_labelled_subscribers(spark, data_dir),
        ["subscriber_id"],
        test_fraction,
        **options,
    )


def subscriber_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split subscribers into training and test sets and five folds, stratified by churn label."""
    split_df = split_subscribers(
        spark, data_dir, Fraction(1, 5), stratify=["label"], seed=seed
    )
    return split_df.select("subscriber_id", "label", "split_name", "fold")


def subscriber_feature_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete rows, label- and one-hot encode the categorical columns, and standardise the numeric ones."""
    has_all_categories = reduce(
        and_, (col(name) != UNKNOWN_MARKER for name in SUBSCRIBER_CATEGORIES)
    )
    complete_df = (
        read_labelled_subscribers(spark, data_dir)
        .where(has_all_categories)
        .dropna(subset=list(NUMERIC_COLUMNS))
    )
    encoder = CategoryEncoder.fit(complete_df, SUBSCRIBER_CATEGORIES)
    scaler = Standardiser.fit(complete_df, list(NUMERIC_COLUMNS))
    Outputs(spark, output_dir).save(
        "subscriber_encoding", {**asdict(encoder), **asdict(scaler)}
    )
    return _encode_features(complete_df, encoder, scaler)


def encode_new_subscribers(subscribers: DataFrame, model_dir: str) -> DataFrame:
    """Encode new rows with the encoder and scaler that ``subscriber_feature_encoding`` saved in ``model_dir``."""
    encoding = Outputs(subscribers.sparkSession, model_dir).load("subscriber_encoding")
    return _encode_features(
        cast_numeric_columns(subscribers),
        CategoryEncoder(encoding["categories"]),
        Standardiser(encoding["moments"]),
    )


def _encode_features(
    rows: DataFrame, encoder: CategoryEncoder, scaler: Standardiser
) -> DataFrame:
    return rows.select(
        "subscriber_id",
        encoder.codes().alias("label_codes"),
        encoder.one_hot().alias("one_hot"),
        *(
            scaler.z_score(name).alias(scaled_name)
            for name, scaled_name in NUMERIC_COLUMNS.items()
        ),
    )
