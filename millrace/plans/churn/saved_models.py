"""Churn pipelines that are saved with their preprocessing stage and reloaded to score new subscribers."""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict
from fractions import Fraction
from operator import attrgetter

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit

from millrace.functions.numbers import flag
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.metrics import Confusion, compute_confusion_matrix
from millrace.models.validation import fit_concurrently
from millrace.operators.encoding import CategoryEncoder, Standardiser, nominal
from millrace.operators.frames import create_small_dataframe, union_by_name
from millrace.operators.integrity import IntegrityError
from millrace.operators.splits import train_test_split
from millrace.plans.churn.features import (
    NUMERIC_COLUMNS,
    cast_numeric_columns,
    with_label,
)
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SUBSCRIBER_CATEGORIES, read_table
from millrace.workspace import materialize

MODEL_NAMES = ("logistic", "svm", "forest", "boosting")

_SCORES_SCHEMA = (
    "model_name string, subscriber_id string, label int, split_name string, score double, prediction int, "
    "is_best boolean"
)


class SubscriberFeatureEstimator(
    Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that fits the category encoder and numeric scaler on raw subscriber rows."""

    def _fit(self, dataset: DataFrame) -> "SubscriberFeaturesModel":
        encoder = CategoryEncoder.fit(dataset, SUBSCRIBER_CATEGORIES)
        scaler = Standardiser.fit(cast_numeric_columns(dataset), list(NUMERIC_COLUMNS))
        model = SubscriberFeaturesModel()
        model.set(model.encoding, json.dumps({**asdict(encoder), **asdict(scaler)}))
        return model


class SubscriberFeaturesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``: one-hot encoded categories (all 0 if unseen), followed by z-scores (0 if missing)."""

    encoding = Param(
        Params._dummy(),
        "encoding",
        "the categories and moments as JSON",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = json.loads(self.getOrDefault(self.encoding))
        indicators = (
            CategoryEncoder(encoding["categories"]).one_hot().cast("array<double>")
        )
        z_scores = (
            coalesce(Standardiser(encoding["moments"]).z_score(name), lit(0.0))
            for name in NUMERIC_COLUMNS
        )
        return cast_numeric_columns(dataset).withColumn(
            "features", array_to_vector(concat(indicators, array(*z_scores)))
        )


def churn_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Callable[[Confusion], float] = attrgetter("accuracy"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, save and reload four churn models, score every subscriber with each, and flag the best model.

    The best model is the one whose confusion matrix on the 35% test set maximises ``scorer``.
    """
    labelled_df = with_label(read_table(spark, data_dir, "subscribers")).drop("churn")
    split_df = materialize(
        train_test_split(
            labelled_df, ["subscriber_id"], Fraction(35, 100), round_up=True, seed=seed
        )
    )
    train_df = split_df.where(col("split_name") == "train")
    if train_df.isEmpty():
        return create_small_dataframe(spark, [], _SCORES_SCHEMA)
    outputs = Outputs(spark, output_dir)
    unlabelled_df = split_df.drop("label")
    models = _train_models(train_df, seed)
    for name, model in models.items():
        outputs.save_model(f"churn_{name}", model)
    scores = materialize(score_subscribers(unlabelled_df, outputs.folder))
    _validate_reloaded_scores(
        scores,
        union_by_name(
            _score_with_model(name, model, unlabelled_df)
            for name, model in models.items()
        ),
    )

    # Force a sort-merge join: the planner underestimates the size of this three-column projection of a wide table
    # and would broadcast it regardless of its row count.
    labels_df = split_df.select("subscriber_id", "label", "split_name").hint("merge")
    scored = materialize(scores.join(labels_df, "subscriber_id"))
    test_df = scored.where(col("split_name") == "test")
    matrices = {
        name: compute_confusion_matrix(
            test_df.where(col("model_name") == name), "label", "prediction", [0, 1]
        )[1]
        for name in models
    }
    metrics_by_label = {
        name: {"precision": m.precision, "recall": m.recall, "f1": m.f1}
        for name, m in matrices.items()
    }
    best_model_name = max(MODEL_NAMES, key=lambda name: scorer(matrices[name]))
    outputs.report(
        "churn_models",
        {"best": best_model_name, "test_scores_by_label": metrics_by_label},
    )
    columns = [
        "model_name",
        "subscriber_id",
        "label",
        "split_name",
        "score",
        "prediction",
    ]
    return scored.select(
        *columns, (col("model_name") == best_model_name).alias("is_best")
    )


def score_subscribers(
    subscribers: DataFrame, model_dir: str, model_names: Iterable[str] = MODEL_NAMES
) -> DataFrame:
    """Score raw subscriber rows with the models in ``model_dir``, without refitting. No ``churn`` column is needed."""
    outputs = Outputs(subscribers.sparkSession, model_dir)
    return union_by_name(
        _score_with_model(
            name, outputs.load_model(f"churn_{name}", PipelineModel), subscribers
        )
        for name in model_names
    )


def _train_models(train_df: DataFrame, seed: int) -> dict[str, PipelineModel]:
    preprocessor = SubscriberFeatureEstimator().fit(train_df)
    features_df = materialize(
        preprocessor.transform(train_df).select("features", nominal("label", 2))
    )
    estimators = {
        "logistic": LogisticRegression(regParam=0.001),
        "svm": LinearSVC(regParam=0.01),
        "forest": RandomForestClassifier(numTrees=100, maxDepth=6, seed=seed),
        "boosting": GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.05, seed=seed),
    }
    classifiers = fit_concurrently(
        train_df.sparkSession,
        lambda name: estimators[name].fit(features_df),
        MODEL_NAMES,
    )
    return {
        name: PipelineModel([preprocessor, classifier])
        for name, classifier in classifiers.items()
    }


def _score_with_model(
    name: str, model: PipelineModel, subscribers: DataFrame
) -> DataFrame:
    """Score subscribers by churn probability, or by signed margin if the model does not output probabilities."""
    output_column, threshold = (
        ("probability", 0.5)
        if model.stages[-1].hasParam("probabilityCol")
        else ("rawPrediction", 0.0)
    )
    score = vector_to_array(col(output_column))[1]
    return model.transform(subscribers).select(
        lit(name).alias("model_name"),
        "subscriber_id",
        score.alias("score"),
        flag(score > threshold).alias("prediction"),
    )


def _validate_reloaded_scores(reloaded: DataFrame, original: DataFrame) -> None:
    joined = reloaded.join(
        original.withColumnRenamed("score", "original"), ["model_name", "subscriber_id"]
    )
    if mismatch := joined.where(F.abs(col("score") - col("original")) > 1e-9).first():
        raise IntegrityError(
            f"the saved {mismatch.model_name} model scores {mismatch.subscriber_id} differently"
        )
