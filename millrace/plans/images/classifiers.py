"""Multiclass tile classifiers trained with MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions import vectors
from millrace.functions.literals import array_literal
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.metrics import classification_report, compute_confusion_matrix
from millrace.operators.encoding import CategoryEncoder, nominal
from millrace.operators.frames import create_small_dataframe
from millrace.plans.images.folder import (
    TILE_SIZE,
    MAX_PIXEL_VALUE,
    is_in_inbox,
    is_labelled,
    is_readable,
    is_tile_sized,
    read_tiles,
)
from millrace.sources.formats import CSV
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from millrace.workspace import materialize


def image_softmax_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and validate a multinomial tile classifier, and write its inbox predictions as a CSV submission."""
    outputs = Outputs(spark, output_dir)
    incomplete = read_table(spark, data_dir, "image_files").where(
        is_tile_sized() & ~is_readable()
    )
    outputs.report("tiles_with_missing_pixels", incomplete.count())

    tiles = read_tiles(spark, data_dir).withColumn(
        "features", array_to_vector(col("pixels"))
    )
    train, labels = _index_labels(tiles.where(is_labelled("train")))
    if not labels:
        schema = "file_path string, label string, predicted_label string, probabilities array<double>"
        return create_small_dataframe(spark, [], schema)
    # MLlib standardises each pixel on the training set; regularisation applies on that scale.
    model = LogisticRegression(
        labelCol="class", family="multinomial", regParam=0.01, tol=1e-5
    ).fit(train)
    outputs.save_model("tile_classifier", model, labels=labels)

    predictions = model.transform(
        tiles.where(is_labelled("valid") | is_in_inbox())
    ).select(
        "file_path",
        when(~is_in_inbox(), col("label")).alias("label"),
        _predicted_label(labels),
        vector_to_array(col("probability")).alias("probabilities"),
    )
    predictions = materialize(predictions)
    _, validation_matrix = compute_confusion_matrix(
        predictions.where(~is_in_inbox()), "label", "predicted_label"
    )
    outputs.report("validation_accuracy", validation_matrix.accuracy)
    submission = (
        predictions.where(is_in_inbox())
        .select("file_path", "predicted_label")
        .toDF("id", "label")
    )
    outputs.publish("submission", submission, file_format=CSV)
    return predictions


def image_dense_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: Sequence[int] = (32,),
    tolerance: float = 1e-2,
    max_iterations: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a fully connected network on the tiles, and report its precision and recall on the test tiles.

    Training stops on convergence within ``tolerance``. The report records whether ``max_iterations`` was hit first.
    """
    centred_pixels = vectors.scale("pixels", 1 / MAX_PIXEL_VALUE, -0.5)
    tiles = read_tiles(spark, data_dir).withColumn(
        "features", array_to_vector(centred_pixels)
    )
    train, labels = _index_labels(tiles.where(is_labelled("train")))
    if not labels:
        return classification_report(tiles.limit(0), "label", "label")
    layers = [TILE_SIZE**2, *hidden, len(labels)]
    stopping_criteria = {"tol": tolerance, "maxIter": max_iterations}
    model = MultilayerPerceptronClassifier(
        labelCol="class", layers=layers, seed=seed, **stopping_criteria
    ).fit(train)
    outputs = Outputs(spark, output_dir)
    iterations = model.summary().totalIterations
    outputs.report(
        "network_training",
        {"iterations": iterations, "hit_limit": iterations >= max_iterations},
    )
    outputs.save_model("tile_network", model, labels=labels)
    predictions = model.transform(tiles.where(is_labelled("test"))).select(
        "label", _predicted_label(labels)
    )
    return classification_report(predictions, "label", "predicted_label")


def _index_labels(train: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of ``features`` and the label index as ``class``, plus the labels in index order."""
    encoder = CategoryEncoder.fit(train, ["label"])
    labels = encoder.categories["label"]
    return (
        train.withColumn("class", encoder.code("label")).select(
            "features", nominal("class", len(labels))
        ),
        labels,
    )


def _predicted_label(labels: list[str]) -> Column:
    return array_literal(labels, "string")[col("prediction").cast("int")].alias(
        "predicted_label"
    )
