"""A wildfire detector that is trained once, saved, and then used to score new files."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.numbers import flag
from millrace.models.metrics import compute_confusion_matrix
from millrace.operators.encoding import nominal
from millrace.operators.frames import create_small_dataframe
from millrace.plans.images.folder import (
    TILE_SIZE,
    fire_target,
    is_in_inbox,
    is_labelled,
    is_readable,
    read_valid_images,
    with_split_and_label,
    with_tensor,
)
from millrace.sources.outputs import Outputs
from millrace.workspace import materialize

# Below 0.5, because a missed fire costs more than a false alarm.
FIRE_THRESHOLD = 0.45


def train_fire_detector(files: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression model on resized, labelled images, and save it in ``model_dir``."""
    train = materialize(
        _extract_features(files).select("features", nominal("target", 2))
    )
    model = LogisticRegression(
        labelCol="target", family="binomial", regParam=0.01, tol=1e-5
    ).fit(train)
    Outputs(files.sparkSession, model_dir).save_model("fire_detector", model)


def detect_fire(files: DataFrame, model_dir: str) -> DataFrame:
    """Score the readable ``image_files`` rows with the detector saved in ``model_dir``."""
    model = Outputs(files.sparkSession, model_dir).load_model(
        "fire_detector", LogisticRegressionModel
    )
    fire_prob = vector_to_array(col("probability"))[1]
    scored = model.transform(_extract_features(files)).select(
        "file_path", "target", fire_prob.alias("probability")
    )
    return scored.withColumn("prediction", flag(col("probability") > FIRE_THRESHOLD))


def image_fire_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a wildfire detector, then load it to evaluate it on the test files and to score the inbox."""
    images = read_valid_images(spark, data_dir)
    train = images.where(is_labelled("train"))
    unseen = images.where(is_labelled("test") | is_in_inbox())
    if train.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "file_path string, target int, probability double, prediction int",
        )
    outputs = Outputs(spark, output_dir)
    train_fire_detector(train, outputs.folder)
    scored = outputs.publish("fire_scores", detect_fire(unseen, outputs.folder))
    _, test_matrix = compute_confusion_matrix(
        scored.dropna(subset="target"), "target", "prediction", [0, 1]
    )
    outputs.report("test_metrics", test_matrix.binary_summary())
    return scored


def _extract_features(files: DataFrame) -> DataFrame:
    """Build ``features`` and ``target`` for readable images. Training and scoring share this preprocessing."""
    images = with_split_and_label(files).where(is_readable())
    images_with_target = images.withColumn(
        "target", when(~is_in_inbox(), fire_target())
    )
    tensors = with_tensor(images_with_target, TILE_SIZE, ["file_path", "target"])
    return tensors.withColumn("features", array_to_vector(col("tensor")))
