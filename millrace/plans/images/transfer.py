"""Convolutional wildfire detectors trained on augmented images: one from scratch, one from a pretrained backbone."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.numbers import flag
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.metrics import compute_confusion_matrix, roc_auc
from millrace.models.networks import Weights
from millrace.models.networks.convolution import (
    convolution_network,
    init_backbone,
    init_head,
)
from millrace.models.networks.training import Trainer, chances
from millrace.operators.batches import Blocks, with_arrays
from millrace.operators.encoding import CategoryEncoder
from millrace.operators.frames import create_small_dataframe
from millrace.plans.images.folder import (
    TILE_SIZE,
    fire_target,
    is_readable,
    read_valid_images,
    with_tensor,
)
from millrace.plans.images.pixels import augmented
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from millrace.workspace import materialize

_METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


def image_augmented_transfer_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backbone_dir: str | None = None,
    epochs: int = 12,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a small convolutional network, fine-tune a pretrained one, and compare them on the test images.

    The pretrained backbone is loaded from an earlier run's output in ``backbone_dir``. If that is omitted, a backbone
    is first pretrained to classify land types on the non-fire training images.
    """
    outputs = Outputs(spark, output_dir)
    rng = np.random.default_rng(seed)
    labelled = (
        read_valid_images(spark, data_dir)
        .where(col("label").isNotNull())
        .withColumn("target", fire_target())
    )
    tensors = with_tensor(
        labelled, TILE_SIZE, ["file_path", "split_name", "label", "target"]
    )
    images = materialize(tensors)
    train, valid, test = (
        images.where(col("split_name") == split) for split in ("train", "valid", "test")
    )
    trainer = _build_trainer(epochs, seed)

    if backbone_dir:
        backbone = {
            name: np.array(values)
            for name, values in Outputs(spark, backbone_dir).load("backbone").items()
        }
    else:
        backbone = _pretrain(train.where(col("target") == 0), "file_path", trainer, rng)
    outputs.save("backbone", backbone)

    models, history = {}, {}
    with _build_training_blocks(
        train, col("target")
    ) as train_blocks, _build_training_blocks(valid, col("target")) as valid_blocks:
        initial_weights = init_backbone(rng) | init_head(rng, TILE_SIZE, 2)
        models["baseline"], history["baseline"] = trainer.fit(
            initial_weights, train_blocks, valid_blocks
        )
        # Freeze the backbone during warm-up, so the randomly initialised head doesn't degrade the pretrained weights.
        warm_up_trainer = replace(
            trainer, epochs=max(epochs // 3, 1), frozen=tuple(backbone)
        )
        warm_up_weights, history["warm_up"] = warm_up_trainer.fit(
            initial_weights | backbone, train_blocks
        )
        fine_tune_trainer = replace(trainer, learning_rate=trainer.learning_rate / 2)
        models["transfer"], history["fine_tune"] = fine_tune_trainer.fit(
            warm_up_weights, train_blocks, valid_blocks
        )
    outputs.save("networks", models)
    outputs.save("training_history", history)
    return create_small_dataframe(
        spark,
        (
            (name, *_compute_test_metrics(test, weights))
            for name, weights in models.items()
        ),
        "model_name string, test_count bigint, roc_auc double, accuracy double, precision_value double, "
        "recall double, f1 double",
    )


def image_pretrained_transfer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 12,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pretrain a backbone on a separate scene dataset, and compare fine-tuning it with training from scratch."""
    outputs = Outputs(spark, output_dir)
    scenes = read_table(spark, data_dir, "pretrain_pictures").where(
        is_readable() & col("label").isNotNull()
    )
    tensors = materialize(with_tensor(scenes, TILE_SIZE, ["picture_id", "label"]))
    outputs.save(
        "backbone",
        _pretrain(
            tensors,
            "picture_id",
            _build_trainer(epochs, seed),
            np.random.default_rng(seed),
        ),
    )
    return image_augmented_transfer_training(
        spark, data_dir, outputs.folder, outputs.folder, epochs, seed
    )


def _build_trainer(epochs: int, seed: int) -> Trainer:
    return Trainer(
        convolution_network, epochs, learning_rate=0.005, augment=augmented, seed=seed
    )


def _pretrain(
    images: DataFrame, key_col: str, trainer: Trainer, rng: np.random.Generator
) -> Weights:
    encoder = CategoryEncoder.fit(images, ["label"])
    backbone = init_backbone(rng)
    with _build_training_blocks(images, encoder.code("label"), key_col) as blocks:
        weights, _ = trainer.fit(
            backbone | init_head(rng, TILE_SIZE, len(encoder.categories["label"])),
            blocks,
        )
    return {name: weights[name] for name in backbone}


def _to_network_input(tensors: np.ndarray) -> np.ndarray:
    return (2 * tensors - 1).reshape(-1, TILE_SIZE, TILE_SIZE)


def _build_training_blocks(
    images: DataFrame, label: Column, key_col: str = "file_path"
) -> Blocks:
    examples = images.select(key_col, "tensor", label.alias("label"))
    return Blocks(
        examples,
        lambda tensors, labels: (_to_network_input(tensors), labels),
        rows_per_task=1000,
        key=key_col,
    )


def _compute_test_metrics(test: DataFrame, weights: Weights) -> tuple:
    def predict_fire_probability(tensors: np.ndarray) -> np.ndarray:
        return chances(convolution_network, weights, _to_network_input(tensors))[:, 1]

    scored = materialize(
        with_arrays(
            test, predict_fire_probability, ["tensor"], "probability double", ["target"]
        )
    )
    predictions = scored.withColumn("prediction", flag(col("probability") > 0.5))
    _, matrix = compute_confusion_matrix(predictions, "target", "prediction", [0, 1])
    summary = matrix.binary_summary()
    return (
        matrix.support.sum(),
        roc_auc(scored, "probability", "target"),
        *(summary[name] for name in _METRIC_NAMES),
    )
