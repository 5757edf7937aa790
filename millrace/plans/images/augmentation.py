"""Generate a randomly augmented copy of every training image for each epoch."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, sequence

from millrace.functions.randomness import DEFAULT_SEED, uniform
from millrace.operators.batches import with_arrays
from millrace.operators.frames import repartition_small_scan
from millrace.plans.images.folder import (
    IMAGE_COLUMNS,
    MAX_PIXEL_VALUE,
    is_labelled,
    read_valid_images,
)
from millrace.plans.images.pixels import warp_images

# The (min, max) sampling range of each parameter. Angles are in degrees, shifts in fractions of the width or height.
AUGMENTATION_RANGES = {
    "angle": (-10, 10),
    "shear": (-0.1, 0.1),
    "shift_x": (-0.1, 0.1),
    "shift_y": (-0.1, 0.1),
    "zoom_x": (0.9, 1.1),
    "zoom_y": (0.9, 1.1),
    "brightness": (0.8, 1.2),
}

_PIXELS_PER_BATCH = 1 << 18


def image_augmented_set(
    spark: SparkSession, data_dir: str, epochs: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rotate, shear, shift, zoom and vary the brightness of each training image once per epoch, and scale to [-1, 1].

    The sampled parameters depend only on the seed, file path and epoch, and are included in the output.
    """
    images = repartition_small_scan(
        read_valid_images(spark, data_dir).where(is_labelled("train"))
    )
    draws = {
        name: low + (high - low) * uniform(seed, name, "file_path", "epoch")
        for name, (low, high) in AUGMENTATION_RANGES.items()
    }
    copies = images.withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    ).withColumns(draws)
    keep_cols = ["file_path", "epoch", "label", "width", "height", *AUGMENTATION_RANGES]
    return with_arrays(
        copies,
        _build_tensors,
        [*IMAGE_COLUMNS, array(*AUGMENTATION_RANGES)],
        "tensor array<float>",
        keep_cols,
    )


def _build_tensors(
    widths: np.ndarray, heights: np.ndarray, pixels: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    tensors = np.empty(len(pixels), object)
    shapes, shape_ids = np.unique(
        np.column_stack([heights, widths]), axis=0, return_inverse=True
    )
    for shape_id, shape in enumerate(shapes):
        indices = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(_PIXELS_PER_BATCH // shape.prod(), 1)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            *affine_params, brightness = draws[batch].T[:, :, None, None]
            images = np.clip(
                brightness
                * warp_images(
                    np.stack(pixels[batch]).reshape(-1, *shape), *affine_params
                ),
                0,
                MAX_PIXEL_VALUE,
            )
            tensors[batch] = np.fromiter(
                (2 * images / MAX_PIXEL_VALUE - 1).reshape(len(batch), -1), object
            )
    return tensors
