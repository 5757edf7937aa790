"""Load, audit and preprocess the image folder: labelled files in ``split/label/name``, new ones in ``inbox/name``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exists,
    isnull,
    lit,
    size,
    when,
)

from millrace.functions.numbers import flag
from millrace.operators.batches import with_arrays
from millrace.operators.frames import repartition_small_scan, union_by_name
from millrace.plans.images.pixels import for_each_size, resize_images, sharpness
from millrace.sources.outputs import Outputs
from millrace.sources.pictures import read_images
from millrace.sources.tables import read_table

IMAGE_COLUMNS = ("width", "height", "pixels")
TILE_SIZE = 12
MAX_PIXEL_VALUE = 255
FIRE_LABEL = "wildfire"
BLUR_THRESHOLD = 50


def with_split_and_label(files: DataFrame) -> DataFrame:
    """Add ``split_name`` and ``label`` from the path; only a path of exactly three segments has a label."""
    segments = F.split("file_path", "/")
    return files.withColumns(
        {"split_name": segments[0], "label": when(size(segments) == 3, segments[1])}
    )


def is_readable() -> Column:
    is_complete = size("pixels") == col("width").cast("bigint") * col("height")
    has_min_size = (col("width") >= 2) & (col("height") >= 2)
    return coalesce(has_min_size & is_complete & ~exists("pixels", isnull), lit(False))


def is_labelled(split: str) -> Column:
    """Match labelled files in ``split``. Filtering on the path lets predicate pushdown skip other splits."""
    return col("file_path").startswith(f"{split}/") & col("label").isNotNull()


def is_in_inbox() -> Column:
    return col("file_path").startswith("inbox/")


def fire_target() -> Column:
    """Return 1 for a wildfire, 0 for any other label, and null if unlabelled."""
    return (col("label") == FIRE_LABEL).cast("int")


def read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split_and_label(read_table(spark, data_dir, "image_files")).where(
        is_readable()
    )


def is_tile_sized() -> Column:
    return (col("width") == TILE_SIZE) & (col("height") == TILE_SIZE)


def read_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid images of the standard tile size, whose pixels can be compared element-wise."""
    return read_valid_images(spark, data_dir).where(is_tile_sized())


def with_tensor(images: DataFrame, side: int, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and a ``tensor`` of the pixels, resized and scaled to [0, 1]. Images must be readable."""
    preprocess = partial(
        for_each_size,
        lambda batch: resize_images(batch, side).reshape(len(batch), -1)
        / MAX_PIXEL_VALUE,
    )
    return with_arrays(
        repartition_small_scan(images),
        preprocess,
        IMAGE_COLUMNS,
        "tensor array<float>",
        keep_cols,
    )


def load_picture_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Decode a folder of PNG, JPEG, GIF or BMP files into the greyscale image table that the other jobs read."""
    return Outputs(spark, output_dir).publish("image_files", read_images(spark, folder))


def image_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and blurry files per split, label and size; unreadable files have a null width and height."""
    files = with_split_and_label(read_table(spark, data_dir, "image_files"))
    group_cols = ["split_name", "label", "width", "height"]
    readable = repartition_small_scan(files.where(is_readable()))
    sharpness_scores = with_arrays(
        readable,
        partial(for_each_size, sharpness),
        IMAGE_COLUMNS,
        "sharpness double",
        group_cols,
    )
    return (
        union_by_name(
            [
                sharpness_scores,
                files.where(~is_readable()).select("split_name", "label"),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("file_count"),
            F.sum(flag(col("sharpness") < BLUR_THRESHOLD)).alias("blurry_count"),
            avg("sharpness").alias("mean_sharpness"),
        )
    )


def image_tensor_prepare(
    spark: SparkSession, data_dir: str, side: int = 32
) -> DataFrame:
    """Convert labelled images to fixed-size, scaled tensors with a wildfire target, skipping unreadable files."""
    labelled = (
        read_valid_images(spark, data_dir)
        .where(col("label").isNotNull())
        .withColumn("target", fire_target())
    )
    return with_tensor(labelled, side, ["file_path", "split_name", "label", "target"])
