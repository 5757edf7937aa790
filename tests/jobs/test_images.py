import struct
from itertools import product

import numpy as np
import pandas as pd
import pytest

from millrace.functions.randomness import choice
from millrace.plans import images
from millrace.plans.images.augmentation import AUGMENTATION_RANGES
from millrace.plans.images.fire import detect_fire
from millrace.plans.images.pixels import augmented
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from tests import awkward
from tests.support import assert_same_rows, pairwise_auc, run_sql, collect_tuples


def load_tile_pixels(data_dir):
    is_tile = "width = 12 AND height = 12 AND list_count(pixels) = 144"
    sql = (
        f"SELECT file_path, pixels FROM image_files WHERE {is_tile} ORDER BY file_path"
    )
    paths, pixels = zip(*run_sql(data_dir, sql)[1])
    return list(paths), np.array(pixels, dtype=float)


def test_tensors_match_bilinear_resize(spark, awkward_dir):
    def resize_rows(image):
        source_coords = (np.arange(32) + 0.5) * image.shape[1] / 32 - 0.5
        return np.array(
            [
                np.interp(source_coords, np.arange(image.shape[1]), pixel_row)
                for pixel_row in image
            ]
        )

    images_by_path = {path: fields for path, *fields in awkward.image_files()}
    rows = images.image_tensor_prepare(spark, awkward_dir).collect()
    paths = {row.file_path for row in rows}
    assert {"train/forest/wide.png", "test/wildfire/large.png"} <= paths
    assert (
        not {
            "train/stray.png",
            "train/forest/hole.png",
            "train/forest/line.png",
            "train/forest/deep/a.png",
        }
        & paths
    )
    for row in rows:
        width, height, pixels = images_by_path[row.file_path]
        expected = (
            resize_rows(resize_rows(np.reshape(pixels, (height, width))).T).T / 255
        )
        assert np.allclose(
            row.tensor, expected.ravel(), rtol=0, atol=1e-7
        ) and row.target == (row.label == "wildfire")


def test_fire_detector_meets_auc_threshold_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    scored_df = images.image_fire_detector(spark, medium_dir, str(tmp_path))
    assert (
        pairwise_auc(scored_df.dropna().select("probability", "target").collect())
        >= 0.8
    )
    inbox_df = read_table(spark, medium_dir, "image_files").where(
        "file_path LIKE 'inbox/%'"
    )
    assert_same_rows(
        collect_tuples(detect_fire(inbox_df, str(tmp_path))),
        collect_tuples(scored_df.where("target IS NULL")),
    )
    assert (
        np.sum(Outputs(spark, str(tmp_path)).load("test_metrics")["confusion_matrix"])
        == scored_df.dropna().count()
    )


def test_softmax_model_meets_accuracy_threshold_and_writes_submission(
    spark, medium_dir, tmp_path
):
    scored_pdf = images.image_softmax_submission(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    validation_pdf = scored_pdf[scored_pdf.label.notna()]
    inbox_pdf = scored_pdf[scored_pdf.label.isna()]
    assert (validation_pdf.label == validation_pdf.predicted_label).mean() >= 0.75
    probabilities = np.stack(scored_pdf.probabilities)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (
        np.unique(validation_pdf.label)[probabilities.argmax(axis=1)]
        == scored_pdf.predicted_label
    ).all()
    submission_pdf = pd.concat(
        pd.read_csv(file) for file in tmp_path.glob("submission/*/*.csv")
    )
    assert dict(zip(submission_pdf.id, submission_pdf.label)) == dict(
        zip(inbox_pdf.file_path, inbox_pdf.predicted_label)
    )


def test_all_five_reduced_models_meet_accuracy_threshold(spark, medium_dir, tmp_path):
    metrics_pdf = images.image_reduced_model_comparison(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert len(metrics_pdf) == 5 and (metrics_pdf.accuracy >= 0.65).all()
    assert set(Outputs(spark, str(tmp_path)).load("chosen_settings")) == set(
        metrics_pdf.model_name
    )


def test_baseline_and_pretrained_networks_meet_auc_threshold(spark, medium_dir):
    rows = images.image_pretrained_transfer(spark, medium_dir).collect()
    assert [row.model_name for row in rows] == ["baseline", "transfer"] and all(
        row.roc_auc >= 0.85 for row in rows
    )


def test_networks_trained_with_augmentation_meet_auc_threshold(
    spark, medium_dir, tmp_path
):
    rows = images.image_augmented_transfer_training(
        spark, medium_dir, str(tmp_path)
    ).collect()
    assert [row.model_name for row in rows] == ["baseline", "transfer"] and all(
        row.roc_auc >= 0.85 for row in rows
    )


def test_training_is_independent_of_partition_count_and_arrow_batch_size(
    spark, configure, awkward_dir, tmp_path
):
    def train_head_weights():
        images.image_augmented_transfer_training(
            spark, awkward_dir, str(tmp_path), epochs=2
        )
        return [
            weights["head"]
            for weights in Outputs(spark, str(tmp_path)).load("networks").values()
        ]

    expected_weights = train_head_weights()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    configure("spark.sql.shuffle.partitions", "3")
    assert np.allclose(expected_weights, train_head_weights())


def test_augmented_images_are_distinct_and_correlated_with_source():
    gradient = np.linspace(-0.8, 0.8, 144).reshape(1, 12, 12)
    augmented_images = augmented(
        gradient.repeat(50, axis=0), np.random.default_rng(0)
    ).reshape(50, -1)
    assert (
        np.abs(augmented_images).max() <= 1
        and len(np.unique(augmented_images, axis=0)) == 50
    )
    assert np.corrcoef(gradient.ravel(), augmented_images)[0].min() > 0.9


def load_labelled_tiles(data_dir, split):
    paths, pixels = load_tile_pixels(data_dir)
    indices = [
        index
        for index, path in enumerate(paths)
        if path.startswith(f"{split}/") and path.count("/") == 2
    ]
    return (
        np.array(paths)[indices],
        np.array([paths[index].split("/")[1] for index in indices]),
        pixels[indices],
    )


def test_kernel_naive_bayes_matches_brute_force_kde(spark, awkward_dir):
    _, train_labels, train_tiles = load_labelled_tiles(awkward_dir, "train")
    test_paths, test_labels, test_tiles = load_labelled_tiles(awkward_dir, "test")
    class_names = np.unique(train_labels)
    expected = []
    for path, label, tile in zip(test_paths.tolist(), test_labels.tolist(), test_tiles):
        kernels = np.exp(-0.5 * (train_tiles - tile) ** 2) / np.sqrt(2 * np.pi)
        densities = np.maximum(
            [kernels[train_labels == name].mean(axis=0) for name in class_names],
            np.finfo(float).tiny,
        )
        scores = np.log(densities).sum(axis=1) + np.log(
            [(train_labels == name).mean() for name in class_names]
        )
        expected.append(
            (path, label, str(class_names[scores.argmax()]), float(scores.max()))
        )
    assert_same_rows(
        collect_tuples(
            images.image_kernel_naive_bayes(spark, awkward_dir).drop("probability")
        ),
        expected,
    )


def test_dense_network_converges_and_meets_f1_threshold(spark, medium_dir, tmp_path):
    report_df = images.image_dense_network(spark, medium_dir, str(tmp_path))
    assert report_df.where("average_kind = 'micro'").first().f1 >= 0.8
    assert not Outputs(spark, str(tmp_path)).load("network_training")["hit_limit"]


def test_image_folder_is_decoded_to_greyscale(spark, tmp_path):
    # A 2x2 BMP, stored bottom-up in BGR order: blue and white in the bottom row, red and green in the top row.
    pixel_bytes = bytes([255, 0, 0, 255, 255, 255, 0, 0, 0, 0, 255, 0, 255, 0, 0, 0])
    bitmap = (
        struct.pack("<2sIIIIiiHH24x", b"BM", 70, 0, 54, 40, 2, 2, 1, 24) + pixel_bytes
    )
    image_dir = tmp_path / "my pictures" / "train" / "forest"
    image_dir.mkdir(parents=True)
    (image_dir / "_other").mkdir()
    valid_files = dict.fromkeys(
        ["a+b 100%,c.bmp", "_DSC0001.bmp", ".hidden.bmp", "_other/b.bmp"], bitmap
    )
    invalid_files = {"notes.txt": b"not a picture", "empty.png": b""}
    for name, content in (valid_files | invalid_files).items():
        (image_dir / name).write_bytes(content)
    assert_same_rows(
        collect_tuples(
            images.load_picture_folder(spark, str(tmp_path / "my pictures"))
        ),
        [
            *(
                (f"train/forest/{name}", 2, 2, [76, 150, 29, 255])
                for name in valid_files
            ),
            *((f"train/forest/{name}", None, None, None) for name in invalid_files),
        ],
    )


def test_augmented_images_match_their_sampled_parameters(spark, awkward_dir):
    pixels_by_path = {path: pixels for path, _, _, pixels in awkward.image_files()}
    rows = images.image_augmented_set(spark, awkward_dir, epochs=2).collect()
    assert (
        len({row.angle for row in rows})
        == len(rows)
        == 2 * len({row.file_path for row in rows})
    )
    assert all(
        low <= row[name] <= high
        for row in rows
        for name, (low, high) in AUGMENTATION_RANGES.items()
    )
    for row in [*rows[:6], *(row for row in rows if row.width != row.height)]:
        source, angle, shear = np.reshape(
            pixels_by_path[row.file_path], (row.height, -1)
        ), *np.radians([row.angle, row.shear])
        ys, xs = (np.arange(size) - (size - 1) / 2 for size in source.shape)
        for actual, (y, x) in zip(row.tensor, product(ys, xs), strict=True):
            u = (
                row.zoom_x * x
                - np.sin(shear) * row.zoom_y * y
                + row.shift_x * row.width
            )
            source_coord = complex(
                u, np.cos(shear) * row.zoom_y * y + row.shift_y * row.height
            ) * np.exp(1j * angle)
            intensity = np.interp(
                source_coord.imag,
                ys,
                [np.interp(source_coord.real, xs, pixel_row) for pixel_row in source],
            )
            assert actual == pytest.approx(
                min(intensity * row.brightness, 255) / 127.5 - 1, abs=1e-6
            )
