"""NumPy operations on batches of greyscale images, shaped (batch, height, width)."""

from collections.abc import Callable

import numpy as np

# Augmentation limits for images scaled to [-1, 1].
MAX_ROTATION_DEGREES = 10
MAX_SHIFT = 0.1
MAX_ZOOM = 0.1
BRIGHTNESS_RANGE = (0.8, 1.2)
NOISE_STDDEV = 0.05


def for_each_size(
    compute: Callable[[np.ndarray], np.ndarray],
    widths: np.ndarray,
    heights: np.ndarray,
    pixels: np.ndarray,
) -> np.ndarray:
    """Batch images by shape, apply ``compute`` to each batch, and return the results in input order."""
    shapes, shape_ids = np.unique(
        np.column_stack([heights, widths]), axis=0, return_inverse=True
    )
    batches = (
        np.stack(pixels[shape_ids == shape_id]).reshape(-1, *shape)
        for shape_id, shape in enumerate(shapes)
    )
    results = np.concatenate([compute(batch.astype(float)) for batch in batches])
    return results[np.argsort(np.argsort(shape_ids, kind="stable"))]


def resize_images(pictures: np.ndarray, side: int) -> np.ndarray:
    """Resize images to ``side`` x ``side`` by bilinear interpolation between pixel centres."""

    def compute_weights(length: int) -> np.ndarray:
        source_coords = np.clip(
            (np.arange(side) + 0.5) * length / side - 0.5, 0, length - 1
        )
        return np.maximum(1 - np.abs(source_coords[:, None] - np.arange(length)), 0)

    return (
        compute_weights(pictures.shape[1])
        @ pictures
        @ compute_weights(pictures.shape[2]).T
    )


def sharpness(pictures: np.ndarray) -> np.ndarray:
    """Compute the variance of each image's Laplacian, using reflect padding at the edges."""
    padded = np.pad(pictures, ((0, 0), (1, 1), (1, 1)), mode="reflect")
    neighbour_sum = (
        padded[:, :-2, 1:-1]
        + padded[:, 2:, 1:-1]
        + padded[:, 1:-1, :-2]
        + padded[:, 1:-1, 2:]
    )
    laplacians = (neighbour_sum - 4 * pictures).reshape(len(pictures), -1)
    # Integer-valued sums keep a variance that is exactly at a threshold from being rounded below it.
    num_pixels = laplacians.shape[1]
    return (
        num_pixels * (laplacians**2).sum(axis=1) - laplacians.sum(axis=1) ** 2
    ) / num_pixels**2


def warp_images(
    pictures: np.ndarray,
    angle: np.ndarray,
    shear: np.ndarray,
    shift_x: np.ndarray,
    shift_y: np.ndarray,
    zoom_x: np.ndarray,
    zoom_y: np.ndarray,
) -> np.ndarray:
    """Zoom, shear, shift and rotate each image about its centre, using bilinear interpolation.

    The affine parameters are shaped (batch, 1, 1), with angles in degrees. Out-of-bounds pixels replicate the edge.
    """
    batch_size, height, width = pictures.shape
    angle = np.radians(angle)
    shear = np.radians(shear)
    x = np.arange(width) - (width - 1) / 2
    y = np.arange(height)[:, None] - (height - 1) / 2
    u = zoom_x * x - np.sin(shear) * zoom_y * y + shift_x * width
    v = np.cos(shear) * zoom_y * y + shift_y * height

    def get_index_and_offset(
        coords: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        clipped = np.clip(coords + (length - 1) / 2, 0, length - 1)
        lower_idx = np.minimum(clipped.astype(int), length - 2)
        return lower_idx, clipped - lower_idx

    left, dx = get_index_and_offset(u * np.cos(angle) - v * np.sin(angle), width)
    top, dy = get_index_and_offset(u * np.sin(angle) + v * np.cos(angle), height)
    image_idx = np.arange(batch_size)[:, None, None]
    upper, lower = (
        (1 - dx) * pictures[image_idx, row, left]
        + dx * pictures[image_idx, row, left + 1]
        for row in (top, top + 1)
    )
    return (1 - dy) * upper + dy * lower


def augmented(pictures: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Apply random rotation, zoom, shift, brightness and Gaussian noise to square images, with edge padding."""
    batch_size, side = pictures.shape[:2]

    def sample_uniform(limit: float) -> np.ndarray:
        return random.uniform(-limit, limit, (batch_size, 1, 1))

    # Coordinates are complex numbers, so one multiplication applies both rotation and zoom.
    centre = (side - 1) / 2
    coords = (np.arange(side)[:, None] - centre) + 1j * (np.arange(side) - centre)
    source_coords = (
        coords
        * (1 + sample_uniform(MAX_ZOOM))
        * np.exp(1j * np.radians(sample_uniform(MAX_ROTATION_DEGREES)))
    )
    rows, columns = (
        np.rint(axis_coords + centre + side * sample_uniform(MAX_SHIFT))
        .clip(0, side - 1)
        .astype(int)
        for axis_coords in (source_coords.real, source_coords.imag)
    )
    warped = pictures.take(
        (np.arange(batch_size)[:, None, None] * side + rows) * side + columns
    )
    brightness_adjusted = (warped + 1) * random.uniform(
        *BRIGHTNESS_RANGE, (batch_size, 1, 1)
    ) - 1
    return np.clip(
        brightness_adjusted + random.normal(0, NOISE_STDDEV, brightness_adjusted.shape),
        -1,
        1,
    )
