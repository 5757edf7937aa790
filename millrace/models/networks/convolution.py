"""A classifier for small greyscale images: two 3x3 convolutions with max pooling in between, and a linear head."""

from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.models.networks import Backward, Weights, init_dense_layer

CHANNELS = (8, 16)


def init_backbone(rng: np.random.Generator) -> Weights:
    return init_dense_layer(rng, "first", 9, CHANNELS[0]) | init_dense_layer(
        rng, "second", 9 * CHANNELS[0], CHANNELS[1]
    )


def init_head(rng: np.random.Generator, image_size: int, num_classes: int) -> Weights:
    """Initialise the linear head for square images. ``image_size`` must be even and at least 8."""
    return init_dense_layer(
        rng, "head", (image_size // 2 - 3) ** 2 * CHANNELS[1], num_classes
    )


def convolution_network(
    weights: Weights, pictures: np.ndarray
) -> tuple[np.ndarray, Backward]:
    # Feature maps are shaped (channel, row, column, batch), so operations run over long contiguous blocks of memory.
    batch_size = len(pictures)
    size = pictures.shape[1] // 2 - 1
    patches = _extract_patches(
        np.ascontiguousarray(pictures.transpose(1, 2, 0), dtype=float)[None]
    )
    conv1_patches = (
        patches.reshape(3, 3, size, 2, size, 2, batch_size)
        .transpose(0, 1, 3, 5, 2, 4, 6)
        .reshape(9, -1)
    )
    pool_windows = (weights["first"].T @ conv1_patches).reshape(
        -1, 4, size, size, batch_size
    )
    # Bias addition and ReLU are monotonic, so they can be applied after max pooling.
    window_max = pool_windows.max(axis=1)
    pooled = np.maximum(window_max + weights["first_bias"][:, None, None, None], 0)
    conv2_patches = _extract_patches(pooled).reshape(9 * len(pooled), -1)
    conv2 = np.maximum(
        weights["second"].T @ conv2_patches + weights["second_bias"][:, None], 0
    )
    flat = conv2.reshape(len(conv2), -1, batch_size).T.reshape(batch_size, -1)

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_flat = (grad_logits @ weights["head"].T).reshape(
            batch_size, -1, len(conv2)
        )
        grad_conv2 = grad_flat.T.reshape(conv2.shape) * (conv2 > 0)
        grad_patches = (weights["second"] @ grad_conv2).reshape(
            -1, 3, 3, size - 2, size - 2, batch_size
        )
        grad_pooled = np.zeros_like(pooled)
        for dy, dx in product(range(3), repeat=2):
            grad_pooled[:, dy : dy + size - 2, dx : dx + size - 2] += grad_patches[
                :, dy, dx
            ]
        grad_pooled *= pooled > 0
        grad_windows = (pool_windows == window_max[:, None]) * grad_pooled[:, None]
        return {
            "head": flat.T @ grad_logits,
            "head_bias": grad_logits.sum(axis=0),
            "second": conv2_patches @ grad_conv2.T,
            "second_bias": grad_conv2.sum(axis=1),
            "first": conv1_patches @ grad_windows.reshape(len(pool_windows), -1).T,
            "first_bias": grad_windows.sum(axis=(1, 2, 3, 4)),
        }

    return flat @ weights["head"] + weights["head_bias"], backward


def _extract_patches(feature_maps: np.ndarray) -> np.ndarray:
    """Return a view of the 3x3 patch around each interior position, shaped (channel, dy, dx, row, column, batch)."""
    return sliding_window_view(feature_maps, (3, 3), axis=(1, 2)).transpose(
        0, 4, 5, 1, 2, 3
    )
