from itertools import product
from unittest import mock

import numpy as np
import pytest

from millrace.models.networks.attention import attention_network, init_weights
from millrace.models.networks.convolution import (
    convolution_network,
    init_backbone,
    init_head,
)

RNG = np.random.default_rng(0)
SEQUENCES = np.array(
    [RNG.integers(6, size=length) for length in (3, 0, 9, 1, 3)], dtype=object
)


@pytest.mark.parametrize(
    ("network", "weights", "inputs"),
    [
        (attention_network, init_weights(RNG, 6, 3), SEQUENCES),
        (
            convolution_network,
            init_backbone(RNG) | init_head(RNG, 12, 3),
            RNG.normal(size=(5, 12, 12)),
        ),
    ],
)
def test_gradients_match_finite_differences(network, weights, inputs):
    weights = {
        name: values + RNG.normal(0, 0.1, values.shape)
        for name, values in weights.items()
    }
    grad_output = RNG.normal(0, 0.1, (5, 3))
    gradients = network(weights, inputs)[1](grad_output)
    for name, values in weights.items():
        delta = RNG.normal(0, 1e-7, values.shape)
        scores_plus, scores_minus = (
            network({**weights, name: values + sign * delta}, inputs)[0]
            for sign in (1, -1)
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            ((scores_plus - scores_minus) * grad_output).sum() / 2, rel=1e-4, abs=0
        ), name


def test_attention_network_batched_and_unbatched_scores_match():
    weights = init_weights(RNG, 6, 3)
    unbatched = [
        attention_network(weights, SEQUENCES[index : index + 1])[0]
        for index in range(len(SEQUENCES))
    ]
    assert np.vstack(unbatched) == pytest.approx(
        attention_network(weights, SEQUENCES)[0]
    )


def test_cnn_matches_reference_and_applies_relu_after_pooling():
    rng = np.random.default_rng(1)
    initial_weights = init_backbone(rng) | init_head(rng, 12, 3)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    images = rng.normal(size=(500, 12, 12))

    def conv_relu(feature_maps, layer):
        size = feature_maps.shape[1] - 2
        kernel = weights[layer].reshape(feature_maps.shape[-1], 3, 3, -1)
        terms = (
            feature_maps[:, y : y + size, x : x + size] @ kernel[:, y, x]
            for y, x in product(range(3), repeat=2)
        )
        return np.maximum(sum(terms) + weights[f"{layer}_bias"], 0)

    pooled = (
        conv_relu(images[..., None], "first")
        .reshape(500, 5, 2, 5, 2, -1)
        .max(axis=(2, 4))
    )
    expected = (
        conv_relu(pooled, "second").reshape(500, -1) @ weights["head"]
        + weights["head_bias"]
    )
    with mock.patch("numpy.maximum", wraps=np.maximum) as relu_spy:
        assert convolution_network(weights, images)[0] == pytest.approx(expected)
    assert max(call.args[0].size for call in relu_spy.call_args_list) == pooled.size
