"""Small neural networks, trained in parallel across executors.

A network is a function that takes weights and a batch of inputs and returns the logits and a backward function.
The backward function maps the loss gradient w.r.t. the logits to the gradient w.r.t. each weight.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], Weights]
Network = Callable[[Weights, np.ndarray], tuple[np.ndarray, Backward]]


def init_dense_layer(
    rng: np.random.Generator, name: str, fan_in: int, fan_out: int
) -> Weights:
    return {
        name: rng.normal(0, fan_in**-0.5, (fan_in, fan_out)),
        f"{name}_bias": np.zeros(fan_out),
    }
