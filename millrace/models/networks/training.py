"""Data-parallel training with federated averaging (McMahan et al., 2017).

In each epoch, every block of rows starts from the shared weights and Adam moment estimates and trains on its local
mini-batches. Spark then averages both, weighted by row count. An epoch is a single pass with no shuffle of the rows.
When blocks are partitioned by key, the model depends only on the data and the seed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np

from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.networks import Network, Weights
from millrace.operators.batches import Blocks

_SCORING_BATCH_SIZE = 1024


def chances(network: Network, weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each input."""
    starts = range(0, len(inputs), _SCORING_BATCH_SIZE)
    return _softmax(
        np.vstack(
            [
                network(weights, inputs[start : start + _SCORING_BATCH_SIZE])[0]
                for start in starts
            ]
        )
    )


@dataclass(frozen=True)
class Trainer:
    """Minimises cross-entropy over blocks of (inputs, labels). Each mini-batch is a contiguous slice of rows."""

    network: Network
    epochs: int
    learning_rate: float
    batch_size: int = 32
    patience: int = 3
    frozen: Collection[str] = ()
    augment: Callable[[np.ndarray, np.random.Generator], np.ndarray] | None = None
    seed: int = DEFAULT_SEED

    def fit(
        self, weights: Weights, train: Blocks, validation: Blocks | None = None
    ) -> tuple[Weights, list[dict]]:
        """Return the trained weights and per-epoch losses. With validation data, return the best epoch's weights."""
        history = []
        best_weights = weights
        best_loss = np.inf
        best_epoch = 0
        # For each trainable parameter: its value and the moving averages of its gradient and squared gradient.
        state = {
            name: np.multiply.outer([1, 0, 0], w)
            for name, w in weights.items()
            if name not in self.frozen
        }
        steps = 0.0
        for epoch in range(1, self.epochs + 1):
            train_sums = train.total(
                partial(self._local_epoch, weights, state, steps, epoch)
            )
            if train_sums is None:
                break
            num_rows, train_loss, summed_steps, summed_state = train_sums
            state, steps = {
                name: entry / num_rows for name, entry in summed_state.items()
            }, summed_steps / num_rows
            weights = {**weights, **{name: entry[0] for name, entry in state.items()}}
            val_sums = validation and validation.total(
                lambda inputs, labels: self._loss(weights, inputs, labels)
            )
            val_loss = val_sums[1] / val_sums[0] if val_sums else None
            history.append(
                {
                    "epoch": epoch,
                    "train_loss": train_loss / num_rows,
                    "validation_loss": val_loss,
                }
            )
            if val_loss is None or val_loss < best_loss:
                best_weights = weights
                best_loss = val_loss
                best_epoch = epoch
            elif epoch - best_epoch >= self.patience:
                break
        return best_weights, history

    def _loss(
        self, weights: Weights, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[int, float]:
        return len(labels), _cross_entropy(
            chances(self.network, weights, inputs), labels
        )

    def _local_epoch(
        self,
        weights: Weights,
        state: Weights,
        steps: float,
        epoch: int,
        inputs: np.ndarray,
        labels: np.ndarray,
    ) -> tuple:
        rng = np.random.default_rng([self.seed, epoch, len(labels), int(labels.sum())])
        state, loss = {name: entry.copy() for name, entry in state.items()}, 0.0
        weights = {**weights, **{name: entry[0] for name, entry in state.items()}}
        for start in rng.permutation(range(0, len(labels), self.batch_size)):
            batch = inputs[start : start + self.batch_size]
            targets = labels[start : start + self.batch_size]
            logits, backward = self.network(
                weights, self.augment(batch, rng) if self.augment else batch
            )
            probs = _softmax(logits)
            loss = loss + _cross_entropy(probs, targets)
            steps = steps + 1
            gradients = backward(
                (probs - np.eye(logits.shape[1])[targets]) / len(targets)
            )
            for name, (param, first_moment, second_moment) in state.items():
                first_moment += 0.1 * (gradients[name] - first_moment)
                second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**steps)
                    / (np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-8)
                )
                param -= self.learning_rate * update
        return (
            len(labels),
            loss,
            steps * len(labels),
            {name: entry * len(labels) for name, entry in state.items()},
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _cross_entropy(probs: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(np.maximum(probs[np.arange(len(labels)), labels], 1e-15)).sum()
