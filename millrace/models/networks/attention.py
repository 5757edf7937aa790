"""A token sequence classifier: a recurrent layer with learned attention pooling over its hidden states."""

import numpy as np

from millrace.models.networks import Backward, Weights, init_dense_layer

EMBEDDING_SIZE = 5
STATE_SIZE = 9


def init_weights(
    rng: np.random.Generator, vocab_size: int, num_classes: int
) -> Weights:
    return {
        "embedding": rng.normal(size=(vocab_size, EMBEDDING_SIZE)),
        "recurrent": rng.normal(0, 0.5 * STATE_SIZE**-0.5, (STATE_SIZE, STATE_SIZE)),
        "attention": np.zeros(STATE_SIZE),
        **init_dense_layer(rng, "input", EMBEDDING_SIZE, STATE_SIZE),
        **init_dense_layer(rng, "head", STATE_SIZE, num_classes),
    }


def attention_network(
    weights: Weights, sequences: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Run the forward pass on variable-length sequences without padding. An empty sequence yields only the bias."""
    # Pack tokens by time step, longest sequence first, so each step's sequences are a prefix of the previous step's.
    lengths = np.array([len(sequence) for sequence in sequences])
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    time_steps = np.arange(len(seq_ids)) - (np.cumsum(lengths) - lengths)[seq_ids]
    packed_order = np.lexsort((seq_ids, -lengths[seq_ids], time_steps))
    tokens, seq_ids = (
        np.concatenate(list(sequences))[packed_order],
        seq_ids[packed_order],
    )
    batch_sizes = np.bincount(time_steps)
    offsets = np.cumsum(batch_sizes) - batch_sizes
    step_slices = [
        (slice(current, current + batch_size), slice(previous, previous + batch_size))
        for current, previous, batch_size in zip(offsets[1:], offsets, batch_sizes[1:])
    ]

    vocab_proj = weights["embedding"] @ weights["input"] + weights["input_bias"]
    input_proj = vocab_proj[tokens]
    states = np.tanh(input_proj)
    for current, previous in step_slices:
        states[current] = np.tanh(
            input_proj[current] + states[previous] @ weights["recurrent"]
        )
    exp_scores = np.exp(states @ weights["attention"])
    attn_weights = (exp_scores / np.bincount(seq_ids, exp_scores)[seq_ids])[:, None]
    context = _sum_by(seq_ids, attn_weights * states, len(lengths))

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_context = (grad_logits @ weights["head"].T)[seq_ids]
        grad_attn_scores = attn_weights * (
            (states - context[seq_ids]) * grad_context
        ).sum(axis=1, keepdims=True)
        tanh_deriv = 1 - states**2
        previous_states = np.zeros_like(states)
        grad_proj = (
            attn_weights * grad_context + grad_attn_scores * weights["attention"]
        ) * tanh_deriv
        for current, previous in reversed(step_slices):
            # Clip to keep exploding gradients finite on very long sequences.
            grad_proj[previous] += (grad_proj[current] @ weights["recurrent"].T).clip(
                -1, 1
            ) * tanh_deriv[previous]
            previous_states[current] = states[previous]
        grad_vocab_proj = _sum_by(tokens, grad_proj, len(vocab_proj))
        return {
            "embedding": grad_vocab_proj @ weights["input"].T,
            "recurrent": previous_states.T @ grad_proj,
            "attention": (grad_attn_scores * states).sum(axis=0),
            "input": weights["embedding"].T @ grad_vocab_proj,
            "input_bias": grad_vocab_proj.sum(axis=0),
            "head": context.T @ grad_logits,
            "head_bias": grad_logits.sum(axis=0),
        }

    return context @ weights["head"] + weights["head_bias"], backward


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )
