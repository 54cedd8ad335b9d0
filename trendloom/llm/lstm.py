"""A small bidirectional LSTM in numpy that outputs one logit per sequence item.

Sequences are packed into a batch, longest first and without padding, so time and memory are linear
in the number of items. Both directions have the same timesteps and run in one loop, stacked along
a leading axis of size two.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trendloom.llm.texts import sizes_to_offsets

Weights = dict[str, np.ndarray]

DIRECTIONS = np.arange(2)[:, None]


class Sequences(NamedTuple):
    """A batch of sequences, stored as concatenated feature vectors and sequence lengths."""

    features: np.ndarray
    lengths: np.ndarray


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, cached for backpropagation."""

    order: np.ndarray
    steps: list[tuple]
    states: np.ndarray


def init_weights(
    input_dim: int, rng: np.random.Generator, embed_dim: int = 32, hidden_dim: int = 16
) -> Weights:
    """Initialise random weights. The gate order is input, forget, output and cell candidate."""
    weights = {
        "embed": rng.normal(0, 0.05, (input_dim, embed_dim)),
        "input": rng.normal(0, embed_dim**-0.5, (2, embed_dim, 4 * hidden_dim)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_dim**-0.5, (2, hidden_dim, 4 * hidden_dim)
        ),
        "bias": np.tile(np.repeat([0, 1, 0, 0], hidden_dim), (2, 1, 1)),
        "output": rng.normal(0, hidden_dim**-0.5, (2, hidden_dim, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Project each item's features independently to a low-dimensional LSTM input embedding."""
    return np.tanh(features @ weights["embed"])


def compute_logits(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a logit for each embedded item, using its whole sequence as context."""
    return _project_output(
        weights, _forward(weights, embeddings, lengths, keep_steps=False)
    )


def gradients(weights: Weights, sequences: Sequences, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean logistic loss by backpropagation through time."""
    embeddings = embed(weights, sequences.features)
    order, steps, states = cache = _forward(
        weights, embeddings, sequences.lengths, keep_steps=True
    )
    d_logits = ((_sigmoid(_project_output(weights, cache)) - labels) / len(labels))[
        :, None
    ]
    d_states = (d_logits * weights["output"].mT)[DIRECTIONS, order]
    d_gates = np.empty((*order.shape, weights["bias"].shape[-1]), states.dtype)
    prev_states = np.empty_like(states)
    d_state_next, d_cell_next = np.zeros(
        (2, 2, len(sequences.lengths), states.shape[-1])
    )
    for (
        rows,
        prev_state,
        prev_cell,
        (in_gate, forget_gate, out_gate),
        candidate,
        tanh_cell,
    ) in steps[::-1]:
        active = np.s_[:, : rows.stop - rows.start]
        d_state = d_states[:, rows] + d_state_next[active]
        d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_cell_next[active]
        gate_grads = [
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_state * tanh_cell * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        ]
        d_gates[:, rows], prev_states[:, rows] = (
            np.concatenate(gate_grads, axis=2),
            prev_state,
        )
        d_state_next[active] = d_gates[:, rows] @ weights["recurrent"].mT
        d_cell_next[active] = d_cell * forget_gate

    d_embeddings = np.empty((2, *embeddings.shape), states.dtype)
    d_embeddings[DIRECTIONS, order] = d_gates @ weights["input"].mT
    return {
        "embed": sequences.features.T
        @ (d_embeddings.sum(axis=0) * (1 - embeddings**2)),
        "input": embeddings[order].mT @ d_gates,
        "recurrent": prev_states.mT @ d_gates,
        "bias": d_gates.sum(axis=1, keepdims=True),
        "output": states.mT @ d_logits,
    }


def fit(
    weights: Weights,
    batches: Iterable[tuple[Sequences, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> Weights:
    """Train ``weights`` in place with Adam, decaying the learning rate to zero over ``steps``."""
    exp_avg = dict.fromkeys(weights, 0)
    exp_avg_sq = dict.fromkeys(weights, 0)
    for step, (sequences, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradients(weights, sequences, labels).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-4)
            )
    return weights


def _forward(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray, keep_steps: bool
) -> _ForwardCache:
    order, step_bounds = _order_by_timestep(lengths)
    inputs = embeddings[order] @ weights["input"] + weights["bias"]
    dim = inputs.shape[-1] // 4
    states = np.empty((2, len(embeddings), dim), inputs.dtype)
    steps = []
    state, cell = np.zeros((2, 2, len(lengths), dim), inputs.dtype)
    for start, stop in pairwise(step_bounds.tolist()):
        rows = slice(start, stop)
        prev_state = state[:, : stop - start]
        prev_cell = cell[:, : stop - start]
        gate_inputs = inputs[:, rows] + prev_state @ weights["recurrent"]
        activations = _sigmoid(gate_inputs[..., :-dim])
        candidate = np.tanh(gate_inputs[..., -dim:])
        gates = (
            activations[..., :dim],
            activations[..., dim:-dim],
            activations[..., -dim:],
        )
        cell = gates[0] * candidate + gates[1] * prev_cell
        tanh_cell = np.tanh(cell)
        state = states[DIRECTIONS, order[:, rows]] = gates[2] * tanh_cell
        if keep_steps:
            steps.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
    return _ForwardCache(order, steps, states)


def _order_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the time-major item order for each direction, and the offsets of the timesteps."""
    bounds = sizes_to_offsets(lengths)
    sequence_length = np.repeat(lengths, lengths)
    position = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    forward_order = np.lexsort((-sequence_length, position))
    backward_order = forward_order + (sequence_length - 1 - 2 * position)[forward_order]
    return np.stack([forward_order, backward_order]), sizes_to_offsets(
        np.bincount(position)
    )


def _project_output(weights: Weights, cache: _ForwardCache) -> np.ndarray:
    return (cache.states @ weights["output"]).sum(axis=0)[:, 0]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
