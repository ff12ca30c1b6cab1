"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window). Both directions are computed in one loop,
the second over the reversed window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights.

    The rows of ``input`` and ``state`` are ordered as update gate, reset gate, candidate state.
    """
    shapes = {
        "input": (2, 3 * hidden_size, input_size + 1),
        "state": (2, 3 * hidden_size, hidden_size),
        "query": (2, 1, hidden_size),
        "output": (2, 1, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: w.astype(np.float32)
        for name, w in {**weights, "bias": np.zeros(1)}.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights,
    windows: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, ForwardCache]:
    """Return one logit per window and the cache for the backward pass.

    ``windows`` has shape (step, window, feature). Only steps where ``attention_mask`` is true are
    attended to.
    """
    seq_len, batch_size, input_size = windows.shape
    hidden_size = weights["state"].shape[-1]
    inputs = np.ones((seq_len, 2, input_size + 1, batch_size), windows.dtype)
    inputs[:, 0, :-1] = windows.swapaxes(1, 2)
    inputs[:, 1] = inputs[::-1, 0]
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), windows.dtype)
    activations = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step]
        state_proj = weights["state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        state_proj = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * state_proj)
        np.add(state, update * (candidate - state), out=states[step + 1])
        if training:
            activations.append((update, reset, state_proj, candidate))
    heads = np.concatenate([weights["query"], weights["output"]], axis=1) @ states[1:]
    scores, step_logits = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
    scores = np.where(attention_mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling per-step logits equals projecting the pooled states.
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(inputs, activations, states, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and the input windows."""
    inputs, activations, states, attention, step_logits = cache
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    d_step_logits, d_scores = (
        np.stack([d, d[::-1]], axis=1)[:, :, None] for d in (d_step_logits, d_scores)
    )
    d_states = weights["output"].mT * d_step_logits + weights["query"].mT * d_scores
    d_input_proj, d_state_proj, d_state = [], [], 0
    for step in reversed(range(len(activations))):
        update, reset, state_proj, candidate = activations[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    gradients = {
        "input": (d_input_proj @ inputs.mT).sum(axis=0),
        "state": (d_state_proj @ states[:-1].mT).sum(axis=0),
        "query": (d_scores @ states[1:].mT).sum(axis=0),
        "output": (d_step_logits @ states[1:].mT).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, (d_inputs[:, 0, :-1] + d_inputs[::-1, 1, :-1]).swapaxes(1, 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate * self._means[name] / (self._squares[name] ** 0.5 + 1e-8)
            )
