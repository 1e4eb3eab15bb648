"""A unidirectional LSTM in NumPy, over a batch of concatenated variable-length sequences."""

from typing import NamedTuple

import numpy as np


class _StepCache(NamedTuple):
    rows: np.ndarray
    joined: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize weights mapping [input, hidden state, bias] to the input/forget/output gates and cell candidate."""
    weights = rng.normal(
        0,
        (input_size + hidden_size) ** -0.5,
        (input_size + hidden_size + 1, 4 * hidden_size),
    ).astype(np.float32)
    weights[-1] = np.repeat([0, 1, 0, 0], hidden_size)
    return weights


def run_forward(
    weights: np.ndarray,
    inputs: np.ndarray,
    offsets: np.ndarray,
    reverse: bool,
    cache: list | None = None,
) -> np.ndarray:
    """Return the hidden state for every input row. Sequence j spans rows `offsets[j]:offsets[j + 1]`.

    Sequences are batched in descending length order, so each time step processes only those still active.
    If `cache` is given, the activations needed by `gradients` are appended to it.
    """
    hidden_size = weights.shape[1] // 4
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = offsets[1:][order] - 1 if reverse else offsets[:-1][order]
    states = np.empty((len(inputs), hidden_size), weights.dtype)
    state = cell = np.zeros((len(order), hidden_size), weights.dtype)
    ones = np.ones((len(order), 1), weights.dtype)
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        rows = start_rows[:num_active] + (-step if reverse else step)
        prev_cell = cell[:num_active]
        step_inputs = np.concatenate(
            [inputs[rows], state[:num_active], ones[:num_active]], axis=1
        )
        logits = step_inputs @ weights
        gates = sigmoid(logits[:, : 3 * hidden_size])
        candidate = np.tanh(logits[:, 3 * hidden_size :])
        cell = (
            gates[:, :hidden_size] * candidate
            + gates[:, hidden_size : 2 * hidden_size] * prev_cell
        )
        cell_tanh = np.tanh(cell)
        states[rows] = state = gates[:, 2 * hidden_size :] * cell_tanh
        if cache is not None:
            cache.append(
                _StepCache(rows, step_inputs, gates, candidate, prev_cell, cell_tanh)
            )
    return states


def gradients(
    weights: np.ndarray, cache: list[_StepCache], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden-state gradients through time and return the weight and input gradients."""
    hidden_size = weights.shape[1] // 4
    input_size = len(weights) - hidden_size - 1
    grad_weights = np.zeros_like(weights)
    grad_inputs = np.zeros((len(grad_states), input_size), weights.dtype)
    grad_state_next, grad_cell_next = np.zeros(
        (2, len(cache[0].rows) if cache else 0, hidden_size), weights.dtype
    )
    for rows, step_inputs, gates, candidate, prev_cell, cell_tanh in reversed(cache):
        num_active = len(rows)
        grad_state = grad_states[rows] + grad_state_next[:num_active]
        grad_cell = grad_cell_next[:num_active] + grad_state * gates[
            :, 2 * hidden_size :
        ] * (1 - cell_tanh**2)
        grad_gates = (
            np.concatenate(
                [grad_cell * candidate, grad_cell * prev_cell, grad_state * cell_tanh],
                axis=1,
            )
            * gates
            * (1 - gates)
        )
        grad_logits = np.concatenate(
            [grad_gates, grad_cell * gates[:, :hidden_size] * (1 - candidate**2)],
            axis=1,
        )
        grad_weights += step_inputs.T @ grad_logits
        grad_step_inputs = grad_logits @ weights.T
        grad_inputs[rows], grad_state_next[:num_active] = (
            grad_step_inputs[:, :input_size],
            grad_step_inputs[:, input_size:-1],
        )
        grad_cell_next[:num_active] = (
            grad_cell * gates[:, hidden_size : 2 * hidden_size]
        )
    return grad_weights, grad_inputs
