"""Per-task NumPy routines for a ReLU regression network: the forward pass and one epoch of Adam updates.

Weights and biases are stored in one flat vector so that task results can be averaged directly. NumPy call overhead
dominates the step time of a small network, so several replicas can be stacked on a leading axis and updated together.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

# Keeps the running moments of inactive units from decaying into slow subnormal numbers.
_GRADIENT_FLOOR = 1e-15
_SCORING_ROWS = 8192


class Replica(NamedTuple):
    """A partition's inputs and targets, its training row indices in ``order``, and its random generator for dropout."""

    x: np.ndarray
    y: np.ndarray
    order: np.ndarray
    random: np.random.Generator


def layers(
    flat: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each layer's weight matrix and bias as views of the flat parameter vector."""
    start = 0
    for fan_in, fan_out in pairwise(widths):
        end = start + (fan_in + 1) * fan_out
        block = flat[..., start:end].reshape(*flat.shape[:-1], fan_in + 1, fan_out)
        start = end
        yield block[..., :-1, :], block[..., -1:, :]


def initialize_state(widths: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Return a three-row state: Glorot-initialised parameters, and Adam's two running moments set to zero."""
    state = np.zeros(
        (3, sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths))),
        np.float32,
    )
    for weights, _ in layers(state[0], widths):
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(weights.shape))
    return state


def forward(flat: np.ndarray, widths: Sequence[int], x: np.ndarray) -> np.ndarray:
    """Return the network's output for each row of ``x``."""
    *hidden, (weights, bias) = layers(flat, widths)
    for hidden_weights, hidden_bias in hidden:
        x = np.maximum(x @ hidden_weights + hidden_bias, 0)
    return (x @ weights + bias)[:, 0]


def squared_error(
    flat: np.ndarray, widths: Sequence[int], x: np.ndarray, y: np.ndarray
) -> float:
    """Return the sum of squared errors, computed in batches to limit activation memory."""
    slices = (
        slice(start, start + _SCORING_ROWS) for start in range(0, len(y), _SCORING_ROWS)
    )
    return sum(
        np.square(forward(flat, widths, x[rows]) - y[rows], dtype=float).sum()
        for rows in slices
    )


def loss_gradient(
    flat: np.ndarray,
    widths: Sequence[int],
    x: np.ndarray,
    y: np.ndarray,
    dropout: float,
    *randoms: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's mean squared error and its gradient. Each stacked replica has its own batch and generator."""
    network = list(layers(flat, widths))
    gradient = np.empty_like(flat)
    activations = [x]
    dropout_scale = 1 / (1 - dropout)
    for weights, bias in network[:-1]:
        activation = activations[-1] @ weights
        activation += bias
        # np.maximum uses SIMD instructions for two arrays, but not for an array and a scalar.
        np.maximum(
            activation,
            np.zeros(activation.shape[-2:], activation.dtype),
            out=activation,
        )
        if dropout:
            for replica_activation, rng in zip(
                activation.reshape(-1, *activation.shape[-2:]), randoms, strict=True
            ):
                replica_activation *= (
                    rng.random(replica_activation.shape, np.float32) >= dropout
                )
            activation *= dropout_scale
        activations.append(activation)
    error = activations[-1] @ network[-1][0] + network[-1][1] - y[..., None]

    delta = 2 * error / y.shape[-1]
    stages = list(zip(network, layers(gradient, widths), activations))
    for (weights, _), (weight_grad, bias_grad), activation in reversed(stages):
        np.matmul(activation.mT, delta, out=weight_grad)
        bias_grad[:] = delta.sum(axis=-2, keepdims=True)
        if activation is not x:
            delta = delta * weights.mT if weights.shape[-1] == 1 else delta @ weights.mT
            delta *= (activation > 0).view(np.uint8)
            if dropout:
                delta *= dropout_scale
    return np.square(error[..., 0]).mean(axis=-1), gradient


def run_epoch(
    state: np.ndarray,
    steps: float,
    widths: Sequence[int],
    replicas: Sequence[Replica],
    *,
    learning_rate: float,
    batch_size: int,
    dropout: float,
) -> list[tuple[np.ndarray, float, float]]:
    """Train each replica for one epoch and return its new state, step count and summed loss.

    Training resumes from ``state`` after ``steps`` steps. Replicas are updated together while all have full batches.
    The results are identical to training each one separately.
    """
    states = np.repeat(state[:, None], len(replicas), axis=1)
    total_losses = np.zeros(len(replicas))

    def train_replicas(selected: slice, rows: slice, steps: float) -> float:
        x = np.stack([replica.x[replica.order[rows]] for replica in replicas[selected]])
        y = np.stack([replica.y[replica.order[rows]] for replica in replicas[selected]])
        (flat, mean, mean_sq), randoms = states[:, selected], [
            replica.random for replica in replicas[selected]
        ]
        for start in range(0, y.shape[1], batch_size):
            batch = slice(start, min(start + batch_size, y.shape[1]))
            steps = steps + 1
            loss, gradient = loss_gradient(
                flat, widths, x[:, batch], y[:, batch], dropout, *randoms
            )
            total_losses[selected] += loss.astype(float) * (batch.stop - start)
            step_size = (
                learning_rate
                * (1 - SQUARE_DECAY**steps) ** 0.5
                / (1 - MEAN_DECAY**steps)
            )
            _adam_step(flat, mean, mean_sq, gradient, step_size)
        return steps

    n_stacked_rows = (
        min(len(replica.order) for replica in replicas) // batch_size * batch_size
    )
    steps = train_replicas(slice(None), slice(n_stacked_rows), steps)
    final_steps = [
        train_replicas(slice(i, i + 1), slice(n_stacked_rows, None), steps)
        for i in range(len(replicas))
    ]
    return list(zip(states.swapaxes(0, 1), final_steps, total_losses.tolist()))


def _adam_step(
    flat: np.ndarray,
    mean: np.ndarray,
    mean_sq: np.ndarray,
    gradient: np.ndarray,
    step_size: float,
) -> None:
    """Update the parameters and their running moments in place. ``gradient`` is overwritten as a scratch buffer."""
    gradient += _GRADIENT_FLOOR
    update = gradient - mean
    update *= 1 - MEAN_DECAY
    mean += update
    np.multiply(gradient, gradient, out=update)
    update -= mean_sq
    update *= 1 - SQUARE_DECAY
    mean_sq += update
    denominator = np.sqrt(mean_sq, out=gradient)
    denominator += EPSILON
    np.multiply(mean, step_size, out=update)
    update /= denominator
    flat -= update
