"""A small bidirectional gated recurrent network in NumPy, trained by backpropagation through time.

Arrays are laid out as (features, sequences), so every gate is one contiguous
block. Gates use a piecewise linear sigmoid and the candidate state x / (1 + |x|):
both cost a fraction of exponentials, which would dominate the run time.
"""

from __future__ import annotations

import numpy as np


class Adam:
    """The Adam update for a dictionary of arrays, changed in place.

    ``damping`` names arrays that stand still unless their gradients reach
    about that size; it keeps rare features from following noise.
    """

    def __init__(self, arrays: dict[str, np.ndarray], rate: float = 0.01, damping: dict[str, float] | None = None) -> None:
        self.arrays, self.rate, self.steps, self.damping = arrays, rate, 0, damping or {}
        self.mean = {k: np.zeros_like(v) for k, v in arrays.items()}
        self.square = {k: np.zeros_like(v) for k, v in arrays.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.arrays[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + self.damping.get(k, 1e-8))).astype(np.float32)


def run(recurrent: np.ndarray, inputs, steps: int, width: int, backwards: bool = False, keep: list | None = None) -> np.ndarray:
    """States (steps, hidden, width) of one direction.

    ``recurrent`` is (3 * hidden, hidden): update gate, reset gate, candidate.
    ``inputs(t, out)`` writes step t's input to the three into ``out``.
    ``keep`` gets what ``gradients`` needs of each step.
    """
    hidden = recurrent.shape[1]
    states = np.empty((steps, hidden, width), np.float32)
    before = np.zeros((hidden, width), np.float32)
    x, own = np.empty((3 * hidden, width), np.float32), np.empty((3 * hidden, width), np.float32)
    size = np.empty((hidden, width), np.float32)
    for t in reversed(range(steps)) if backwards else range(steps):
        inputs(t, x)
        np.matmul(recurrent, before, out=own)
        gates, candidate = x[: 2 * hidden], x[2 * hidden :]
        gates += own[: 2 * hidden]
        gates *= 0.25
        gates += 0.5
        np.clip(gates, 0, 1, out=gates)
        if keep is not None:
            keep.append((t, before, gates.copy(), own[2 * hidden :].copy()))
        np.multiply(own[2 * hidden :], gates[hidden:], out=size)
        candidate += size
        np.abs(candidate, out=size)
        size += 1
        candidate /= size
        state = states[t]
        np.subtract(candidate, before, out=state)
        state *= gates[:hidden]
        state += before
        if keep is not None:
            keep[-1] += (candidate.copy(),)
        before = state
    return states


def gradients(recurrent: np.ndarray, keep: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the recurrent weights and of every step's input, given those of the states from above."""
    hidden = recurrent.shape[1]
    to_weights = np.zeros_like(recurrent)
    to_inputs = np.empty((len(above), 3 * hidden, above.shape[2]), np.float32)
    later = np.zeros(above.shape[1:], np.float32)
    for t, before, gates, own, candidate in reversed(keep):
        update, reset = gates[:hidden], gates[hidden:]
        state = above[t] + later
        through = state * update * np.square(1 - np.abs(candidate))
        x = to_inputs[t]
        open_ = 0.25 * ((gates > 0) & (gates < 1))
        x[:hidden] = state * (candidate - before) * open_[:hidden]
        x[hidden : 2 * hidden] = through * own * open_[hidden:]
        x[2 * hidden :] = through
        inner = x.copy()
        inner[2 * hidden :] *= reset
        to_weights += inner @ before.T
        later = state * (1 - update) + recurrent.T @ inner
    return to_weights, to_inputs


def start_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
