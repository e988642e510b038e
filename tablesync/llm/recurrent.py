"""A small bidirectional gated recurrent layer in numpy, trained by backpropagation through time."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place, through tanh, which can't overflow."""
    np.multiply(x, np.float32(0.5), out=x)
    np.tanh(x, out=x)
    np.multiply(x, np.float32(0.5), out=x)
    return np.add(x, np.float32(0.5), out=x)


class BidirectionalGRU:
    """Two gated recurrent units over the same sequences, one from each end.

    Inputs arrive projected, with shape (2, time, 3 x hidden, batch), the second direction
    already reversed in time; states come back as (2, time, hidden, batch), likewise.  The
    batch comes last, so that every step works on long contiguous rows.
    """

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.weights = (rng.standard_normal((2, 3 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)
        self.kept: list[tuple[np.ndarray, ...]] = []

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        """The state after every step; ``keep`` remembers what the backward pass needs."""
        n = self.hidden
        state = np.zeros((2, n, x.shape[3]), dtype=np.float32)
        states = np.empty((2, x.shape[1], n, x.shape[3]), dtype=np.float32)
        self.kept = []
        for t in range(x.shape[1]):
            inner = self.weights @ state
            gates = logistic(x[:, t, : 2 * n] + inner[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            fresh = reset * inner[:, 2 * n :]
            fresh += x[:, t, 2 * n :]
            np.tanh(fresh, out=fresh)
            if keep:
                self.kept.append((state, update, reset, fresh, inner[:, 2 * n :]))
            state = np.subtract(state, fresh, out=states[:, t])
            state *= update
            state += fresh
        return states

    def backward(self, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the loss's gradient by state, its gradients by projected input and by the weights."""
        n = self.hidden
        by_input = np.empty((*above.shape[:2], 3 * n, above.shape[3]), dtype=np.float32)
        by_weights, carried = np.zeros_like(self.weights), np.zeros_like(above[:, 0])
        for t in reversed(range(above.shape[1])):
            before, update, reset, fresh, inner = self.kept[t]
            by_state = above[:, t] + carried
            by_fresh = by_state * (1 - update) * (1 - fresh**2)
            by_input[:, t, :n] = by_state * (before - fresh) * update * (1 - update)
            by_input[:, t, n : 2 * n] = by_fresh * inner * reset * (1 - reset)
            by_input[:, t, 2 * n :] = by_fresh
            by_inner = by_input[:, t].copy()
            by_inner[:, 2 * n :] *= reset
            by_weights += by_inner @ before.transpose(0, 2, 1)
            carried = by_state * update + self.weights.transpose(0, 2, 1) @ by_inner
        return by_input, by_weights


class Adam:
    """Adaptive gradient steps on a list of arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= (scale * m / (np.sqrt(s) + 1e-8)).astype(p.dtype)
