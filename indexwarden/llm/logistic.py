"""Logistic regression on probabilistic labels, for a bounded sample of sparse examples."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6
_ENTRIES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in COO format: `values[i]` is at row `rows[i]` and column `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return self._sums(self.rows, self.columns, weights, self.shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        return self._sums(self.columns, self.rows, row_weights, self.shape[1])

    def above(self, other: "SparseRows") -> "SparseRows":
        """Stack this matrix vertically on top of `other`."""
        return SparseRows(
            np.append(self.rows, other.rows + self.shape[0]),
            np.append(self.columns, other.columns),
            np.append(self.values, other.values),
            (self.shape[0] + other.shape[0], self.shape[1]),
        )

    def _sums(
        self,
        output_indices: np.ndarray,
        weight_indices: np.ndarray,
        weights: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = np.zeros(size)
        for start in range(0, len(output_indices), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            sums += np.bincount(
                output_indices[batch],
                self.values[batch] * weights[weight_indices[batch]],
                size,
            )
        return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimise weighted cross-entropy plus `l2_penalty` / 2 * ||weights||^2."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        grad = features.column_sums(sample_weights * (sigmoid(logits) - targets))
        return loss + l2_penalty / 2 * (weights @ weights), grad + l2_penalty * weights

    return _minimise(objective, np.zeros(features.shape[1]))


def _minimise(objective: Callable, x: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective by L-BFGS with backtracking (Nocedal, 1980)."""
    loss, grad = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_step(grad, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step.astype(np.float32), (trial[1] - grad).astype(np.float32)))
        x, (loss, grad) = x + step, trial
    return x


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ grad / (step @ grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (alpha - grad_delta @ grad / (step @ grad_delta))
    return grad
