"""Calibrated logistic regression on a bounded sample of sparse rows.

Class 0 is the baseline, with a margin of zero; with two classes this is the ordinary binary model.
Training is deterministic, so reruns produce the same predictions at a given threshold.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NUM_FOLDS = 3
TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 10
# Keeps intercepts and calibration parameters finite when a class has no examples.
WEAK_PENALTY = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def where(self, row_mask: np.ndarray) -> SparseMatrix:
        entry_mask = row_mask[self.rows]
        new_row_ids = np.cumsum(row_mask) - 1
        shape = (int(row_mask.sum()), self.shape[1])
        return SparseMatrix(
            new_row_ids[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
            shape,
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.rows, self.values * vec[self.columns], self.shape[0])
                for vec in vectors
            ]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one row of `weights` and one intercept per non-baseline class."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, examples: SparseMatrix) -> np.ndarray:
        return examples.times(self.weights) + self.intercepts[:, None]


def fit_calibrated(
    examples: SparseMatrix,
    labels: np.ndarray,
    folds: np.ndarray,
    num_classes: int,
    l2: float,
) -> LinearModel:
    """Fit on all examples, then rescale the margins so that their softmax gives calibrated probabilities.

    The scale and the offset relative to the baseline class are fitted on out-of-fold margins
    (Platt, 1999). With no examples, all classes are equally likely.
    """
    targets = np.eye(num_classes)[:, labels]
    out_of_fold_margins = np.zeros((num_classes - 1, len(labels)))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = _fit(examples.where(~held_out), targets[:, ~held_out], l2)
        out_of_fold_margins[:, held_out] = model.margins(examples.where(held_out))
    scale, offset = _fit_calibration(out_of_fold_margins, targets)
    model = _fit(examples, targets, l2)
    return LinearModel(scale * model.weights, scale * model.intercepts + offset)


def _fit(examples: SparseMatrix, targets: np.ndarray, l2: float) -> LinearModel:
    penalty = np.append(np.full(examples.shape[1], l2), WEAK_PENALTY)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = _cross_entropy(
            LinearModel(params[:, :-1], params[:, -1]).margins(examples), targets
        )
        gradient = np.column_stack(
            [examples.transposed().times(margin_grads), margin_grads.sum(axis=1)]
        )
        return loss + np.sum(penalty * params**2) / 2, gradient + penalty * params

    fitted_params = _minimize(objective, np.zeros((len(targets) - 1, len(penalty))))
    return LinearModel(fitted_params[:, :-1], fitted_params[:, -1])


def _fit_calibration(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    # Label smoothing (rule of succession): a label from a class of n examples is wrong with probability 1 / (n + 2).
    smoothing = 1 / (targets.sum(axis=1) @ targets + 2)
    smoothed_targets = targets * (1 - smoothing) + (1 - targets) * smoothing / (
        len(targets) - 1
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_margins = np.exp(params[0]) * margins
        loss, margin_grads = _cross_entropy(
            scaled_margins + params[1], smoothed_targets
        )
        gradient = np.array([np.sum(margin_grads * scaled_margins), margin_grads.sum()])
        return (
            loss + WEAK_PENALTY * np.sum(params**2) / 2,
            gradient + WEAK_PENALTY * params,
        )

    log_scale, offset = _minimize(objective, np.zeros(2))
    return np.exp(log_scale), offset


def _cross_entropy(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient with respect to the margins."""
    num_examples = max(margins.shape[1], 1)
    logits = np.vstack([np.zeros(margins.shape[1]), margins])
    log_probs = logits - np.logaddexp.reduce(logits, axis=0)
    return (
        -np.sum(targets * log_probs) / num_examples,
        (np.exp(log_probs) - targets)[1:] / num_examples,
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the expected decrease in loss is within the tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(params)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            expected_decrease = -np.sum(gradient * step)
            if not expected_decrease > TOLERANCE:
                return params
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss - expected_decrease / 10:
                break
            step /= 2
        gradient_delta = next_gradient - gradient
        if (curvature := np.sum(step * gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        params = params + step
        loss = next_loss
        gradient = next_gradient


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(np.sum(step * direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / np.sum(gradient_delta**2)
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - np.sum(gradient_delta * direction) / curvature
        ) * step
    return direction
