"""L1-regularised logistic regression, fitted by coordinate descent on a sparse sample of bounded size."""

import math
from dataclasses import dataclass

import numpy as np

from marquee.llm.arrays import segment_ids

_MAX_SWEEPS = 40
_NEW_FEATURES_PER_SWEEP = 40
_MAX_STEP_SIZE = 3.0
_CONVERGENCE_TOLERANCE = 0.02


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Columns:
    """A compressed sparse column (CSC) matrix with ``height`` rows. Column j spans ``offsets[j]:offsets[j + 1]``."""

    rows: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    height: int

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        n_rows: int,
        n_cols: int,
    ) -> "Columns":
        """Build a matrix from coordinate (COO) entries in any order."""
        order = np.argsort(columns.astype(np.int64) * n_rows + rows)
        offsets = columns[order].searchsorted(np.arange(n_cols + 1))
        return cls(rows[order].astype(np.intp), values[order], offsets, n_rows)

    def with_column(self, values: np.ndarray) -> "Columns":
        """Return a new matrix with a dense column appended."""
        rows = np.append(self.rows, np.arange(self.height))
        return Columns(
            rows,
            np.append(self.values, values),
            np.append(self.offsets, len(rows)),
            self.height,
        )

    def with_columns(self, other: "Columns") -> "Columns":
        """Return a new matrix with the columns of ``other`` appended."""
        offsets = np.append(self.offsets, other.offsets[1:] + len(self.rows))
        return Columns(
            np.append(self.rows, other.rows),
            np.append(self.values, other.values),
            offsets,
            self.height,
        )

    def correlations(self, residuals: np.ndarray) -> np.ndarray:
        """Return the dot product of each column with ``residuals``."""
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_cols = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_cols] = np.add.reduceat(
            residuals[self.rows] * self.values, self.offsets[nonempty_cols]
        )
        return sums

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. ``weights`` holds one weight per column, followed by the intercept."""
        return (
            np.bincount(
                self.rows,
                weights[segment_ids(np.diff(self.offsets))] * self.values,
                self.height,
            )
            + weights[-1]
        )


def fit(matrix: Columns, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit the model and return one weight per column, followed by the intercept. Rows with NaN targets are ignored.

    Each sweep takes a clipped Newton step for the nonzero weights and for the zero weights whose gradient most
    exceeds the penalty, so the active set can double in size. Most weights stay zero and need no update.
    """
    is_labelled = ~np.isnan(targets)
    targets = np.where(is_labelled, targets, 0)
    weights = np.zeros(len(matrix.offsets))
    if not targets.any():
        weights[-1] = -math.inf
        return weights
    weights[-1] = math.log(targets.sum() / (is_labelled.sum() - targets.sum() + 0.5))
    margins = np.full(matrix.height, weights[-1])

    def update_weight(
        column: int, rows: np.ndarray | slice, values: np.ndarray, l1_penalty: float
    ) -> float:
        probs = sigmoid(margins[rows]) * is_labelled[rows]
        curvature = (probs * (1 - probs)) @ (values * values) + 1e-3
        unpenalised = weights[column] - (probs - targets[rows]) @ values / curvature
        thresholded = math.copysign(
            max(abs(unpenalised) - l1_penalty / curvature, 0), unpenalised
        )
        step = min(max(thresholded - weights[column], -max_step), max_step)
        weights[column] += step
        margins[rows] += step * values
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Decay the step limit so that a weight cannot oscillate around its optimum indefinitely.
        max_step = _MAX_STEP_SIZE * (1 - sweep / _MAX_SWEEPS)
        abs_grads = np.abs(
            matrix.correlations(sigmoid(margins) * is_labelled - targets)
        ) * (weights[:-1] == 0)
        candidates = np.argsort(-abs_grads, kind="stable")[
            : max(_NEW_FEATURES_PER_SWEEP, np.count_nonzero(weights))
        ]
        max_change = 0.0
        for column in [
            *np.flatnonzero(weights[:-1]),
            *candidates[abs_grads[candidates] > penalty],
        ]:
            entries = slice(matrix.offsets[column], matrix.offsets[column + 1])
            max_change = max(
                max_change,
                update_weight(
                    column, matrix.rows[entries], matrix.values[entries], penalty
                ),
            )
        if (
            max(max_change, update_weight(-1, slice(None), np.ones(matrix.height), 0))
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights


def predict_out_of_fold(
    matrix: Columns, targets: np.ndarray, penalty: float, folds: int
) -> np.ndarray:
    """Predict each row's probability using a model fitted without that row's fold."""
    probabilities = np.zeros(matrix.height)
    for fold in range(folds):
        held_out = np.arange(matrix.height) % folds == fold
        weights = fit(matrix, np.where(held_out, np.nan, targets), penalty)
        probabilities[held_out] = sigmoid(matrix.margins(weights))[held_out]
    return probabilities
