"""Logistic regression on sparse, high-dimensional features."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import parent_indices, pack_lists, unpack
from fleetgauge.llm.calibration import probability, smooth_labels

_ENTRY_DTYPE = np.dtype([("column", "<u4"), ("value", "<f2")])
_MAX_ITERATIONS = 50
_MAX_CG_ITERATIONS = 200


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `n_rows` rows in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Build a sparse matrix from the nonzero entries of a dense `matrix`."""
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    @classmethod
    def read(cls, serialized: pa.Array | pa.ChunkedArray) -> Self:
        """Deserialize a matrix from a binary column produced by `stored`."""
        entries, offsets = unpack(serialized, _ENTRY_DTYPE)
        columns = entries["column"].astype(np.intp)
        values = entries["value"].astype(float)
        return cls(len(serialized), parent_indices(np.diff(offsets)), columns, values)

    def stored(self) -> pa.BinaryArray:
        """Serialize each row to binary. Values are stored as float16, which keeps about three significant digits."""
        entries = np.empty(len(self.rows), _ENTRY_DTYPE)
        entries["column"], entries["value"] = self.columns, self.values
        return pack_lists(
            entries, np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. Columns beyond the end of `weights` use its last element."""
        return np.bincount(
            self.rows,
            self.values * weights.take(self.columns, mode="clip"),
            self.n_rows,
        )

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, with rows weighted by `row_weights`."""
        return np.bincount(
            self.columns, self.values * row_weights.take(self.rows), n_columns
        )


@dataclass(frozen=True)
class SparseLogisticModel:
    """A logistic regression model. Features not seen in training have zero weight."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        ridge: float,
    ) -> Self:
        """Fit the same model as `Logistic.fit` using Newton-CG, which avoids materializing the Hessian."""
        active_columns, columns = np.unique(features.columns, return_inverse=True)
        design_matrix = replace(features, columns=columns)
        targets = smooth_labels(labels, sample_weights)
        penalty = np.append(np.full(len(active_columns), ridge), 1e-6)

        def forward(weights: np.ndarray) -> np.ndarray:
            return design_matrix.times(weights) + weights[-1]

        def backward(errors: np.ndarray) -> np.ndarray:
            return np.append(
                design_matrix.column_sums(errors, len(active_columns)), errors.sum()
            )

        def compute_loss(weights: np.ndarray) -> float:
            log_odds = forward(weights)
            return (
                _dot(sample_weights, np.logaddexp(0, log_odds) - targets * log_odds)
                + _dot(penalty, weights**2) / 2
            )

        def make_hessian_matvec(
            probabilities: np.ndarray,
        ) -> Callable[[np.ndarray], np.ndarray]:
            return (
                lambda vector: backward(
                    sample_weights
                    * probabilities
                    * (1 - probabilities)
                    * forward(vector)
                )
                + penalty * vector
            )

        weights = np.zeros(len(penalty))
        for _ in range(_MAX_ITERATIONS):
            probabilities = probability(forward(weights))
            gradient = (
                backward(sample_weights * (probabilities - targets)) + penalty * weights
            )
            step = _solve_conjugate_gradient(
                make_hessian_matvec(probabilities), gradient
            )
            current_loss = compute_loss(weights)
            if _dot(gradient, step) <= 1e-6 * (1 + current_loss):
                break
            while compute_loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        full_weights = np.zeros(active_columns.max(initial=0) + 2)
        full_weights[active_columns] = weights[:-1]
        return cls(full_weights, float(weights[-1]))

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds for each row of `features`. Rows are scored independently."""
        return features.times(self.weights) + self.intercept


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, to avoid its threading overhead on small inputs."""
    return float((left * right).sum())


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs` to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    residual_sq = initial_residual_sq = _dot(rhs, rhs)
    for _ in range(_MAX_CG_ITERATIONS):
        if residual_sq <= initial_residual_sq / 100:
            break
        product = matvec(direction)
        step_size = residual_sq / _dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        residual_sq, previous_residual_sq = _dot(residual, residual), residual_sq
        direction = residual + residual_sq / previous_residual_sq * direction
    return solution
