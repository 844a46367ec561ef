"""Unoptimised single-node reference solver used to validate the distributed solver."""

import numpy as np


class SparseExamples:
    """Sparse feature matrix in coordinate (COO) format: (row, column, value) entries."""

    def __init__(self, rows, columns, values, shape: tuple[int, int]):
        self.rows, self.columns, self.values = map(np.asarray, (rows, columns, values))
        self.n_rows, self.n_columns = shape

    def objective(
        self, labels, weights, intercept: float, alpha: float = 1e-4
    ) -> float:
        """Return the mean modified Huber loss plus the L2 penalty, for labels of -1 or +1."""
        margins = labels * (self._times(weights) + intercept)
        loss = np.where(margins >= -1, np.maximum(0, 1 - margins) ** 2, -4 * margins)
        return loss.mean() + alpha / 2 * (weights @ weights)

    def least_objective(
        self, labels, alpha: float = 1e-4, n_steps: int = 1500
    ) -> float:
        """Approximate the minimum objective by accelerated gradient descent with safe step sizes."""
        row_sums = np.bincount(self.rows, np.abs(self.values), self.n_rows) + 1
        curvature_terms = np.abs(self.values) * row_sums[self.rows]
        curvature = np.bincount(self.columns, curvature_terms, self.n_columns)
        step_sizes = 1 / (
            2 * np.append(curvature, row_sums.sum()) / self.n_rows + alpha
        )
        params = lookahead = np.zeros(self.n_columns + 1)
        for step in range(n_steps):
            margins = labels * (self._times(lookahead[:-1]) + lookahead[-1])
            score_grad = -2 * np.clip(1 - margins, 0, 2) * labels / self.n_rows
            weight_grad = np.bincount(
                self.columns, self.values * score_grad[self.rows], self.n_columns
            )
            updated = lookahead - step_sizes * np.append(
                weight_grad + alpha * lookahead[:-1], score_grad.sum()
            )
            params, lookahead = updated, updated + step / (step + 3) * (
                updated - params
            )
        return self.objective(labels, params[:-1], params[-1], alpha)

    def _times(self, weights):
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
