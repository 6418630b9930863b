"""Regression models with few features, fitted from Spark aggregates.

These cover two cases that MLlib does not: fitting many ridge models in one pass, and fitting a penalised
logistic model to full precision in a few passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from holdfast.functions.numbers import sum_columns, null_to_zero
from holdfast.functions.text import map_lookup


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within its iteration limit."""


def _design_columns(feature_cols: Sequence[str]) -> list[Column]:
    return [lit(1.0), *(col(name) for name in feature_cols)]


def _cross_products(design_cols: Sequence[Column], weight: Column) -> Column:
    return array(
        *(
            F.sum(weight * left * right)
            for left, right in combinations_with_replacement(design_cols, 2)
        )
    )


def _moments(design_cols: Sequence[Column], value: Column) -> Column:
    return array(*(F.sum(value * column) for column in design_cols))


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


@dataclass(frozen=True)
class RidgeModels:
    """One linear model per segment, stored as an intercept followed by a weight for each feature."""

    features: Sequence[str]
    weights: dict[str, list[float]]

    def predict(self, df: DataFrame, segment: Column, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, defaulting to 0 for segments with no training examples."""
        if not self.weights:
            return df.withColumn(output_col, lit(0.0))
        terms = (
            col("weights")[index] * column
            for index, column in enumerate(_design_columns(self.features))
        )
        with_weights_df = df.withColumn("weights", map_lookup(segment, self.weights))
        return with_weights_df.withColumn(
            output_col, null_to_zero(sum_columns(terms))
        ).drop("weights")


def fit_ridge(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    segment: Column,
    penalty: float = 1.0,
) -> RidgeModels:
    """Fit a ridge regression for each value of ``segment``, a low-cardinality string column, in a single pass."""
    design_cols = _design_columns(feature_cols)
    stats_df = train_df.groupBy(segment).agg(
        _cross_products(design_cols, lit(1.0)), _moments(design_cols, target)
    )
    penalty_matrix = penalty * np.eye(len(design_cols))
    weights = {
        name: np.linalg.solve(
            _to_symmetric_matrix(products, len(design_cols)) + penalty_matrix, moments
        ).tolist()
        for name, products, moments in stats_df.collect()
    }
    return RidgeModels(feature_cols, weights)


def fit_logistic(
    cells_df: DataFrame,
    feature_cols: Sequence[str],
    penalty: float,
    intercept: float = 0.0,
    max_iterations: int = 100,
) -> np.ndarray:
    """Return the intercept and coefficients that minimise total log loss plus ``penalty`` times the squared coefficients.

    Each row of ``cells_df`` aggregates ``n_examples`` examples, of which ``n_hits`` are positive. Uses Newton's method
    starting from ``intercept``, with one pass over the data per iteration. A step that increases the loss is halved.
    """
    design_cols = _design_columns(feature_cols)
    penalty_diagonal = 2 * penalty * np.array([0.0, *(1.0 for _ in feature_cols)])
    coefficients = np.array([intercept, *(0.0 for _ in feature_cols)])
    step = np.zeros(len(design_cols))
    best_loss = np.inf

    n_examples, n_positive, log_odds, probability = (
        col(name) for name in ("n_examples", "n_hits", "log_odds", "chance")
    )
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    aggregates = [
        F.sum(n_examples * softplus - n_positive * log_odds),
        _moments(design_cols, n_examples * probability - n_positive),
        _cross_products(design_cols, n_examples * probability * (1 - probability)),
    ]
    for _ in range(max_iterations):
        scored_df = cells_df.withColumn(
            "log_odds",
            sum_columns(c * x for c, x in zip(coefficients.tolist(), design_cols)),
        )
        loss, gradient, hessian = (
            scored_df.withColumn("chance", 1 / (1 + exp(-log_odds)))
            .agg(*aggregates)
            .first()
        )
        loss += penalty_diagonal @ coefficients**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            coefficients += step
            continue
        best_loss = loss
        hessian = _to_symmetric_matrix(hessian, len(design_cols)) + np.diag(
            penalty_diagonal
        )
        step = np.linalg.solve(hessian, gradient + penalty_diagonal * coefficients)
        coefficients -= step
        # Newton's method converges quadratically, so the remaining error is about the square of the step.
        if np.abs(step).max() < 1e-5:
            return coefficients
    raise ConvergenceError(
        f"The logistic fit did not settle in {max_iterations} steps."
    )
