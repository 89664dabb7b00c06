"""Ordinary least squares from a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

# Directions in which the standardized features have less variance than this are treated as perfectly collinear.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``r_squared`` is ``None`` if the target is constant."""

    intercept: float
    coefficients: dict[str, float]
    nb_rows: int
    r_squared: float | None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearFit | None:
    """Fit an unweighted, unregularized linear model, or return ``None`` for an empty input. Values must be non-null.

    Spark computes the Gram matrix of the columns, and only that small system is solved on the driver.
    Constant or collinear features, which are common among boolean flags, still get an exact solution,
    whereas MLlib's ``LinearRegression`` would fall back to an approximate one.
    """
    terms = ["1D", *(f"double({name})" for name in (*features, target))]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in index_pairs
    )
    num_rows, target_varies, product_sums = df.selectExpr(
        "count(*)", f"min({target}) < max({target})", f"array({product_sums_sql})"
    ).first()
    if num_rows == 0:
        return None

    moments = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, product_sums):
        moments[i, j] = moments[j, i] = value / num_rows
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    coefficients = _solve_coefficients(covariance, np.diag(moments)[1:-1])
    return LinearFit(
        intercept=float(means[-1] - coefficients @ means[:-1]),
        coefficients=dict(zip(features, coefficients.tolist())),
        nb_rows=num_rows,
        r_squared=(
            float(coefficients @ covariance[:-1, -1] / covariance[-1, -1])
            if target_varies
            else None
        ),
    )


def _solve_coefficients(covariance: np.ndarray, mean_squares: np.ndarray) -> np.ndarray:
    """Solve the normal equations on standardized features; the target is the matrix's last column."""
    variances = np.diag(covariance)[:-1]
    has_variance = variances > _COLLINEARITY_TOLERANCE * mean_squares
    scale = np.zeros(len(variances))
    scale[has_variance] = variances[has_variance] ** -0.5
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    solution, *_ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] * scale, rcond=_COLLINEARITY_TOLERANCE
    )
    return solution * scale
