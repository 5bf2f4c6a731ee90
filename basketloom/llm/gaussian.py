"""Fit and evaluate multivariate normal distributions over the Spark array column ``vector``."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def aggregate_moments(dim: int) -> Column:
    """Aggregate the count, sums and sums of pairwise products of ``vector`` into one array."""
    products = [f"vector[{i}] * vector[{j}]" for i, j in zip(*np.tril_indices(dim))]
    terms = ["1D", *(f"vector[{i}]" for i in range(dim)), *products]
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
        "moments"
    )


def mean_and_covariance(moments: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood mean and covariance from an ``aggregate_moments`` array."""
    mean = moments[1 : dim + 1] / moments[0]
    lower = np.zeros((dim, dim))
    lower[np.tril_indices(dim)] = moments[dim + 1 :] / moments[0]
    return mean, lower + np.tril(lower, -1).T - np.outer(mean, mean)


@dataclass(frozen=True)
class Gaussian:
    """A normal distribution whose covariance is factorised once to avoid per-row inversion.

    ``whitener`` is the lower triangle of the inverse Cholesky factor, in row-major order.
    """

    mean: list[float]
    whitener: list[float]
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        whitener = np.linalg.inv(factor)[np.tril_indices(len(mean))]
        return cls(
            mean.tolist(), whitener.tolist(), 2 * float(np.log(np.diag(factor)).sum())
        )


def squared_distance(
    dim: int, mean: str = "mean", whitener: str = "whitener"
) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from a ``Gaussian`` held in columns."""
    rows = [[] for _ in range(dim)]
    for flat_idx, (i, j) in enumerate(zip(*np.tril_indices(dim))):
        rows[i].append(f"{whitener}[{flat_idx}] * (vector[{j}] - {mean}[{j}])")
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in rows))


def chi_square_tail(value: float, dof: int) -> float:
    """Return P(X > ``value``) for a chi-square variable X with ``dof`` degrees of freedom."""
    half = value / 2
    tail_prob = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    for k in range(dof % 2, dof, 2):
        tail_prob += half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return tail_prob


def chi_square_cutoff(tail_prob: float, dof: int) -> float:
    """Return the chi-square critical value for the upper-tail probability ``tail_prob``."""
    low, high = 0.0, 1500.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_tail(middle, dof) > tail_prob
            else (low, middle)
        )
    return high
