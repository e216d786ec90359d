"""Standard normal distribution and upper tail as Column expressions, and the tail on arrays.

Spark has no ``erf``; the distribution uses the complementary error function
approximation of Numerical Recipes (``erfcc``, relative error below 1.2e-7),
which stays accurate far into the tails, where log-normal gradients need the
hazard ``phi(z) / (1 - Phi(z))``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Chebyshev coefficients of the erfc approximation, constant term first.
_ERFC_COEFFS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def _erfc_nonneg(x: Column) -> Column:
    """erfc(x) for x >= 0."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(_ERFC_COEFFS[-1])
    for c in reversed(_ERFC_COEFFS[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-x * x + poly)


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z), accurate in both tails."""
    a = F.abs(z) / F.lit(math.sqrt(2.0))
    half = F.lit(0.5) * _erfc_nonneg(a)
    return F.when(z >= 0, half).otherwise(F.lit(1.0) - half)


def normal_cdf(z: Column) -> Column:
    return F.lit(1.0) - normal_upper_tail(z)


def normal_tail(z: np.ndarray) -> np.ndarray:
    """1 - Phi(z) for each number of an array."""
    return 0.5 * np.fromiter(map(math.erfc, (z / math.sqrt(2)).ravel()), float, z.size).reshape(z.shape)
