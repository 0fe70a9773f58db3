"""Tail probabilities of the Kolmogorov and chi-square distributions as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9
_KOLMOGOROV_TERMS = range(1, 6)
_GAMMA_TERMS = 80


def kolmogorov_tail(scaled_distance: Column) -> Column:
    """Return P(K > x). Below 1, the theta series converges faster than the alternating series."""
    square = scaled_distance * scaled_distance
    alternating = sum(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * square) for k in _KOLMOGOROV_TERMS
    )
    theta = sum(
        F.exp(F.try_divide(F.lit(-(((2 * k - 1) * math.pi) ** 2) / 8), square))
        for k in _KOLMOGOROV_TERMS
    )
    return (
        F.when(scaled_distance < 0.1, 1.0)
        .when(
            scaled_distance < 1,
            1 - math.sqrt(math.tau) * F.try_divide(theta, scaled_distance),
        )
        .when(scaled_distance >= 1, F.greatest(alternating, F.lit(MIN_P_VALUE)))
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) via the incomplete gamma function's series or continued fraction."""
    a, x = dof / 2, statistic / 2
    log_gamma = F.aggregate(
        F.sequence(F.lit(1), dof.cast("int")),
        F.when(dof % 2 == 1, math.log(math.pi) / 2).otherwise(0.0),
        lambda acc, n: acc + F.when(a > n, F.log(a - n)).otherwise(0.0),
    )
    prefactor = F.exp(a * F.log(x) - x - log_gamma)
    terms = F.sequence(F.lit(_GAMMA_TERMS), F.lit(1))
    series = F.aggregate(terms, F.lit(1.0), lambda acc, n: 1 + acc * x / (a + n))
    continued_fraction = F.aggregate(
        terms, F.lit(0.0), lambda acc, n: n * (n - a) / (x + 2 * n + 1 - a - acc)
    )
    return (
        F.when((dof < 1) | (statistic <= 0), 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .when(
            x >= a + 1,
            F.greatest(
                prefactor / (x + 1 - a - continued_fraction), F.lit(MIN_P_VALUE)
            ),
        )
    )
