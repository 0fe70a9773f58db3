"""Column expressions for finiteness checks, feature vectors and safe division.

Spark orders NaN above infinity, so one comparison with infinity excludes both.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null input."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def build_vector(element_exprs: Iterable[str]) -> Column:
    """Build an array of doubles from one SQL expression per element.

    Unrolling the expressions allows code generation, whereas ``transform`` is interpreted.
    """
    return F.expr(f"CAST(array({', '.join(element_exprs)}) AS array<double>)")


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_valid_vector(vector: Column, n_features: int) -> Column:
    """Return whether an array has exactly ``n_features`` values, all finite. Never null.

    ``array_contains`` returns null when there is no match and the array has a null element.
    Relying on that instead of ``forall`` keeps the check in generated code.
    """
    is_valid = (
        (F.array_size(vector) == n_features)
        & ~F.array_contains(vector, -INFINITY)
        & (F.array_max(vector) < INFINITY)
    )
    return F.coalesce(is_valid, F.lit(False))


def vector_validation_error(vector: Column, n_features: int) -> Column:
    """Return the error code for a vector that can't be scored, or null if it is valid."""
    return (
        F.when(vector.isNull(), "no_features")
        .when(F.array_size(vector) != n_features, "bad_length")
        .when(~is_valid_vector(vector, n_features), "bad_value")
    )
