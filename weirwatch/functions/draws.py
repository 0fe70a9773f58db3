"""Deterministic random values hashed from a row's key, stable across retries and partitioning.

Values generated for different purposes are independent, even with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(purpose: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key_cols)


def uniform(purpose: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(draw(purpose, seed, *key_cols), 11) / float(2**53)
