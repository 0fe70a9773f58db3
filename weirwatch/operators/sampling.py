"""Exact-size sampling without sorting or shuffling the flows.

Flows need a unique bigint ``flow_id``; selection is deterministic given the ids and the seed.
``class_sizes`` is the result of `weirwatch.operators.labels.count_classes` on the flows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.draws import draw
from weirwatch.operators.labels import join_class_attributes

LOWEST_TICKET = -(2**63)
HIGHEST_TICKET = 2**63 - 1

# The number of rows with a random key below a given value differs from its expectation by this
# many standard deviations with probability below 1e-21 (Chernoff bound).
_CUTOFF_STD_DEVS = 10


def allocate_holdout_quotas(
    class_sizes: Mapping[str, int], test_fraction: float
) -> dict[str, int]:
    """Allocate ceil(n * test_fraction) test rows to classes by largest remainder, ties by label."""
    total = sum(class_sizes.values())
    n_test = math.ceil(total * Fraction(test_fraction).limit_denominator(10**9))
    quotas = {label: n_test * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    flows: DataFrame,
    class_sizes: Mapping[str, int],
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Flag a proportional sample of each class as ``is_test`` and add ``class_test_rows``."""
    quotas = allocate_holdout_quotas(class_sizes, test_fraction)
    flagged = _mark_within_quota(
        flows, class_sizes, quotas, draw("split", seed, "flow_id"), "is_test"
    )
    return flagged.withColumnRenamed("quota", "class_test_rows")


def undersample(
    flows: DataFrame, class_sizes: Mapping[str, int], target_size: int, seed: int = 42
) -> DataFrame:
    """Flag at most ``target_size`` flows per class as ``is_kept`` and add the class's ``quota``."""
    quotas = {label: min(size, target_size) for label, size in class_sizes.items()}
    return _mark_within_quota(
        flows, class_sizes, quotas, draw("undersample", seed, "flow_id"), "is_kept"
    )


def uniform_sample(flows: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` flows uniformly and add ``sample_no`` in ascending id order.

    Rows above the cutoff's upper bound are filtered first, or every task would emit ``size`` rows.
    """
    random_key = draw("sample", seed, "flow_id")
    _, upper_bound = _cutoff_bounds(size, max(flows.count(), 1))
    sampled = flows.filter(random_key <= upper_bound).orderBy(random_key).limit(size)
    return sampled.withColumn(
        "sample_no", F.row_number().over(Window.orderBy("flow_id"))
    )


def _mark_within_quota(
    flows: DataFrame,
    class_sizes: Mapping[str, int],
    quotas: Mapping[str, int],
    random_key: Column,
    flag_col: str,
) -> DataFrame:
    """Add ``quota`` and set ``flag_col`` on that many flows per class, lowest ``random_key`` first.

    Only the few keys within a class's `_cutoff_bounds` are ranked. All others are clamped to the
    bounds, so map-side aggregation counts them before the shuffle.
    """
    class_bounds = [
        (label, quota, *_cutoff_bounds(quota, class_sizes[label]))
        for label, quota in quotas.items()
    ]
    running_count = F.sum("count").over(Window.partitionBy("label").orderBy("ticket"))
    cutoffs = (
        join_class_attributes(
            flows, class_bounds, "quota bigint, low bigint, high bigint"
        )
        .groupBy(
            "label",
            "quota",
            F.least(F.greatest(random_key, "low"), "high").alias("ticket"),
        )
        .count()
        .withColumn("is_full", running_count >= F.col("quota"))
        .groupBy("label", "quota")
        .agg(F.min(F.when(F.col("is_full"), F.col("ticket"))))
    )
    return (
        join_class_attributes(flows, cutoffs.collect(), "quota bigint, cut_off bigint")
        .withColumn(flag_col, (F.col("quota") > 0) & (random_key <= F.col("cut_off")))
        .drop("cut_off")
    )


def _cutoff_bounds(quota: int, n_rows: int) -> tuple[int, int]:
    """Return high-probability bounds on the ``quota``-th smallest of ``n_rows`` uniform keys."""
    margin = _CUTOFF_STD_DEVS * (math.isqrt(quota) + _CUTOFF_STD_DEVS + 1)
    low, high = (
        LOWEST_TICKET + (quota + offset) * 2**64 // n_rows
        for offset in (-margin, margin)
    )
    return max(low, LOWEST_TICKET), min(high, HIGHEST_TICKET)
