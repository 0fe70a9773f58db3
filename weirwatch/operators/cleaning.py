"""Feature profiling, median imputation, and removal of sparse and constant columns.

Null, NaN and positive or negative infinity are all treated as missing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import (
    finite_or_null,
    is_finite,
    sql_double,
    build_vector,
)
from weirwatch.operators.distributions import order_statistics, build_sorted_runs
from weirwatch.session import create_local_df

log = logging.getLogger(__name__)

SINGLE_PASS_ROWS = 500_000
BRACKET_ERROR = 0.002


@dataclass(frozen=True)
class CleanFlows:
    """Cleaned rows, their ordered feature names, and the reason for each dropped column."""

    rows: DataFrame
    features: list[str]
    dropped: dict[str, str]


def profile_features(
    vectors: DataFrame, names: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per feature with its counts, min, max and ``extra_aggs`` over ``value``."""
    stats_df = (
        vectors.select(F.posexplode("features").alias("feature_idx", "value"))
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy("feature_idx")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )
    return _include_all_features(stats_df, names).fillna(0, ["n_rows"])


def with_drop_decisions(
    profile_df: DataFrame, null_threshold: float = 0.5
) -> DataFrame:
    """Mark each feature from `profile_features` as kept, or dropped as sparse or constant."""
    n_missing = F.col("n_rows") - F.col("n_values")
    missing_share = F.try_divide(n_missing, F.col("n_rows"))
    decision = (
        F.when(missing_share > null_threshold, "drop_missing")
        .when(F.col("min_value").eqNullSafe(F.col("max_value")), "drop_constant")
        .otherwise("keep")
    )
    return profile_df.withColumns(
        {"n_missing": n_missing, "missing_share": missing_share, "decision": decision}
    )


def approximate_quantiles(
    vectors: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Return ``n_values`` and ``quantiles`` per non-empty feature, using mergeable sketches."""
    quantiles = F.percentile_approx(
        "value", build_vector(map(sql_double, probabilities)), round(1 / rank_error)
    )
    return (
        vectors.select(F.posexplode("features").alias("feature_idx", "value"))
        .filter(is_finite(F.col("value")))
        .groupBy("feature_idx")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
    )


def approximate_medians(
    vectors: DataFrame, names: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each feature's ``median_value`` in one pass, to within ``rank_error`` in rank."""
    # The sketch rounds ranks to whole rows, so it gets only part of the error budget.
    quantiles_df = approximate_quantiles(vectors, [0.5], rank_error / 4)
    median = F.col("quantiles")[0].alias("median_value")
    return _include_all_features(
        quantiles_df.select("feature_idx", "n_values", median), names
    )


def exact_medians(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_values`` and the exact ``median_value`` for each feature."""
    return _profile_with_medians(vectors, names).drop(
        "n_rows", "min_value", "max_value"
    )


def clean(
    vectors: DataFrame,
    names: Sequence[str],
    null_threshold: float = 0.5,
    keep_all: bool = False,
) -> CleanFlows:
    """Drop sparse and constant features, and impute remaining missing values with the median.

    No rows are removed; ``n_filled`` counts the imputed values in each row. Use ``keep_all`` for a
    fixed feature list: nothing is dropped, and an entirely missing feature is filled with 0.
    """
    profiles = sorted(
        with_drop_decisions(
            _profile_with_medians(vectors, names), null_threshold
        ).collect()
    )
    dropped = {
        p.column_name: p.decision
        for p in profiles
        if p.decision != "keep" and not keep_all
    }
    fill_values = {
        p.feature_idx: p.median_value or 0.0
        for p in profiles
        if p.column_name not in dropped
    }
    log.info(
        "keeping %d of %d columns; dropped: %s", len(fill_values), len(names), dropped
    )
    return CleanFlows(
        impute_missing(vectors, fill_values), [names[i] for i in fill_values], dropped
    )


def impute_missing(vectors: DataFrame, fill_values: Mapping[int, float]) -> DataFrame:
    """Keep the features indexed in ``fill_values``, impute missing values and add ``n_filled``."""
    is_present = {i: f"abs(features[{i}]) < double('inf')" for i in fill_values}
    imputed_exprs = (
        f"if({is_present[i]}, features[{i}], {sql_double(fill_values[i])})"
        for i in fill_values
    )
    missing_flags = build_vector(
        f"if({present}, 0D, 1D)" for present in is_present.values()
    )
    return vectors.withColumns(
        {
            "features": build_vector(imputed_exprs),
            "n_filled": F.array_size(F.array_remove(missing_flags, 0.0)),
        }
    )


def _profile_with_medians(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the columns of `profile_features` plus the exact ``median_value``.

    Large inputs are read twice to minimise storage and shuffle: an approximate pass bounds each
    median, and the exact pass only counts the values outside those bounds. ``min_value`` and
    ``max_value`` may therefore be clipped, and only indicate whether a feature is constant.
    """
    n_rows = vectors.count()
    limits = (
        _estimate_median_bounds(vectors, len(names))
        if n_rows > SINGLE_PASS_ROWS
        else None
    )
    stats_df = order_statistics(
        build_sorted_runs(vectors, limits=limits), [0, 0.5, 1]
    ).select(
        "feature_idx",
        "n_values",
        F.array_min("neighbours").alias("min_value"),
        F.array_max("neighbours").alias("max_value"),
        _midpoint(2, 3),
    )
    return _include_all_features(stats_df, names).withColumn("n_rows", F.lit(n_rows))


def _estimate_median_bounds(
    vectors: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return strict lower and upper bounds on each feature's middle values."""
    approx_runs = build_sorted_runs(vectors, rank_error=BRACKET_ERROR)
    lower, upper = np.zeros((2, width))
    for row in order_statistics(approx_runs, [0.5, 0.5 + 2 * BRACKET_ERROR]).collect():
        lower[row.feature_idx], *_, upper[row.feature_idx] = row.neighbours
    return np.nextafter(lower, -np.inf), np.nextafter(upper, np.inf)


def _midpoint(lower_idx: int, upper_idx: int) -> Column:
    lower = F.col("neighbours")[lower_idx]
    upper = F.col("neighbours")[upper_idx]
    return (
        F.when(lower == upper, lower)
        .otherwise(lower / 2 + upper / 2)
        .alias("median_value")
    )


def _include_all_features(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    schema = "feature_idx int, column_name string"
    all_features_df = create_local_df(stats_df.sparkSession, enumerate(names), schema)
    return all_features_df.join(stats_df, "feature_idx", "left").fillna(0, ["n_values"])
