"""Approximate Kolmogorov-Smirnov distances to within 0.015 by binning on baseline percentiles.

Each feature has a bin for every distinct percentile and for the intervals around them. No interval
holds much more than 1% of the baseline, and any more frequent value gets its own bin. This reduces
a flow to one byte per feature before its only shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.kernels.arrays import to_list_array, to_matrix
from weirwatch.operators.cleaning import approximate_quantiles
from weirwatch.session import broadcast_if_small

PART_ROWS = 200_000
_FINE_STEPS, _GRID_STEPS = 1_000, 100
_CELLS = 2 * (_GRID_STEPS + 1) + 1


def grid_distances(baseline: DataFrame, current: DataFrame, width: int) -> DataFrame:
    """Estimate ``ks_d`` against the ``baseline`` vectors for each instance and feature.

    Sample sizes are exact. ``current`` must have complete vectors; its flows are deduplicated by
    ``live_id`` when counted.
    """
    probabilities = np.linspace(0, 1, _FINE_STEPS + 1).tolist()
    grids = [np.empty(0)] * width
    baseline_cdf = np.ones((width, _CELLS))
    baseline_sizes = [0] * width
    for feature_idx, n_values, quantiles in approximate_quantiles(
        baseline, probabilities, 0.0005
    ).collect():
        grids[feature_idx] = grid = np.unique(quantiles[:: _FINE_STEPS // _GRID_STEPS])
        ranks = np.stack(
            [np.searchsorted(quantiles, grid, side) for side in ("left", "right")], 1
        )
        baseline_cdf[feature_idx, : ranks.size], baseline_sizes[feature_idx] = (
            ranks.ravel() / len(quantiles),
            n_values,
        )

    @F.arrow_udf("binary")
    def encode_bins(vectors: pa.Array) -> pa.Array:
        columns = zip(grids, to_matrix(vectors).T)
        bins = [
            np.searchsorted(*pair) + np.searchsorted(*pair, "right") for pair in columns
        ]
        return pa.array(map(bytes, np.stack(bins, 1).astype(np.uint8)), pa.binary())

    def compute_residuals(partition: pa.Table) -> pa.Table:
        """Return observed minus expected cumulative counts per bin, additive across partitions."""
        _, unique_indices = np.unique(
            partition["live_id"].to_numpy(), return_index=True
        )
        bins = np.frombuffer(
            b"".join(partition["cells"].take(unique_indices).to_pylist()), np.uint8
        )
        counts = np.stack(
            [
                np.bincount(feature_bins, minlength=_CELLS)
                for feature_bins in bins.reshape(-1, width).T
            ]
        )
        residuals = counts.cumsum(axis=1) - len(unique_indices) * baseline_cdf
        if not partition["parts"][0].is_valid:
            residuals = np.abs(residuals).max(axis=1, keepdims=True)
        return pa.table(
            {
                "instance": pa.repeat(partition["instance"][0], width),
                "feature_idx": np.arange(width, dtype=np.int32),
                "n": np.full(width, len(unique_indices)),
                "excess": to_list_array(residuals),
            }
        )

    partition_counts = current.groupBy("instance").agg(
        F.ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    n_baseline = F.lit(baseline_sizes).cast("array<bigint>")[F.col("feature_idx")]
    return (
        current.select("instance", "live_id", encode_bins("features").alias("cells"))
        .join(
            broadcast_if_small(partition_counts.filter("parts > 1")), "instance", "left"
        )
        .withColumn("part", F.pmod(F.xxhash64("live_id"), "parts"))
        .groupBy("instance", "part")
        .applyInArrow(
            compute_residuals,
            "instance string, feature_idx int, n bigint, excess array<double>",
        )
        .select(
            "instance",
            "feature_idx",
            "n",
            F.posexplode("excess").alias("cell", "excess"),
        )
        .groupBy("instance", "feature_idx", "cell")
        .agg(F.sum("n").alias("n"), F.abs(F.sum("excess") / F.sum("n")).alias("gap"))
        .groupBy("instance", "feature_idx")
        .agg(
            n_baseline.alias("n_baseline"),
            F.max("n").alias("n_current"),
            F.when(n_baseline > 0, F.max("gap")).alias("ks_d"),
        )
    )
