"""Tests that a batch of flows is sorted a few features at a time to limit peak memory."""

import numpy as np

from weirwatch.kernels import runs
from weirwatch.operators.distributions import build_sorted_runs


def test_wide_batch_is_sorted_in_feature_slices(spark, monkeypatch):
    original_sort_columns = runs.sort_columns

    def sort_with_size_limit(matrix, *args):
        if matrix.size > 200_000:
            raise MemoryError(f"{matrix.size} values at once")
        return original_sort_columns(matrix, *args)

    monkeypatch.setattr(runs, "sort_columns", sort_with_size_limit)
    vectors_df = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "transform(sequence(0, 69), i -> double(id % 4 + i)) AS features"
    )
    actual = build_sorted_runs(
        vectors_df, limits=(np.arange(70.0), np.arange(70.0) + 2)
    ).collect()
    assert sorted(actual) == [
        (i, 10_000, [i, i + 1, i + 2], [2500, 2500, 5000]) for i in range(70)
    ]
