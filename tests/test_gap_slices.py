"""Tests that groups are compared with a baseline a few at a time to limit peak memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from weirwatch.kernels import gaps, runs


def test_compare_groups_limits_peak_memory(monkeypatch):
    rng = np.random.default_rng(0)
    baseline = (
        *runs.merge(pa.table(runs.sort_columns(rng.normal(size=(900, 1))))),
        900.0,
    )
    current_runs = runs.sort_columns(rng.normal(size=(500, 2_000)))
    zeros = np.zeros(2_000, np.int64)
    extra_cols = {
        "group": np.arange(2_000) % 700,
        "current_below": zeros,
        "current_above": zeros,
    }
    current = pa.table(current_runs | extra_cols)

    tracemalloc.start()
    sliced_result = gaps.compare_groups(baseline, current, ["group"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * current.nbytes

    monkeypatch.setattr(gaps, "_SLICE_ENTRIES", 10**9)
    assert sliced_result.equals(gaps.compare_groups(baseline, current, ["group"]))
