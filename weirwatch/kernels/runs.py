"""Sorted runs: a feature's distinct ``values`` in ascending order, with their ``counts``."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sort_columns(
    matrix: np.ndarray, rank_error: float = 0.0, first: int = 0
) -> dict[str, pa.Array]:
    """Build a sorted run for each column with finite values, numbering columns from ``first``.

    If ``rank_error`` is set, each column is split into bins holding that fraction of its values,
    and values are replaced by their bin's minimum. This compresses the run while keeping the
    normalised rank error within ``rank_error``.
    """
    sorted_values = np.ascontiguousarray(
        np.where(np.isfinite(matrix), matrix + 0.0, np.nan).T
    )
    sorted_values.sort(axis=1)
    mask = ~np.isnan(sorted_values)
    sizes = mask.sum(axis=1)
    if rank_error:
        for column, size in zip(sorted_values, sizes):
            stride = max(1, int(size * rank_error))
            column[:size] = column[:size:stride].repeat(stride)[:size]

    mask[:, :-1] &= sorted_values[:, :-1] != sorted_values[:, 1:]
    feature, last_idx = np.nonzero(mask)
    starts = np.flatnonzero(np.diff(feature, prepend=-1))
    counts = np.diff(last_idx, prepend=-1)
    counts[starts] = last_idx[starts] + 1
    runs = _pack(starts, sorted_values[mask], counts)
    return {"feature_idx": pa.array(first + feature[starts], pa.int32()), **runs}


def split_runs(runs: pa.RecordBatch, edges: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Split each run at its feature's range boundaries and label the segments with ``range_no``."""
    run_idx, values, counts = flatten_runs(runs)
    bounds = np.searchsorted(run_idx, np.arange(len(runs) + 1))
    range_no = np.zeros(len(values), dtype=np.int32)
    for feature, start, end in zip(runs["feature_idx"].to_pylist(), bounds, bounds[1:]):
        if feature in edges:
            range_no[start:end] = np.searchsorted(edges[feature], values[start:end])
    starts = np.flatnonzero(
        np.diff(run_idx, prepend=-1) | np.diff(range_no, prepend=-1)
    )
    segments = _pack(starts, values, counts) | {"range_no": pa.array(range_no[starts])}
    metadata = runs.drop_columns(["n", "values", "counts"]).take(run_idx[starts])
    return pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns)) | segments
    )


def flatten_runs(
    runs: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten runs into parallel arrays of run indices, values and counts."""
    lengths = pc.list_value_length(runs["values"]).to_numpy()
    values, counts = (
        pc.list_flatten(runs[name]).to_numpy() for name in ("values", "counts")
    )
    return np.arange(len(runs)).repeat(lengths), values, counts


def merge(runs: pa.Table, n_below: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs into sorted distinct values and cumulative counts.

    The counts start at ``n_below``, with one entry before each value and one after the last.
    """
    values, counts = (
        pc.list_flatten(runs[name]).to_numpy() for name in ("values", "counts")
    )
    if len(runs) > 1:
        values, inverse = np.unique(values, return_inverse=True)
        counts = np.bincount(inverse, counts, len(values)).astype(np.int64)
    ranks = np.concatenate([[n_below], counts])
    return values, ranks.cumsum(out=ranks)


def _pack(
    starts: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    offsets = np.append(starts, len(values)).astype(np.int32)
    return {
        "n": pa.array(np.add.reduceat(counts, starts)),
        "values": pa.ListArray.from_arrays(offsets, values),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
