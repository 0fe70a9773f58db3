"""Conversions between Arrow batches, Arrow list columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows``; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def scatter(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Put ``values`` at the positions where ``present`` is true, and nulls elsewhere."""
    if present.all():
        return values
    return values.take(pa.array(np.cumsum(present) - 1, mask=~present))
