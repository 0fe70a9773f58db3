"""Compute the distributions of all features at once, for exact medians and drift tests.

Exploding to one row per flow and feature would multiply the row count by seventy. Instead, each
task sorts a batch of flows into one run per feature, storing a repeated value as a single entry
with a count. Runs are then split at shared range edges, so a shuffle groups ranges of bounded
size rather than all values of a large feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch.kernels import runs as kernel
from weirwatch.kernels.arrays import coalesce_batches, to_matrix
from weirwatch.session import broadcast_if_small, cut_lineage

RUNS_SCHEMA = "feature_idx int, n bigint, values array<double>, counts array<bigint>"
RANGE_KEYS = ["feature_idx", "range_no"]
RANGE_ENTRIES = 1_000_000
MAX_RANGES = 20_000
_BATCH_ROWS = 50_000
# Values per sorted slice and entries per output batch. Sorting needs ten times the slice's memory.
_SLICE_VALUES = 2**17
_PROBES_PER_RANGE = 50


def build_sorted_runs(
    vectors: DataFrame,
    keys: Sequence[str] = (),
    rank_error: float = 0.0,
    limits: tuple[np.ndarray, np.ndarray] | None = None,
    edges: dict[int, np.ndarray] | None = None,
) -> DataFrame:
    """Sort finite ``features`` values into rows of ``keys`` and `RUNS_SCHEMA`, without a shuffle.

    Two options reduce run size: ``rank_error`` sets the allowed relative rank error, and
    ``limits`` clips each feature to its own lower and upper bound. Passing ``edges`` gives the same
    result as calling `split_runs_by_range`, but avoids a second Python worker per task.
    """
    keys = list(keys)

    def sort_slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
        matrix = to_matrix(table["features"])
        for row_indices in _row_indices_by_group(table, keys):
            step = max(_SLICE_VALUES // len(row_indices), 1)
            for start in range(0, matrix.shape[1], step):
                feature_slice = slice(start, start + step)
                values = (
                    matrix[row_indices, feature_slice]
                    if keys
                    else matrix[:, feature_slice]
                )
                if limits is not None:
                    clipped = values.clip(*(limit[feature_slice] for limit in limits))
                    values = np.where(np.isfinite(values), clipped, np.nan)
                runs = kernel.sort_columns(values, rank_error, start)
                key_cols = {
                    name: pa.repeat(table[name][row_indices[0]], len(runs["n"]))
                    for name in keys
                }
                batch = pa.record_batch(key_cols | runs)
                yield kernel.split_runs(batch, edges) if edges else batch

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_entries = [], 0
        for runs in chain.from_iterable(
            map(sort_slices, coalesce_batches(batches, _BATCH_ROWS))
        ):
            buffer.append(runs)
            n_entries += len(runs["values"].values)
            if n_entries >= _SLICE_VALUES:
                yield pa.concat_batches(buffer)
                buffer, n_entries = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    run_schema = StructType.fromDDL(
        f"{RUNS_SCHEMA}, range_no int" if edges else RUNS_SCHEMA
    )
    schema = StructType(
        vectors.select(*keys).schema.fields + run_schema.fields
    ).toNullable()
    runs = vectors.select(*keys, "features").mapInArrow(sort_partition, schema)
    return split_runs_by_range(runs, edges) if edges == {} else runs


def split_runs_by_range(runs: DataFrame, edges: dict[int, np.ndarray]) -> DataFrame:
    """Split runs at each feature's ``edges`` and add a ``range_no`` to each segment."""
    single_range_df = runs.withColumn("range_no", F.lit(0))
    output_cols = single_range_df.columns

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel.split_runs(batch, edges).select(output_cols) for batch in batches
        )

    return (
        runs.mapInArrow(split_batches, single_range_df.schema.toNullable())
        if edges
        else single_range_df
    )


@dataclass(frozen=True)
class RangePartitions:
    """Materialised runs with a ``range_no``. A range has about ``capacity`` entries, plus ties."""

    runs: DataFrame
    capacity: int
    is_cut: bool

    @classmethod
    def of(cls, runs: DataFrame) -> RangePartitions:
        """Partition runs, exceeding `RANGE_ENTRIES` only to keep a feature within `MAX_RANGES`."""
        runs = cut_lineage(runs)
        sizes = runs.groupBy("feature_idx").agg(F.sum(F.array_size("values"))).collect()
        max_size = max((size for _, size in sizes), default=0)
        capacity = max(RANGE_ENTRIES, math.ceil(max_size / MAX_RANGES))
        if max_size <= capacity:
            return cls(split_runs_by_range(runs, {}), capacity, False)
        return cls(
            cut_lineage(
                split_runs_by_range(runs, _compute_range_edges(runs, capacity))
            ),
            capacity,
            True,
        )

    def with_offsets(
        self, keys: Sequence[str] = (), **amounts: Column
    ) -> RangePartitions:
        """Add ``<amount>_below`` and ``<amount>_above``: group sums in lower and higher ranges."""
        running_window = Window.partitionBy(*keys, "feature_idx").orderBy("range_no")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = {}
        for name in amounts:
            offsets[f"{name}_below"] = F.sum(name).over(running_window) - F.col(name)
            offsets[f"{name}_above"] = F.sum(name).over(full_window) - F.sum(name).over(
                running_window
            )
        if not self.is_cut:
            return replace(
                self, runs=self.runs.withColumns(dict.fromkeys(offsets, F.lit(0)))
            )
        sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        offsets_df = (
            self.runs.groupBy(*keys, *RANGE_KEYS)
            .agg(*sums)
            .withColumns(offsets)
            .drop(*amounts)
        )
        joined_df = self.runs.join(
            broadcast_if_small(offsets_df), [*keys, *RANGE_KEYS], "left"
        )
        return replace(self, runs=joined_df)


def order_statistics(runs: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return each feature's ``n_values`` and the sorted ``neighbours`` of the given quantiles.

    Each probability ``p`` adds the values at the floor and ceiling of rank ``p * (n_values - 1)``.
    """
    probabilities = np.array(probabilities)

    def find_neighbours(group: pa.Table) -> pa.Table:
        values, cum_counts = kernel.merge(group, group["n_below"][0].as_py())
        total = cum_counts[-1] + group["n_above"][0].as_py()
        ranks = np.concatenate(
            [
                np.floor(probabilities * (total - 1)),
                np.ceil(probabilities * (total - 1)),
            ]
        )
        ranks_in_range = ranks[(ranks >= cum_counts[0]) & (ranks < cum_counts[-1])]
        neighbours = values[np.searchsorted(cum_counts, ranks_in_range, "right") - 1]
        return pa.table(
            {
                "feature_idx": group["feature_idx"][:1],
                "n_values": [total],
                "found": [neighbours],
            }
        )

    return (
        RangePartitions.of(runs)
        .with_offsets(n=F.col("n"))
        .runs.groupBy(*RANGE_KEYS)
        .applyInArrow(
            find_neighbours, "feature_idx int, n_values bigint, found array<double>"
        )
        .groupBy("feature_idx", "n_values")
        .agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("neighbours"))
    )


def _row_indices_by_group(table: pa.Table, keys: list[str]) -> Sequence[np.ndarray]:
    row_indices = np.arange(len(table))
    if not keys:
        return [row_indices]
    indexed = table.select(keys).append_column("row", pa.array(row_indices))
    return (
        indexed.group_by(keys, use_threads=False)
        .aggregate([("row", "list")])[-1]
        .to_numpy()
    )


def _compute_range_edges(runs: DataFrame, capacity: int) -> dict[int, np.ndarray]:
    """Sample runs at a fixed stride to find edges that split each feature into balanced ranges.

    Each feature has at most `MAX_RANGES` edges, with a fixed number of samples per edge.
    """
    stride = math.ceil(capacity / _PROBES_PER_RANGE)
    first_idx = F.col("first")
    last_idx = F.array_size("values") - 1
    sample_rank = F.row_number().over(
        Window.partitionBy("feature_idx").orderBy("value")
    )
    edges = (
        runs.withColumn(
            "first", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(stride))
        )
        .filter(first_idx <= last_idx)
        .withColumn("place", F.explode(F.sequence(first_idx, last_idx, F.lit(stride))))
        .select("feature_idx", F.get("values", "place").alias("value"))
        .withColumn("probe_no", sample_rank)
        .filter(F.col("probe_no") % (capacity // stride) == 0)
        .groupBy("feature_idx")
        .agg(F.collect_set("value"))
    )
    return {feature_idx: np.sort(values) for feature_idx, values in edges.collect()}
