"""A drift baseline index that is merged once and then read in place by any number of checks.

The index has one row per range partition of a feature: its distinct ``values`` up to ``highest``,
their ``counts``, and the number of values below and above the range. A drift check partitions the
current values at the same boundaries and joins them to those rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.kernels import gaps
from weirwatch.kernels import runs as kernel
from weirwatch.operators import distributions
from weirwatch.operators.distributions import RANGE_KEYS, RUNS_SCHEMA, RangePartitions
from weirwatch.session import cut_lineage, create_local_df

INDEX_SCHEMA = f"""{RUNS_SCHEMA}, range_no int, n_distinct bigint, highest double,
    baseline_below bigint, baseline_above bigint"""
# Broadcast threshold for current entries (16 bytes each); larger inputs use a shuffle join.
MAX_BROADCAST_ENTRIES = 4_000_000
# Entries per bundle. The join copies a baseline range per bundle, so larger ranges get larger ones.
BUNDLE_ENTRIES = 2**16
_ENTRIES_PER_RUN = 8


def index_runs(runs: DataFrame, width: int) -> DataFrame:
    """Merge the sorted runs of ``width`` features into `INDEX_SCHEMA` rows, at least one each."""
    ranges = RangePartitions.of(runs)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    empty_runs = [(feature, 0, [], [], 0) for feature in range(width)]
    padded_runs = ranges.runs.union(
        create_local_df(runs.sparkSession, empty_runs, f"{RUNS_SCHEMA}, range_no int")
    )

    def merge_range(group: pa.Table) -> pa.Table:
        values, cumulative_counts = kernel.merge(group)
        merged_columns = {
            "n": cumulative_counts[-1:],
            "values": [values],
            "counts": [np.diff(cumulative_counts)],
            "n_distinct": [len(values)],
            "highest": [values.max(initial=-np.inf)],
        }
        return pa.table(
            {name: group[name][:1] for name in group.column_names} | merged_columns,
            schema,
        )

    ranges_with_offsets = RangePartitions(
        padded_runs, ranges.capacity, ranges.is_cut
    ).with_offsets(baseline=F.col("n"))
    return ranges_with_offsets.runs.groupBy(*RANGE_KEYS).applyInArrow(
        merge_range, INDEX_SCHEMA
    )


class BaselineIndex:
    """Stored `index_runs` output, with range ``edges`` and per-feature ``sizes`` loaded once."""

    def __init__(self, index_df: DataFrame):
        self.rows = index_df
        range_stats = (
            index_df.select(*RANGE_KEYS, "n", "n_distinct", "highest")
            .toArrow()
            .to_pandas()
        )
        stats_by_feature = range_stats.sort_values(RANGE_KEYS).groupby("feature_idx")
        self.sizes = create_local_df(
            index_df.sparkSession,
            stats_by_feature[["n", "n_distinct"]].sum().itertuples(),
            "feature_idx int, n_baseline bigint, n_known bigint",
        )
        self._entries = range_stats.set_index(RANGE_KEYS).n_distinct.to_dict()
        self.edges = {}
        for feature, ranges in stats_by_feature:
            if len(ranges) > 1:
                upper_bounds = np.full(ranges.range_no.max() + 1, -np.inf)
                upper_bounds[ranges.range_no] = ranges.highest
                self.edges[feature] = np.maximum.accumulate(upper_bounds[:-1])

    def compare(
        self, current_runs: DataFrame, keys: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Apply `weirwatch.kernels.gaps.compare_groups` to every range that has current values.

        ``current_runs`` must already be split at this index's ``edges``.
        """
        # Timestamp keys arrive in the session time zone but must be returned in UTC.
        group_keys = [*keys, "feature_idx"]
        arrow_schema = to_arrow_schema(schema)

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                current = pa.Table.from_struct_array(range_row["current"].flatten())
                comparison = gaps.compare_groups(
                    gaps.side(range_row, range_row, "baseline"), current, group_keys
                )
                yield from comparison.cast(arrow_schema).to_batches()

        return self.rows.join(self._bundles(current_runs, keys), RANGE_KEYS).mapInArrow(
            compare_batches, schema
        )

    def _bundles(self, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect each range's runs into ``current`` arrays, salting to keep each array small."""
        ranges = RangePartitions(
            cut_lineage(runs), distributions.RANGE_ENTRIES, bool(self.edges)
        )
        entry_count = F.sum(F.array_size("values") + _ENTRIES_PER_RUN)
        range_sizes = ranges.runs.groupBy(*RANGE_KEYS).agg(entry_count).collect()
        bundle_counts = []
        for *range_key, n_entries in range_sizes:
            bundle_capacity = min(
                max(self._entries.get(tuple(range_key), 0), BUNDLE_ENTRIES),
                ranges.capacity,
            )
            bundle_counts.append((*range_key, math.ceil(n_entries / bundle_capacity)))
        bundle_counts_df = create_local_df(
            runs.sparkSession,
            bundle_counts,
            "feature_idx int, range_no int, copies int",
        )
        runs_with_offsets = ranges.with_offsets(keys, current=F.col("n")).runs
        bundles = (
            runs_with_offsets.join(F.broadcast(bundle_counts_df), RANGE_KEYS)
            .groupBy(
                *RANGE_KEYS,
                F.pmod(F.hash("feature_idx", *keys), "copies").alias("copy"),
            )
            .agg(F.collect_list(F.struct(*runs_with_offsets.columns)).alias("current"))
        )
        can_broadcast = (
            sum(n_entries for *_, n_entries in range_sizes) <= MAX_BROADCAST_ENTRIES
        )
        return F.broadcast(bundles) if can_broadcast else bundles.hint("merge")
