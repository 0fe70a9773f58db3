"""Running totals and exact quantiles that distribute large groups across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.session import broadcast_if_small, cut_lineage

SMALL_GROUP_ROWS = 200_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``<col>_running`` (current row included) and ``<col>_total`` for ``sum_cols``.

    Rows are evenly range-partitioned, so a large group spans many tasks. Each partition computes
    local sums and adds the group's offsets from other partitions. ``order_by`` must be unique
    within a group, and keys must not be null.
    """
    partitioned = cut_lineage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"{name}_running": F.sum(name).over(running_window) for name in sum_cols}
    sums |= {f"{name}_total": F.sum(name).over(total_window) for name in sum_cols}
    n_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    summed = partitioned.repartitionById(n_partitions, "_slice").withColumns(sums)
    if n_partitions > 1:
        # Safe to broadcast: at most two groups per partition (first and last) span partitions.
        offsets = F.broadcast(_compute_slice_offsets(partitioned, keys, sum_cols))
        summed = summed.join(offsets, [*keys, "_slice"], "left").withColumns(
            {
                name: F.col(name) + F.coalesce(f"_other_{name}", F.lit(0))
                for name in sums
            }
        )
    return summed.select(*df.columns, *sums)


def _compute_slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "_slice",
            F.count("*").over(group_window).alias("_slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"_other_{name}_running")
                for name in sum_cols
            ],
            *[
                (F.sum(n).over(group_window) - F.col(n)).alias(f"_other_{n}_total")
                for n in sum_cols
            ],
        )
        .filter(F.col("_slices") > 1)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute interpolated quantiles of ``value`` per group, with the group size as ``n_values``.

    Rows are deduplicated on all columns. Groups with at most ``small_group_rows`` input rows are
    ranked in a single task; larger groups use `running_totals`.
    """
    group_sizes = df.groupBy(*keys).count()
    large_keys = broadcast_if_small(
        group_sizes.filter(F.col("count") > small_group_rows).select(*keys)
    )
    if large_keys.isEmpty():
        return _interpolate_quantiles(_rank_small_groups(df, keys), keys, quantiles)
    small_ranked = _rank_small_groups(
        df.join(large_keys, list(keys), "left_anti"), keys
    )
    large_ranked = _rank_large_groups(
        df.join(large_keys, list(keys), "left_semi"), keys
    )
    return _interpolate_quantiles(small_ranked, keys, quantiles).unionByName(
        _interpolate_quantiles(large_ranked, keys, quantiles)
    )


def _rank_small_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy("value")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = {
        "count_running": F.row_number().over(rank_window),
        "count_total": F.count("*").over(total_window),
    }
    return df.repartition(*keys).distinct().withColumns(ranks)


def _rank_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = df.distinct().groupBy(*keys, "value").count()
    return running_totals(counts, keys, ["value"], ["count"])


def _interpolate_quantiles(
    ranked: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def interpolate(q: float) -> Column:
        position = (F.col("count_total") - 1) * q
        lower = F.min(
            F.when(F.col("count_running") > F.floor(position), F.col("value"))
        )
        upper = F.min(F.when(F.col("count_running") > F.ceil(position), F.col("value")))
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return ranked.groupBy(*keys).agg(
        F.max("count_total").alias("n_values"),
        *[interpolate(q).alias(name) for name, q in quantiles.items()],
    )
