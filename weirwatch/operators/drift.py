"""Per-feature two-sample drift tests between baseline flows and current traffic.

Both samples hold raw, unstandardised values. ``baseline`` is the output of
`weirwatch.operators.distributions.build_sorted_runs`, or a stored index if it is reused often.
``current`` holds deduplicated live flows with complete vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.config import DriftParams
from weirwatch.functions.numbers import is_valid_vector, ratio_or_zero
from weirwatch.functions.p_values import chi_square_tail, kolmogorov_tail
from weirwatch.kernels import gaps
from weirwatch.operators.baseline_index import BaselineIndex
from weirwatch.operators.distributions import (
    RANGE_KEYS,
    RangePartitions,
    build_sorted_runs,
)
from weirwatch.session import broadcast_if_small

_COMPARISON_SCHEMA = "n_current bigint, n_matched bigint, n_unseen bigint, chi_square double, ks_d double"
_DISTANCE_SCHEMA = """feature_idx int, n_distinct bigint, divergence double, area double,
    baseline_share double, current_share double, mean double, scatter double"""


def get_latest_flows(
    flows: DataFrame, width: int, limit: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` valid flows per group, ranked by ``recency`` (1 is newest).

    Ranking uses only IDs and timestamps, and each task keeps only its top ``limit`` rows per group
    before the shuffle. Vectors are joined back to the selected IDs afterwards.
    """
    valid_df = flows.where(is_valid_vector(F.col("features"), width))
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("live_id"))
    latest_ids = (
        valid_df.select(*keys, "ts", "live_id")
        .distinct()
        .select("live_id", F.row_number().over(recency_window).alias("recency"))
        .where(F.col("recency") <= limit)
    )
    return valid_df.join(broadcast_if_small(latest_ids), "live_id").dropDuplicates(
        ["live_id"]
    )


def ks_tests(
    baseline: DataFrame, current: DataFrame, params: DriftParams = DriftParams()
) -> DataFrame:
    """Run the asymptotic Kolmogorov-Smirnov test on each feature with values in either sample."""
    return (
        ks_distances(baseline, current)
        .withColumn("p_value", _ks_p_value())
        .withColumn("drifted", _is_significant(params))
    )


def ks_distances(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance ``ks_d`` per group and feature."""
    stats_df = _compute_test_statistics(baseline, current, keys, few_values=0)
    return stats_df.select(*keys, "feature_idx", "n_baseline", "n_current", "ks_d")


def chi_square_tests(
    baseline: DataFrame, current: DataFrame, params: DriftParams = DriftParams()
) -> DataFrame:
    """Run Pearson's chi-square test on low-cardinality features with values in both samples."""
    counts = _low_cardinality_counts(
        _union_baseline_and_current(baseline, build_sorted_runs(current)),
        params.few_values,
    )
    feature_window = Window.partitionBy("feature_idx")
    n, m = (F.col(name).cast("double") for name in ("n_baseline", "n_current"))
    term = gaps.chi_square_term(F.col("baseline"), F.col("current"), n, m)
    return (
        counts.withColumns(
            {
                f"n_{side}": F.sum(side).over(feature_window)
                for side in _split_amount_by_side("n")
            }
        )
        .where((n > 0) & (m > 0))
        .groupBy("feature_idx", "n_baseline", "n_current")
        .agg(
            _n_distinct_if_low_cardinality().cast("int").alias("n_distinct"),
            F.sum(term).alias("chi_square"),
        )
        .where(F.col("n_distinct") <= params.few_values)
        .select("feature_idx", "n_distinct", "n_baseline", "n_current", "chi_square")
        .withColumn("p_value", _chi_square_p_value())
        .withColumn("drifted", _is_significant(params))
    )


def drift_distances(
    baseline: DataFrame, current: DataFrame, params: DriftParams = DriftParams()
) -> DataFrame:
    """Compute each feature's drift magnitude, which unlike a p-value does not scale with row count.

    Low-cardinality features use the Jensen-Shannon distance. The rest use the Wasserstein distance,
    normalised by the baseline standard deviation.
    """
    ranges = RangePartitions.of(
        _union_baseline_and_current(baseline, build_sorted_runs(current))
    ).with_offsets(**_split_amount_by_side("n"))
    baseline_share = F.col("baseline_share")
    mean = F.col("mean")
    variance = F.sum(F.col("scatter") + baseline_share * (mean - F.col("centre")) ** 2)
    stddev = F.greatest(F.sqrt(variance), F.lit(params.smallest_deviation))
    is_low_cardinality = F.sum("n_distinct") <= params.few_values
    return (
        ranges.runs.groupBy(*RANGE_KEYS)
        .applyInArrow(gaps.measure_distances, _DISTANCE_SCHEMA)
        .withColumn(
            "centre",
            F.sum(baseline_share * mean).over(Window.partitionBy("feature_idx")),
        )
        .groupBy("feature_idx")
        .agg(
            F.when(is_low_cardinality, "jensen_shannon")
            .otherwise("wasserstein")
            .alias("method"),
            F.when(is_low_cardinality, F.sqrt(F.abs(F.sum("divergence"))))
            .otherwise(F.abs(F.sum("area")) / stddev)
            .alias("distance"),
            ((F.sum(baseline_share) > 0) & (F.sum("current_share") > 0)).alias(
                "has_both_sides"
            ),
        )
        .where("has_both_sides")
        .drop("has_both_sides")
        .withColumn("drifted", F.col("distance") >= params.distance_threshold)
    )


def feature_tests(
    baseline: DataFrame | BaselineIndex,
    current: DataFrame,
    keys: Sequence[str] = (),
    params: DriftParams = DriftParams(),
) -> DataFrame:
    """Test every feature of every group of current flows against the same baseline.

    Low-cardinality features use Pearson's chi-square test; the rest use Kolmogorov-Smirnov.
    """
    is_low_cardinality = F.col("n_distinct") <= params.few_values
    p_value = F.when(is_low_cardinality, _chi_square_p_value()).otherwise(_ks_p_value())
    return (
        _compute_test_statistics(baseline, current, keys, params.few_values)
        .withColumn("method", F.when(is_low_cardinality, "chi_square").otherwise("ks"))
        .withColumn("p_value", p_value)
        .withColumn(
            "drifted", _is_significant(params) & (F.col("n_current") >= params.min_rows)
        )
    )


def detect_drift(
    test_results: DataFrame,
    keys: Sequence[str],
    n_features: int,
    params: DriftParams = DriftParams(),
) -> DataFrame:
    """Aggregate the results of `feature_tests` into one drift decision per group."""
    drifted_share = ratio_or_zero(F.col("n_drifted_features"), F.lit(n_features))
    has_enough_rows = F.col("n_current") >= params.min_rows
    return (
        test_results.groupBy(*keys)
        .agg(
            F.coalesce(F.max("n_current"), F.lit(0)).alias("n_current"),
            F.count_if("drifted").cast("int").alias("n_drifted_features"),
        )
        .select(
            *keys,
            "n_current",
            (has_enough_rows & (drifted_share >= params.drifted_share)).alias(
                "drift_detected"
            ),
            "n_drifted_features",
            F.lit(n_features).alias("n_features_total"),
            F.round(drifted_share, 4).alias("share_drifted"),
            F.when(has_enough_rows, "ok").otherwise("too_few_rows").alias("status"),
        )
    )


def _compute_test_statistics(
    baseline: DataFrame | BaselineIndex,
    current: DataFrame,
    keys: Sequence[str],
    few_values: int,
) -> DataFrame:
    """Compute both sample sizes, ``ks_d`` and ``chi_square`` per group and feature.

    Low-cardinality features also get ``n_distinct``.
    """
    group_cols = [*keys, "feature_idx"]
    is_indexed = isinstance(baseline, BaselineIndex)
    current_runs = _build_grouped_runs(
        current, keys, baseline.edges if is_indexed else None
    )
    schema = StructType.fromDDL(
        f"{current_runs.select(*group_cols).schema.toDDL()}, {_COMPARISON_SCHEMA}"
    )
    if is_indexed:
        range_stats = baseline.compare(current_runs, keys, schema)
        baseline_sizes = baseline.sizes
    else:
        ranges = RangePartitions.of(_union_baseline_and_current(baseline, current_runs))
        range_stats = _compare_ranges(ranges, keys, schema)
        baseline_sizes = (
            _low_cardinality_counts(ranges.runs.where("is_baseline"), few_values)
            .groupBy("feature_idx")
            .agg(
                F.sum("baseline").alias("n_baseline"),
                _n_distinct_if_low_cardinality().alias("n_known"),
            )
        )
    feature_stats = range_stats.groupBy(*group_cols).agg(
        F.max("ks_d").alias("ks_d"),
        *[
            F.sum(c).alias(c)
            for c in ("n_current", "n_matched", "n_unseen", "chi_square")
        ],
    )
    if keys:
        joined_df = feature_stats.join(
            F.broadcast(baseline_sizes), "feature_idx", "left"
        )
    else:
        joined_df = feature_stats.join(baseline_sizes, "feature_idx", "full")
    n, m = F.col("n_baseline"), F.col("n_current")
    baseline_only_terms = (n - F.col("n_matched")) * F.try_divide(m, n)
    return joined_df.fillna(0, ["n_baseline", "n_current"]).select(
        *group_cols,
        n,
        m,
        (F.col("n_known") + F.col("n_unseen")).alias("n_distinct"),
        F.when(n > 0, F.col("ks_d")).alias("ks_d"),
        (F.col("chi_square") + baseline_only_terms).alias("chi_square"),
    )


def _compare_ranges(
    ranges: RangePartitions, keys: Sequence[str], schema: StructType
) -> DataFrame:
    side_counts = _split_amount_by_side("n")
    group_cols = [*keys, "feature_idx"]
    offset_ranges = ranges.with_offsets(baseline=side_counts["baseline"])
    # Timestamp keys arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return (
        _salt_skewed_ranges(
            offset_ranges.with_offsets(keys, current=side_counts["current"]), keys
        )
        .groupBy(*RANGE_KEYS, "copy")
        .applyInArrow(
            lambda runs: gaps.compare_range(runs, group_cols).cast(arrow_schema), schema
        )
    )


def _build_grouped_runs(
    current: DataFrame, keys: Sequence[str], edges: dict | None
) -> DataFrame:
    """Build sorted runs for each group.

    Range partitioning keeps a small group in one run and spreads a large one across tasks.
    """
    if keys:
        current = current.repartitionByRange(*keys, "live_id").sortWithinPartitions(
            *keys
        )
    return build_sorted_runs(current, keys, edges=edges)


def _salt_skewed_ranges(ranges: RangePartitions, keys: Sequence[str]) -> DataFrame:
    """Salt oversized ranges by group, replicating their baseline runs for each salt (``copy``).

    Range edges cannot split a single value, and a frequent value has an entry in every group.
    """
    if not (keys and ranges.is_cut):
        return ranges.runs.withColumn("copy", F.lit(0))
    n_entries = F.sum(_split_amount_by_side(F.array_size("values"))["current"])
    salt_counts = ranges.runs.groupBy(*RANGE_KEYS).agg(
        (F.floor(n_entries / ranges.capacity) + 1).alias("copies")
    )
    salts = F.when(
        F.col("is_baseline"), F.sequence(F.lit(0), F.col("copies") - 1)
    ).otherwise(F.array(F.pmod(F.hash(*keys), "copies")))
    joined_df = ranges.runs.join(broadcast_if_small(salt_counts), RANGE_KEYS)
    return joined_df.withColumn("copy", F.explode(salts))


def _union_baseline_and_current(
    baseline: DataFrame, current_runs: DataFrame
) -> DataFrame:
    return baseline.withColumn("is_baseline", F.lit(True)).unionByName(
        current_runs.withColumn("is_baseline", F.lit(False)), allowMissingColumns=True
    )


def _split_amount_by_side(amount: Column | str) -> dict[str, Column]:
    amount = F.col(amount) if isinstance(amount, str) else amount
    baseline = F.when(F.col("is_baseline"), amount).otherwise(0)
    return {"baseline": baseline, "current": amount - baseline}


def _low_cardinality_counts(runs: DataFrame, few_values: int) -> DataFrame:
    """Count each value per sample; runs with over ``few_values`` entries are counted under null."""
    entries = F.when(
        F.array_size("values") <= few_values, F.arrays_zip("values", "counts")
    )
    side_counts = _split_amount_by_side(F.coalesce("count", "n"))
    return (
        runs.select("*", F.inline_outer(entries).alias("value", "count"))
        .groupBy("feature_idx", "value")
        .agg(*[F.sum(count).alias(side) for side, count in side_counts.items()])
    )


def _n_distinct_if_low_cardinality() -> Column:
    return F.when(F.count("*") == F.count("value"), F.count("*"))


def _chi_square_p_value() -> Column:
    return chi_square_tail(F.col("chi_square"), F.col("n_distinct") - 1)


def _ks_p_value() -> Column:
    n = F.col("n_baseline").cast("double")
    m = F.col("n_current")
    return kolmogorov_tail(F.col("ks_d") * F.sqrt(n * m / (n + m)))


def _is_significant(params: DriftParams) -> Column:
    return F.coalesce(F.col("p_value") < params.significance, F.lit(False))
