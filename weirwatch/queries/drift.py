"""Queries that detect data drift between the training flows and live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import DriftParams
from weirwatch.operators import drift
from weirwatch.operators.columns import as_vectors, name_at
from weirwatch.operators.distributions import build_sorted_runs
from weirwatch.operators.drift_grid import grid_distances
from weirwatch.operators.sampling import uniform_sample
from weirwatch.operators.scoring import filter_scorable
from weirwatch.plans.drift_check import check_instances, store_baseline
from weirwatch.queries import inputs
from weirwatch.session import create_local_df, new_scratch_dir
from weirwatch.sources import store, tables
from weirwatch.sources.tables import table_path
from weirwatch.streaming.drift import buffer_recent_flows, track_drift_windows

BASELINE_SAMPLE_ROWS = 1_000


def drift_baseline_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a reproducible sample of 1,000 complete training flows."""
    flows_df, _ = inputs.load_complete_flows(spark, data_dir)
    sample_df = uniform_sample(flows_df, BASELINE_SAMPLE_ROWS).select(
        "sample_no", "flow_id", "features"
    )
    return store.replace_table(sample_df, new_scratch_dir(spark, "baseline-sample"))


def recent_flow_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 scorable flows across all instances, newest first."""
    live_df = tables.load(spark, data_dir, "live_flows")
    latest_df = drift.get_latest_flows(
        live_df, inputs.N_FEATURES, DriftParams.buffer_rows
    )
    return latest_df.select("recency", "live_id", "ts", "instance", "features")


def recent_flow_buffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer the latest 500 scorable flows per instance with a streaming job."""
    live_path = table_path(data_dir, "live_flows")
    buffers_df = buffer_recent_flows(
        spark, live_path, data_dir, new_scratch_dir(spark, "buffers")
    )
    return buffers_df.select("instance", "recency", "live_id", "ts", "features")


def drift_ks_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each feature over all live traffic."""
    baseline_df, current_df, names = _load_baseline_and_current(spark, data_dir)
    return (
        create_local_df(spark, enumerate(names), "feature_idx int, feature string")
        .join(drift.ks_tests(baseline_df, current_df), "feature_idx", "left")
        .fillna({"n_baseline": 0, "n_current": 0, "drifted": False})
        .drop("feature_idx")
    )


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov distance per instance and feature, to within 0.02."""
    names = tables.feature_names(spark, data_dir)
    training_df = as_vectors(tables.load(spark, data_dir, "flows"), names)
    live_df = filter_scorable(tables.load(spark, data_dir, "live_flows"), len(names))
    return _with_feature_names(grid_distances(training_df, live_df, len(names)), names)


def drift_chi_square_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on low-cardinality features (e.g. flags) over all live traffic."""
    baseline_df, current_df, names = _load_baseline_and_current(spark, data_dir)
    return _with_feature_names(drift.chi_square_tests(baseline_df, current_df), names)


def drift_distance_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift distances, for inputs so large that every test is significant."""
    baseline_df, current_df, names = _load_baseline_and_current(spark, data_dir)
    return _with_feature_names(drift.drift_distances(baseline_df, current_df), names)


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each instance's latest 500 flows for drift."""
    live_path = table_path(data_dir, "live_flows")
    out_dir = new_scratch_dir(spark, "drift-check")
    return check_instances(
        spark, live_path, data_dir, _prepare_baseline_dir(spark, data_dir), out_dir
    )


def drift_check_sampled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check against a 1,000-flow baseline sample, which is cheap to do often."""
    baseline_dir = _prepare_baseline_dir(spark, data_dir, BASELINE_SAMPLE_ROWS)
    live_path = table_path(data_dir, "live_flows")
    out_dir = new_scratch_dir(spark, "drift-check")
    return check_instances(spark, live_path, data_dir, baseline_dir, out_dir)


def drift_feature_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature drift test results for each instance's latest 500 flows."""
    baseline_df, _, names = _load_baseline_and_current(spark, data_dir)
    live_df = tables.load(spark, data_dir, "live_flows")
    buffers_df = drift.get_latest_flows(
        live_df, len(names), DriftParams.buffer_rows, ["instance"]
    )
    results_df = _with_feature_names(
        drift.feature_tests(baseline_df, buffers_df, ["instance"]), names
    )
    return results_df.select(
        "instance", "feature", "n_current", "method", "p_value", "drifted"
    )


def drift_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift across all instances per ten-minute window with a streaming job."""
    live_path = table_path(data_dir, "live_flows")
    out_dir = new_scratch_dir(spark, "drift-windows")
    history_df = track_drift_windows(
        spark, live_path, _prepare_baseline_dir(spark, data_dir), out_dir
    )
    return history_df.select(
        "window_start",
        "n_current",
        "n_drifted_features",
        "share_drifted",
        "drift_detected",
    )


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    names = tables.feature_names(spark, data_dir)
    training_df = as_vectors(tables.load(spark, data_dir, "flows"), names)
    return (
        build_sorted_runs(training_df),
        inputs.load_distinct_live_flows(spark, data_dir),
        names,
    )


def _with_feature_names(df: DataFrame, names: list[str]) -> DataFrame:
    named_df = df.withColumn("feature_idx", name_at(names, F.col("feature_idx")))
    return named_df.withColumnRenamed("feature_idx", "feature")


def _prepare_baseline_dir(
    spark: SparkSession, data_dir: str, sample_rows: int | None = None
) -> str:
    baseline_dir = new_scratch_dir(spark, "baseline")
    params = DriftParams(baseline_rows=sample_rows)
    store_baseline(spark, table_path(data_dir, "flows"), data_dir, baseline_dir, params)
    return baseline_dir
