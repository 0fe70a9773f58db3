"""Store the drift baseline and check recent traffic against it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import DriftParams
from weirwatch.operators import drift
from weirwatch.operators.baseline_index import INDEX_SCHEMA, BaselineIndex, index_runs
from weirwatch.operators.columns import name_at
from weirwatch.operators.distributions import build_sorted_runs
from weirwatch.operators.sampling import uniform_sample
from weirwatch.plans.flows import read_vectors
from weirwatch.plans.stages import run_stage
from weirwatch.session import cut_lineage
from weirwatch.sources import files, store, tables
from weirwatch.sources.models import resolve_model_dir

FEATURES_FILE = "features.json"
# Keep row groups small: each sorted run is a large row, and readers decode a whole group at once.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 10,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Baseline:
    """Frequency distribution of each feature's raw values in the training flows."""

    index: BaselineIndex
    features: list[str]


def build_baseline_runs(
    spark: SparkSession,
    flows_path: str,
    features: list[str],
    params: DriftParams = DriftParams(),
) -> DataFrame:
    """Build the training distribution as sorted runs, sampling if ``baseline_rows`` is set."""
    vectors = read_vectors(
        spark, flows_path, features, complete=bool(params.baseline_rows)
    )
    if params.baseline_rows:
        vectors = uniform_sample(vectors, params.baseline_rows, params.baseline_seed)
    return build_sorted_runs(vectors)


def store_baseline(
    spark: SparkSession,
    flows_path: str,
    model: str,
    baseline_dir: str,
    params: DriftParams = DriftParams(),
) -> None:
    """Publish the drift baseline for a model's features, from all flows or from a sample."""
    features = tables.feature_names(spark, resolve_model_dir(spark, model))
    refresh_baseline(spark, flows_path, features, baseline_dir, params)


def refresh_baseline(
    spark: SparkSession,
    flows_path: str,
    features: list[str],
    baseline_dir: str,
    params: DriftParams = DriftParams(),
) -> Baseline:
    """Return the stored baseline, recomputing it only if the flows, features or sample changed."""

    def write_baseline(staging_dir: str) -> None:
        index = index_runs(
            build_baseline_runs(spark, flows_path, features, params), len(features)
        )
        index.write.options(**_SMALL_ROW_GROUPS).parquet(
            tables.table_path(staging_dir, "index")
        )
        files.write_json(spark, f"{staging_dir}/{FEATURES_FILE}", features)

    inputs = {
        "flows": files.fingerprint(spark, flows_path),
        "features": features,
        "sample": [params.baseline_rows, params.baseline_seed],
    }
    run_stage(spark, baseline_dir, inputs, write_baseline)
    return load_baseline(spark, baseline_dir)


def load_baseline(spark: SparkSession, baseline_dir: str) -> Baseline | None:
    version_dir = store.latest_version_path(spark, baseline_dir)
    if version_dir is None:
        return None
    index = spark.read.schema(INDEX_SCHEMA).parquet(
        tables.table_path(version_dir, "index")
    )
    return Baseline(
        BaselineIndex(index), files.read_json(spark, f"{version_dir}/{FEATURES_FILE}")
    )


def check_instances(
    spark: SparkSession,
    live_path: str,
    model: str,
    baseline_dir: str,
    out_dir: str,
    params: DriftParams = DriftParams(),
) -> DataFrame:
    """Check each instance's latest flows for drift and upsert its gauges.

    ``live_path`` holds live flows or the streaming buffers. Per-feature test results are published
    as ``feature_tests``. ``gauges`` is written last, so a failed check leaves it unchanged.
    """
    features = tables.feature_names(spark, resolve_model_dir(spark, model))
    live_flows = store.read_table(spark, live_path, tables.SCHEMAS["live_flows"])
    current = drift.get_latest_flows(
        live_flows, len(features), params.buffer_rows, ["instance"]
    )
    baseline = load_baseline(spark, baseline_dir)
    if baseline is None:
        instance_stats = current.groupBy("instance").agg(
            F.count("*").alias("n_current")
        )
    elif baseline.features != features:
        raise ValueError(
            f"the baseline in {baseline_dir} is for other features than the model"
        )
    else:
        tests = drift.feature_tests(baseline.index, current, ["instance"], params)
        named_tests = tests.withColumn(
            "feature", name_at(features, F.col("feature_idx"))
        )
        stored_tests = store.replace_table(named_tests, f"{out_dir}/feature_tests")
        instance_stats = drift.detect_drift(
            stored_tests, ["instance"], len(features), params
        )

    defaults = {
        "n_current": 0,
        "drift_detected": False,
        "n_drifted_features": 0,
        "n_features_total": len(features),
        "share_drifted": 0.0,
        "status": "too_few_rows" if baseline else "no_baseline",
    }
    columns = [
        (
            F.coalesce(name, F.lit(value))
            if name in instance_stats.columns
            else F.lit(value)
        ).alias(name)
        for name, value in defaults.items()
    ]
    all_instances = (
        live_flows.select("instance")
        .distinct()
        .join(instance_stats, "instance", "left")
    )
    drift_results = cut_lineage(all_instances.select("instance", *columns))
    gauges = drift_results.select(
        "instance", "drift_detected", "n_drifted_features", F.now().alias("checked_at")
    )
    store.UpsertTable(spark, f"{out_dir}/gauges", ["instance"], gauges.schema).upsert(
        gauges
    )
    return drift_results
