"""Schemas and batch and streaming readers for the standard input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirwatch.config import MAX_CLASSES, MAX_FEATURES
from weirwatch.session import collect_bounded, apply_default_settings
from weirwatch.sources import files

SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20

_NODE_COLUMNS = """tree_no int, class_idx int, node_no int, feature_idx int, threshold double,
    left_no int, right_no int, cover bigint, leaf_value double, class_shares array<double>"""
# The labelled ``flows`` table is omitted because its numeric columns depend on the capture files.
SCHEMAS = {
    "label_times": "flow_id bigint, labelled_at timestamp",
    "live_flows": "live_id bigint, ts timestamp, instance string, features array<double>",
    "predict_calls": "call_id bigint, ts timestamp, instance string, endpoint string, body string",
    "request_log": """
        request_id bigint, ts timestamp, logged_at timestamp, instance string, endpoint string,
        status int, latency_s double, predictions array<struct<label: string, confidence: double>>,
        ab_mode string, served_by string, shadow_label string""",
    "scrapes": """
        instance string, ts timestamp, up int, requests_total bigint, errors_total bigint,
        latency_buckets array<bigint>, drift_detected int, drift_features int""",
    "holdout_scores": """
        sample_id bigint, model_name string, true_idx int, pred_idx int,
        probabilities array<double>""",
    "training_runs": """
        run_id bigint, session_id bigint, experiment string, model_name string,
        start_time timestamp, status string, params string, accuracy double, f1_macro double,
        f1_weighted double, precision_macro double, recall_macro double, model_path string""",
    "model_versions": """
        experiment string, version_no int, run_id bigint, created_at timestamp, alias_name string,
        model_path string""",
    "model_features": "feature_idx int, feature string, mean double, scale double",
    "model_classes": "class_idx int, class_name string, threat_level string",
    "model_nodes": f"model_role string, {_NODE_COLUMNS}",
    "stored_nodes": f"location string, {_NODE_COLUMNS}",
    "run_models": "run_id bigint, location string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, path: str, name: str, spread: bool = False) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as the standard table ``name``.

    A small table is scanned by a single task. Set ``spread`` to repartition it across all cores,
    which helps before expensive per-row work. Large tables are never repartitioned.
    """
    reader = apply_default_settings(spark).read
    df = (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if spread and files.size(spark, path) < n_cores * SMALL_TABLE_BYTES_PER_CORE:
        return df.repartition(n_cores)
    return df


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``."""
    return read(spark, table_path(data_dir, name), name, spread)


def make_write_action(df: DataFrame, folder: str, name: str) -> Callable[[], None]:
    """Return a callable that writes ``df`` as a new table in ``folder``, for concurrent writes."""
    # Vectors mix values from many features, so cardinality is too high for dictionary encoding.
    writer = df.write.option("parquet.enable.dictionary#features.list.element", False)
    return partial(writer.parquet, table_path(folder, name))


def read_stream(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet directory, or replay a single file, as the standard table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and glob patterns.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return reader.parquet(path)


def feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the feature names in the ``model_features`` table, ordered by feature index."""
    features = load(spark, data_dir, "model_features").select("feature_idx", "feature")
    return [
        row.feature
        for row in sorted(collect_bounded(features, MAX_FEATURES, "features"))
    ]


def threat_levels(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each class in the ``model_classes`` table to its threat level, ordered by class index."""
    classes = collect_bounded(
        load(spark, data_dir, "model_classes"), MAX_CLASSES, "classes"
    )
    return {row.class_name: row.threat_level for row in sorted(classes)}
