"""Shared helpers that load query inputs from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import PromotionParams
from weirwatch.operators import columns, scoring
from weirwatch.plans import registry
from weirwatch.sources import tables

N_FEATURES = 70


def deployed_model_path(data_dir: str, role: str = "champion") -> str:
    """Return the path of the model deployed as ``role`` in ``data_dir``."""
    return f"{data_dir}#{role}"


def init_registry(spark: SparkSession, data_dir: str, registry_dir: str) -> str:
    """Seed a registry with the versions and models in ``data_dir``; return its first experiment."""
    versions_path = tables.table_path(data_dir, "model_versions")
    versions_df = registry.import_versions(spark, versions_path, registry_dir, data_dir)
    (experiment,) = versions_df.agg(F.min("experiment")).first()
    return PromotionParams.experiment if experiment is None else experiment


def load_flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and trimmed label of each labelled flow."""
    flows_df = tables.load(spark, data_dir, "flows")
    return columns.filter_labelled(
        flows_df.select("flow_id", columns.trimmed_label(flows_df))
    )


def load_numeric_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return all flows as vectors of their numeric columns, along with the column names."""
    flows_df = tables.load(spark, data_dir, "flows")
    numeric_cols = columns.numeric_columns(flows_df)
    return columns.as_vectors(flows_df, numeric_cols), numeric_cols


def load_complete_flows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the flows whose model features are all finite, along with the feature names."""
    names = tables.feature_names(spark, data_dir)
    return columns.complete_vectors(tables.load(spark, data_dir, "flows"), names), names


def live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable live flows, including duplicates."""
    return scoring.filter_scorable(
        tables.load(spark, data_dir, "live_flows", spread=True), N_FEATURES
    )


def load_distinct_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable live flows, deduplicated."""
    return scoring.deduplicate_flows(
        scoring.filter_scorable(tables.load(spark, data_dir, "live_flows"), N_FEATURES)
    )
