"""Model registry backed by a versions table that is fully rewritten on each promotion."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import PromotionParams
from weirwatch.operators import promotion
from weirwatch.session import SPARK_ERRORS, create_local_df, summarize_error
from weirwatch.sources import store, tables
from weirwatch.sources.models import STORED_PREFIX, Model, ModelUnavailable, load_model

log = logging.getLogger(__name__)

VERSIONS_SCHEMA = tables.SCHEMAS["model_versions"] + ", is_new boolean"


@dataclass(frozen=True)
class ServingModel:
    """A model loaded for serving. ``version_no`` is None for the local fallback."""

    model: Model
    version_no: int | None

    @property
    def loaded_from(self) -> str:
        return "local" if self.version_no is None else "registry"


def read_versions(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read all registered versions. ``is_new`` marks those added by the latest update."""
    latest_path = store.latest_version_path(spark, registry_dir)
    if latest_path is None:
        return create_local_df(spark, [], VERSIONS_SCHEMA)
    return store.read_table(spark, latest_path, VERSIONS_SCHEMA)


def import_versions(
    spark: SparkSession,
    versions_path: str,
    registry_dir: str,
    model_store: str | None = None,
) -> DataFrame:
    """Initialise a registry from a versions table. An existing registry is left unchanged.

    ``model_store`` is a directory whose ``run_models`` table maps each run to its stored model.
    """
    if store.latest_version_path(spark, registry_dir) is None:
        versions = tables.read(spark, versions_path, "model_versions")
        if model_store:
            model_path = F.coalesce(
                "model_path",
                F.concat(F.lit(f"{model_store}#{STORED_PREFIX}"), "location"),
            )
            with_locations = versions.join(
                tables.load(spark, model_store, "run_models"), "run_id", "left"
            )
            versions = with_locations.withColumn("model_path", model_path).select(
                *versions.columns
            )
        store.replace_table(versions.withColumn("is_new", F.lit(False)), registry_dir)
    return read_versions(spark, registry_dir)


def promote_latest_runs(
    spark: SparkSession,
    runs_path: str,
    registry_dir: str,
    params: PromotionParams = PromotionParams(),
) -> DataFrame:
    """Promote each experiment's latest run if it passes the min-accuracy and champion checks."""
    runs = store.read_table(spark, runs_path, tables.SCHEMAS["training_runs"])
    with store.publish_version(spark, registry_dir) as staging_dir:
        versions = read_versions(spark, registry_dir)
        promoted_runs = (
            promotion.decide_promotions(runs, versions, params)
            .filter(F.col("decision") == "promote")
            .withColumnRenamed("candidate_run_id", "run_id")
        )
        promotion.register_versions(versions, promoted_runs).write.parquet(staging_dir)
    return read_versions(spark, registry_dir)


def promote_model(
    spark: SparkSession,
    registry_dir: str,
    model: str,
    run_id: int,
    experiment: str = PromotionParams.experiment,
) -> DataFrame:
    """Register a stored model as the production version, unless its run is already registered."""
    if not is_registered(spark, registry_dir, experiment, run_id):
        schema = "experiment string, run_id bigint, model_path string"
        promoted_run = create_local_df(spark, [(experiment, run_id, model)], schema)
        with store.publish_version(spark, registry_dir) as staging_dir:
            promotion.register_versions(
                read_versions(spark, registry_dir), promoted_run
            ).write.parquet(staging_dir)
    return read_versions(spark, registry_dir).filter(F.col("experiment") == experiment)


def is_registered(
    spark: SparkSession, registry_dir: str, experiment: str, run_id: int
) -> bool:
    is_same_run = (F.col("experiment") == experiment) & (F.col("run_id") == run_id)
    return not read_versions(spark, registry_dir).filter(is_same_run).isEmpty()


def get_production_version(
    spark: SparkSession, registry_dir: str, experiment: str
) -> Row | None:
    is_production = (F.col("experiment") == experiment) & (
        F.col("alias_name") == promotion.PRODUCTION
    )
    return (
        read_versions(spark, registry_dir)
        .filter(is_production)
        .orderBy(F.desc("version_no"))
        .first()
    )


def load_serving_model(
    spark: SparkSession,
    registry_dir: str | None,
    local_model: str | None,
    experiment: str = PromotionParams.experiment,
) -> ServingModel:
    """Load the production model from the registry, falling back to the local model."""
    registry_error = "none was given"
    if registry_dir:
        try:
            version = get_production_version(spark, registry_dir, experiment)
            if version and version.model_path:
                return ServingModel(
                    load_model(spark, version.model_path), version.version_no
                )
            registry_error = f"no production model of {experiment} in {registry_dir}"
        except (ModelUnavailable, *SPARK_ERRORS) as error:
            registry_error = summarize_error(error)
        log.warning("falling back to the local model: %s", registry_error)
    try:
        if not local_model:
            raise ModelUnavailable("none was given")
        return ServingModel(load_model(spark, local_model), None)
    except ModelUnavailable as error:
        raise ModelUnavailable(
            f"no model loads. Registry: {registry_error}. Local: {error}"
        ) from error
