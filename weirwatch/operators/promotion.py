"""Model selection and promotion from the run history and registry, across all experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.config import PromotionParams
from weirwatch.functions.numbers import finite_or_null, is_finite
from weirwatch.operators.metrics import SUMMARY_METRICS, is_non_inferior

PRODUCTION = "production"


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return each session's finished run with the highest macro F1, the earliest on ties."""
    record = F.struct(
        "run_id",
        "experiment",
        F.col("model_name").alias("best_model"),
        *[finite_or_null(F.col(name)).alias(name) for name in SUMMARY_METRICS],
    )
    sort_key = F.struct(-F.col("f1_macro"), "start_time", "run_id")
    return (
        runs.filter((F.col("status") == "FINISHED") & is_finite(F.col("f1_macro")))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_candidates"), F.min_by(record, sort_key).alias("best")
        )
        .select("session_id", "n_candidates", "best.*")
    )


def promotion_decision(params: PromotionParams, is_registered: Column) -> Column:
    """Return the decision code for ``candidate_accuracy`` compared with ``champion_accuracy``."""
    candidate = F.col("candidate_accuracy")
    champion = F.col("champion_accuracy")
    return (
        F.when(candidate.isNull() | (candidate < params.accuracy_floor), "below_floor")
        .when(is_registered, "already_registered")
        .when(champion.isNull(), "no_champion")
        .when(~is_non_inferior(candidate, champion, params.margin), "worse")
        .otherwise("promote")
    )


def decide_promotions(
    runs: DataFrame, versions: DataFrame, params: PromotionParams = PromotionParams()
) -> DataFrame:
    """Compare each experiment's latest run with its production run using `promotion_decision`."""
    accuracy = F.coalesce(F.nanvl("accuracy", F.lit(0.0)), F.lit(0.0))
    latest_run = F.max_by(
        F.struct(
            F.col("run_id").alias("candidate_run_id"),
            accuracy.alias("candidate_accuracy"),
            "model_path",
        ),
        F.struct("start_time", "run_id"),
    )
    candidates = (
        runs.groupBy("experiment")
        .agg(latest_run.alias("run"))
        .select("experiment", "run.*")
    )
    champions = (
        versions.filter(F.col("alias_name") == PRODUCTION)
        .groupBy("experiment")
        .agg(F.max_by("run_id", "version_no").alias("run_id"))
        .join(runs.select("run_id", accuracy.alias("champion_accuracy")), "run_id")
        .withColumnRenamed("run_id", "champion_run_id")
    )
    registered_runs = versions.groupBy(
        "experiment", F.col("run_id").alias("candidate_run_id")
    ).agg(F.max("version_no").alias("registered_as"))
    return (
        candidates.join(champions, "experiment", "left")
        .join(registered_runs, ["experiment", "candidate_run_id"], "left")
        .select(
            "experiment",
            "candidate_run_id",
            "champion_run_id",
            "candidate_accuracy",
            "champion_accuracy",
            promotion_decision(params, F.col("registered_as").isNotNull()).alias(
                "decision"
            ),
            "model_path",
        )
    )


def register_versions(versions: DataFrame, promoted_runs: DataFrame) -> DataFrame:
    """Return the registry with a new production version for each experiment in ``promoted_runs``.

    ``promoted_runs`` has ``experiment``, ``run_id`` and ``model_path``; ``is_new`` flags added rows.
    """
    latest_versions = versions.groupBy("experiment").agg(
        F.max("version_no").alias("highest")
    )
    new_versions = promoted_runs.join(latest_versions, "experiment", "left").select(
        "experiment",
        (F.coalesce("highest", F.lit(0)) + 1).alias("version_no"),
        "run_id",
        F.current_timestamp().alias("created_at"),
        F.lit(PRODUCTION).alias("alias_name"),
        "model_path",
        F.lit(True).alias("is_new"),
    )
    alias = F.col("alias_name")
    is_superseded = F.col("has_winner") & (alias == PRODUCTION)
    promoted_experiments = promoted_runs.select(
        "experiment", F.lit(True).alias("has_winner")
    )
    return (
        versions.join(promoted_experiments, "experiment", "left")
        .withColumn("alias_name", F.when(is_superseded, None).otherwise(alias))
        .withColumn("is_new", F.lit(False))
        .select(*new_versions.columns)
        .unionByName(new_versions)
    )
