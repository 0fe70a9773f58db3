"""Queries for model evaluation and promotion to production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import metrics, promotion, roc
from weirwatch.operators.routing import CHALLENGER
from weirwatch.plans import backtest, evaluate, registry, train
from weirwatch.queries import inputs
from weirwatch.session import new_scratch_dir
from weirwatch.sources import tables
from weirwatch.sources.tables import table_path
from weirwatch.streaming.series import track_class_outcomes


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus three summary rows."""
    return metrics.classification_report(
        metrics.confusion_counts(_load_outcomes(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary metrics for each model and flag the best model."""
    counts_df = metrics.confusion_counts(_load_outcomes(spark, data_dir))
    return metrics.mark_best(metrics.summary_metrics(counts_df))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full confusion matrix, as counts and normalised by true class."""
    counts_df = metrics.confusion_counts(_load_outcomes(spark, data_dir))
    return metrics.confusion_matrix(counts_df, _load_class_names(spark, data_dir))


def compare_models_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate for every ordered pair of models."""
    return metrics.pairwise_comparison(_load_outcomes(spark, data_dir))


def class_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labelled predictions and return the final TP, FP, FN and F1 per model and class."""
    scores_path = table_path(data_dir, "holdout_scores")
    outcomes_df = track_class_outcomes(
        spark, scores_path, data_dir, new_scratch_dir(spark, "outcomes")
    )
    return outcomes_df.select(
        "model_name",
        "class_name",
        "true_positives",
        "false_positives",
        "false_negatives",
        "f1",
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-vs-rest ROC curve per model and class, with a point at each distinct score."""
    scores_df, class_names = _load_scores(spark, data_dir)
    return roc.curve_points(roc.counts_by_threshold(scores_df), class_names)


def roc_auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and class."""
    scores_df, class_names = _load_scores(spark, data_dir)
    return roc.area_under_curve(roc.counts_by_threshold(scores_df), class_names)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and class to within 0.005, without sorting the scores."""
    return roc.approximate_area(*_load_scores(spark, data_dir))


def evaluate_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's per-class metrics on the labelled flows and write its full reports."""
    flows_path = table_path(data_dir, "flows")
    report_dir = new_scratch_dir(spark, "reports")
    return evaluate.evaluate_model(
        spark, inputs.deployed_model_path(data_dir), flows_path, report_dir
    )


def metrics_by_label_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's summary metrics by label date, to track model degradation."""
    paths = (table_path(data_dir, name) for name in ("flows", "label_times"))
    out_dir = new_scratch_dir(spark, "daily-metrics")
    return backtest.metrics_by_label_day(
        spark, inputs.deployed_model_path(data_dir), *paths, out_dir
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the deployed challenger is at least as accurate as the champion."""
    candidate_path = inputs.deployed_model_path(data_dir, CHALLENGER)
    champion_path = inputs.deployed_model_path(data_dir)
    return evaluate.quality_gate(
        spark, candidate_path, champion_path, table_path(data_dir, "flows")
    )


def best_run_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the metrics of each training session's best run."""
    runs_path = table_path(data_dir, "training_runs")
    return train.publish_best_runs(
        spark, runs_path, new_scratch_dir(spark, "best-runs")
    )


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each experiment's latest run would be promoted, with the reason if not."""
    runs_df, versions_df = (
        tables.load(spark, data_dir, name)
        for name in ("training_runs", "model_versions")
    )
    return promotion.decide_promotions(runs_df, versions_df).drop("model_path")


def promote_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the promotion decisions to a scratch copy of the registry and return its versions."""
    registry_dir = new_scratch_dir(spark, "registry")
    registry.import_versions(
        spark, table_path(data_dir, "model_versions"), registry_dir
    )
    versions_df = registry.promote_latest_runs(
        spark, table_path(data_dir, "training_runs"), registry_dir
    )
    return versions_df.select(
        "experiment", "version_no", "run_id", "alias_name", "is_new"
    )


def _load_class_names(spark: SparkSession, data_dir: str) -> list[str]:
    return list(tables.threat_levels(spark, data_dir))


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = tables.load(spark, data_dir, "holdout_scores")
    return metrics.decode_predictions(scores_df, _load_class_names(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    class_names = _load_class_names(spark, data_dir)
    scores_df = tables.load(spark, data_dir, "holdout_scores")
    return roc.get_valid_scores(scores_df, len(class_names)), class_names
