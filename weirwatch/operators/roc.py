"""One-vs-rest ROC curves over rows of ``model_name``, ``true_idx`` and ``probabilities``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.numbers import is_valid_vector
from weirwatch.operators.columns import name_at
from weirwatch.operators.ordered import running_totals

_CURVE_KEYS = ["model_name", "class_idx"]


def get_valid_scores(scores: DataFrame, n_classes: int) -> DataFrame:
    """Return deduplicated scores that have a known true class and a valid probability vector."""
    return (
        scores.filter(F.col("true_idx").between(0, n_classes - 1))
        .filter(is_valid_vector(F.col("probabilities"), n_classes))
        .select("model_name", "sample_id", "true_idx", "probabilities")
        .dropDuplicates(["model_name", "sample_id"])
    )


def one_vs_rest(scores: DataFrame) -> DataFrame:
    """Explode to one row per sample and class, with its ``score`` and an ``is_positive`` flag."""
    return scores.select(
        "model_name",
        "true_idx",
        F.posexplode("probabilities").alias("class_idx", "score"),
    ).select(
        *_CURVE_KEYS,
        "score",
        (F.col("true_idx") == F.col("class_idx")).alias("is_positive"),
    )


def counts_by_threshold(scores: DataFrame) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals by descending score."""
    threshold_counts = (
        one_vs_rest(scores)
        .groupBy(*_CURVE_KEYS, "score")
        .agg(
            F.count_if("is_positive").alias("positives"),
            F.count_if(~F.col("is_positive")).alias("negatives"),
            F.lit(1).alias("points"),
        )
    )
    return running_totals(
        threshold_counts,
        _CURVE_KEYS,
        [F.desc("score")],
        ["positives", "negatives", "points"],
    )


def curve_points(threshold_counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one ROC point per row of `counts_by_threshold`, plus point 0 at the origin."""
    multipliers = F.when(F.col("points_running") == 1, F.lit([0, 1])).otherwise(
        F.lit([1])
    )
    multiplier = F.col("real")
    return threshold_counts.withColumn("real", F.explode(multipliers)).select(
        "model_name",
        name_at(classes, F.col("class_idx")).alias("class_name"),
        (multiplier * F.col("points_running")).alias("point_no"),
        F.when(multiplier == 1, F.col("score")).alias("threshold"),
        F.try_divide(
            multiplier * F.col("negatives_running"), F.col("negatives_total")
        ).alias("fpr"),
        F.try_divide(
            multiplier * F.col("positives_running"), F.col("positives_total")
        ).alias("tpr"),
    )


def area_under_curve(threshold_counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the exact AUC from `counts_by_threshold`; null if positives or negatives are absent."""
    positives_above = F.col("positives_running") - F.col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    auc_df = threshold_counts.groupBy(*_CURVE_KEYS).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.try_divide(F.sum(F.col("negatives") * positives_above), n_pairs).alias("auc"),
    )
    return _with_class_names(auc_df, classes)


def approximate_area(
    scores: DataFrame, classes: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUC within ``max_error`` from quantile sketches, without sorting the scores.

    Positives and negatives are each summarised by their own evenly spaced quantiles, so a rare
    class gets the same resolution as a common one. Each CDF shifts by under half of ``max_error``.
    """
    n_quantiles = math.ceil(2 / max_error)
    quantile_levels = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    quantiles = F.percentile_approx("score", quantile_levels, 4 * n_quantiles)
    is_positive = F.col("is_positive")
    threshold_counts = (
        one_vs_rest(scores)
        .groupBy(*_CURVE_KEYS, "is_positive")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumn("score", F.explode("quantiles"))
        .groupBy(*_CURVE_KEYS, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("n")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("n")).otherwise(0)).alias("n_negative"),
        )
    )
    score_desc_window = Window.partitionBy(*_CURVE_KEYS).orderBy(F.desc("score"))
    positives_above = (
        F.sum("positives").over(score_desc_window) - F.col("positives") / 2
    )
    auc_df = (
        threshold_counts.withColumn("wins", F.col("negatives") * positives_above)
        .groupBy(*_CURVE_KEYS)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            ),
        )
    )
    return _with_class_names(auc_df, classes)


def _with_class_names(auc_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    class_name = name_at(classes, F.col("class_idx")).alias("class_name")
    return auc_df.select("model_name", class_name, "n_positive", "n_negative", "auc")
