"""Classification metrics over rows of ``model_name``, ``true_class`` and ``predicted_class``.

A single aggregation reduces the rows to confusion counts, so later steps scale with the number of
classes. Where a function takes ``group_col``, it identifies test sets in place of ``model_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.config import TrainParams
from weirwatch.functions.numbers import ratio_or_zero
from weirwatch.operators.columns import name_at

SUMMARY_METRICS = (
    "accuracy",
    "f1_macro",
    "f1_weighted",
    "precision_macro",
    "recall_macro",
)
_CLASS_METRICS = ("precision", "recall", "f1")


def decode_predictions(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Drop scores with unknown class indices, deduplicate, and map the indices to class names."""
    in_range = [
        F.col(idx_col).between(0, len(classes) - 1)
        for idx_col in ("true_idx", "pred_idx")
    ]
    return (
        scores.filter(in_range[0] & in_range[1])
        .select("model_name", "sample_id", "true_idx", "pred_idx")
        .dropDuplicates(["model_name", "sample_id"])
        .select(
            "model_name",
            "sample_id",
            name_at(classes, F.col("true_idx")).alias("true_class"),
            name_at(classes, F.col("pred_idx")).alias("predicted_class"),
        )
    )


def confusion_counts(
    predictions: DataFrame, group_col: str = "model_name"
) -> DataFrame:
    grouped = predictions.groupBy(group_col, "true_class", "predicted_class")
    return grouped.agg(F.count("*").alias("n_rows"))


def confusion_matrix(counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Build the confusion matrix, including zero counts, with shares normalised by true class."""
    all_classes = F.explode(F.lit(list(classes)))
    class_pairs = (
        counts.select("model_name")
        .distinct()
        .withColumn("true_class", all_classes)
        .withColumn("predicted_class", all_classes)
    )
    support = F.sum("n_rows").over(Window.partitionBy("model_name", "true_class"))
    return (
        class_pairs.join(counts, class_pairs.columns, "left")
        .fillna(0, ["n_rows"])
        .withColumn("share", ratio_or_zero(F.col("n_rows"), support))
    )


def class_outcomes(counts: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Compute TP, FP and FN counts, precision, recall and F1 for each true or predicted class."""
    exploded_classes = F.inline(
        F.array(
            F.struct(
                F.col("true_class").alias("class_name"), F.lit(True).alias("is_truth")
            ),
            F.struct(
                F.col("predicted_class").alias("class_name"),
                F.lit(False).alias("is_truth"),
            ),
        )
    )
    is_correct = F.col("true_class") == F.col("predicted_class")
    is_truth = F.col("is_truth")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    tp = F.col("true_positives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    return (
        counts.select("*", exploded_classes)
        .groupBy(group_col, "class_name")
        .agg(
            count_where(is_correct & is_truth).alias("true_positives"),
            count_where(~is_correct & ~is_truth).alias("false_positives"),
            count_where(~is_correct & is_truth).alias("false_negatives"),
        )
        .withColumns(
            {
                "support": tp + fn,
                "predicted_rows": tp + fp,
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
                "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def _support_weighted_mean(metric: str) -> Column:
    return F.try_divide(F.sum(F.col(metric) * F.col("support")), F.sum("support"))


def _accuracy() -> Column:
    return F.try_divide(F.sum("true_positives"), F.sum("support"))


def summary_metrics(counts: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Compute ``n_rows`` and the `SUMMARY_METRICS` for each model."""
    return (
        class_outcomes(counts, group_col)
        .groupBy(group_col)
        .agg(
            F.sum("support").alias("n_rows"),
            _accuracy().alias("accuracy"),
            F.avg("f1").alias("f1_macro"),
            _support_weighted_mean("f1").alias("f1_weighted"),
            F.avg("precision").alias("precision_macro"),
            F.avg("recall").alias("recall_macro"),
        )
    )


def mark_best(metrics: DataFrame) -> DataFrame:
    """Add ``is_best``, flagging the model with the highest macro F1.

    Expects one row per model. Ties go to the model trained first.
    """
    training_order = F.array_position(
        F.lit(list(TrainParams().by_model())), F.col("model_name")
    )
    rank_window = Window.orderBy(
        F.round("f1_macro", 12).desc(),
        F.nullif(training_order, F.lit(0)).asc_nulls_last(),
        "model_name",
    )
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)


def classification_report(counts: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""

    def build_row(row_type: str, name: Column, values: Sequence[Column]) -> Column:
        metric_cols = [
            value.cast("double").alias(m) for m, value in zip(_CLASS_METRICS, values)
        ]
        return F.struct(
            F.lit(row_type).alias("row_type"), name.alias("row_name"), *metric_cols
        )

    means = [F.avg(metric) for metric in _CLASS_METRICS]
    summary_rows = F.array(
        build_row(
            "summary", F.lit("accuracy"), [F.lit(None), F.lit(None), _accuracy()]
        ),
        build_row("summary", F.lit("macro avg"), means),
        build_row(
            "summary",
            F.lit("weighted avg"),
            [_support_weighted_mean(m) for m in _CLASS_METRICS],
        ),
    )
    class_rows = F.array(build_row("class", F.col("class_name"), means))
    return (
        class_outcomes(counts)
        .groupingSets(
            [["model_name", "class_name"], ["model_name"]], "model_name", "class_name"
        )
        .agg(
            F.when(F.grouping("class_name") == 1, summary_rows)
            .otherwise(class_rows)
            .alias("lines"),
            F.sum("support").alias("support"),
        )
        .select("model_name", F.inline("lines"), "support")
    )


def is_non_inferior(candidate: Column, champion: Column, margin: float = 0.0) -> Column:
    """Check whether the candidate's accuracy is at least the champion's minus ``margin``."""
    return F.coalesce(candidate >= champion - margin, F.lit(False))


def pairwise_comparison(predictions: DataFrame, margin: float = 0.0) -> DataFrame:
    """Compare every candidate/champion pair of models on the samples both scored.

    Samples are first counted by their prediction pattern (at most one prediction per model), so
    models are paired once per distinct pattern rather than once per sample.
    """
    is_correct = F.col("true_class") == F.col("predicted_class")
    prediction = F.struct("model_name", "predicted_class", is_correct.alias("correct"))
    pattern_counts = (
        predictions.groupBy("sample_id")
        .agg(F.sort_array(F.collect_list(prediction)).alias("answers"))
        .groupBy("answers")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        pattern_counts.withColumn("a", F.explode("answers"))
        .withColumn("b", F.explode(F.array_remove("answers", F.col("a"))))
        .groupBy(
            F.col("a.model_name").alias("candidate"),
            F.col("b.model_name").alias("champion"),
        )
        .agg(
            F.sum("count").alias("n_shared"),
            (count_where(F.col("a.correct")) / F.sum("count")).alias(
                "candidate_accuracy"
            ),
            (count_where(F.col("b.correct")) / F.sum("count")).alias(
                "champion_accuracy"
            ),
            count_where(F.col("a.predicted_class") != F.col("b.predicted_class")).alias(
                "n_disagree"
            ),
        )
        .withColumn(
            "passed",
            is_non_inferior(
                F.col("candidate_accuracy"), F.col("champion_accuracy"), margin
            ),
        )
    )
