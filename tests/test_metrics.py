"""Tests for classification metrics and the running totals and quantiles used for ROC and latency."""

import numpy as np
import pandas as pd
import pytest

from weirwatch.operators import metrics, roc
from weirwatch.operators.ordered import exact_quantiles, running_totals
from weirwatch.queries import evaluation
from weirwatch.session import create_local_df, session_settings

COUNTS_SCHEMA = (
    "model_name string, true_class string, predicted_class string, n_rows bigint"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_report_includes_classes_found_only_in_labels_or_predictions(spark):
    counts_df = create_local_df(
        spark,
        [("m", "a", "a", 3), ("m", "a", "c", 1), ("m", "b", "a", 1)],
        COUNTS_SCHEMA,
    )
    report = {
        row.row_name: row[3:]
        for row in metrics.classification_report(counts_df).collect()
    }
    assert report == {
        "a": (0.75, 0.75, 0.75, 4),
        "b": (0.0, 0.0, 0.0, 1),
        "c": (0.0, 0.0, 0.0, 0),
        "accuracy": (None, None, 0.6, 5),
        "macro avg": (0.25, 0.25, 0.25, 5),
        "weighted avg": (0.6, 0.6, 0.6, 5),
    }


def test_best_model_ties_are_broken_by_training_order(spark):
    model_names = ["another", "boosted_leafwise", "boosted_depthwise"]
    counts_df = create_local_df(
        spark, [(name, "a", "a", 1) for name in model_names], COUNTS_SCHEMA
    )
    best_models = (
        metrics.mark_best(metrics.summary_metrics(counts_df)).where("is_best").collect()
    )
    assert [row.model_name for row in best_models] == ["boosted_depthwise"]


def test_auc_counts_ties_as_half_and_is_null_without_positives(spark):
    rows = [
        (0, [0.9, 0.1, 0.0]),
        (0, [0.5, 0.5, 0.0]),
        (1, [0.5, 0.5, -0.0]),
        (1, [0.1, 0.9, 0.0]),
    ]
    scores_df = create_local_df(
        spark, rows, "true_idx int, probabilities array<double>"
    )
    counts_df = roc.counts_by_threshold(scores_df.selectExpr("*", "'m' AS model_name"))
    auc_rows = sorted(
        roc.area_under_curve(counts_df, "abc").drop("model_name").collect()
    )
    assert auc_rows == [("a", 2, 2, 0.875), ("b", 2, 2, 0.875), ("c", 0, 4, None)]
    points = sorted(
        roc.curve_points(counts_df, "abc").where("class_name = 'c'").collect()
    )
    assert points == [("m", "c", 0, None, 0.0, None), ("m", "c", 1, 0.0, 1.0, None)]


def test_approximate_auc_is_within_tolerance(spark, data_dir):
    exact = sorted(evaluation.roc_auc_per_class(spark, data_dir).collect())
    approximate = sorted(evaluation.roc_auc_approx(spark, data_dir).collect())
    assert [row[:4] for row in approximate] == [row[:4] for row in exact]
    assert [row.auc for row in approximate] == pytest.approx(
        [row.auc for row in exact], abs=0.005
    )


@pytest.fixture(scope="module")
def hot_group():
    rng = np.random.default_rng(0)
    keys = np.where(rng.random(3_000) < 0.6, 5, rng.integers(0, 40, 3_000))
    return pd.DataFrame(
        {"key": keys, "id": range(3_000), "value": rng.integers(0, 500, 3_000) / 4}
    )


def test_running_totals_accumulate_across_partitions(spark, hot_group):
    with session_settings(spark, NO_COALESCE_CONF):
        actual = running_totals(
            spark.createDataFrame(hot_group), ["key"], ["id"], ["value"]
        )
    actual = actual.toPandas().sort_values("id")
    values_by_key = hot_group.groupby("key").value
    assert actual.value_running.tolist() == values_by_key.cumsum().tolist()
    assert actual.value_total.tolist() == values_by_key.transform("sum").tolist()


def test_exact_quantiles_match_pandas_for_large_and_small_groups(spark, hot_group):
    duplicated_df = spark.createDataFrame(pd.concat([hot_group, hot_group[::3]]))
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = exact_quantiles(
            duplicated_df, ["key"], {"p50": 0.5, "p95": 0.95}, small_group_rows=40
        )
    expected = [
        (k, len(v), *v.quantile([0.5, 0.95])) for k, v in hot_group.groupby("key").value
    ]
    np.testing.assert_allclose(sorted(result_df.collect()), expected)
