"""Tests for request validation, model loading, flow scoring and routing."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    NAN,
    timestamp_at,
    write_micro_batch,
    live_flows,
    stopped_before,
    save_stump_model,
    table,
)
from weirwatch.operators import scoring
from weirwatch.plans import registry
from weirwatch.queries import inputs, serving
from weirwatch.sources.models import ModelUnavailable, load_model
from weirwatch.streaming.scoring import ScoringOutputs, score_call_stream, score_stream

# Synthetic request bodies, most of them deliberately malformed.
SINGLE_REQUEST_CASES = {
    '{"features": [1, 2.5e3], "extra": {"features": 1}}': "ok",
    ' {"features": [-0, 123456789012345678901234567890123456789012]}\n': "ok",
    None: "bad_json",
    "": "bad_json",
    "[1, 2]": "bad_json",
    '{"features": [1, 2]': "bad_json",
    '{"features": [1, 2]} {}': "bad_json",
    '{"features": [1, 2]}, 5]': "bad_json",
    "{'features': [1, 2]}": "bad_json",
    '{"features": [1, NaN]}': "bad_json",
    '{"Features": [1, 2]}': "bad_shape",
    '{"features": "[1, 2]"}': "bad_shape",
    '{"features": null}': "bad_shape",
    '{"features": ["x"]}': "bad_length",
    '{"features": [1, "2"]}': "bad_value",
    '{"features": [1, null]}': "bad_value",
    '{"features": [1, true]}': "bad_value",
    '{"features": [1, [2]]}': "bad_value",
    '{"features": [1, 1e999]}': "bad_value",
}
BATCH_REQUEST_CASES = {
    '{"flows": []}': "ok",
    '{"flows": [{"features": [9, 0]}, {"features": [1, 0]}]}': "ok",
    '{"features": [1, 2]}': "bad_shape",
    '{"flows": [{"features": [1]}, null]}': "bad_shape",
    '{"flows": [{"features": [1, null]}, {"features": [1]}]}': "bad_length",
}


@pytest.fixture(scope="module")
def champion(spark, tmp_path_factory):
    return save_stump_model(spark, f"{tmp_path_factory.mktemp('models')}/old", 5)


@pytest.fixture(scope="module")
def challenger(spark, tmp_path_factory):
    return save_stump_model(spark, f"{tmp_path_factory.mktemp('models')}/new", 0)


def test_deployed_model_shapley_values_match_brute_force(spark, small_data_dir):
    model = load_model(spark, inputs.deployed_model_path(small_data_dir))
    flows_df = inputs.load_distinct_live_flows(spark, small_data_dir)
    actual = (
        serving.shapley_attributions(spark, small_data_dir)
        .join(flows_df, "live_id")
        .toPandas()
    )
    margins = model.trees.scores(model.standardise(np.stack(actual.features))).max(
        axis=1
    )
    np.testing.assert_allclose(
        actual.base_value + actual.impacts.map(sum), margins, atol=0.002
    )

    tree_ends = [*model.trees.roots[1:], len(model.trees.feature)]
    n_features = [
        len(set(model.trees.feature[a:b])) for a, b in zip(model.trees.roots, tree_ends)
    ]
    class_cost = np.bincount(model.trees.root_class, np.exp2(n_features))
    row = min(
        actual.itertuples(),
        key=lambda row: class_cost[model.classes.index(row.prediction)],
    )
    class_idx = model.classes.index(row.prediction)
    expected = brute_force.shapley_values(
        model.trees, class_idx, model.standardise(row.features)
    )
    np.testing.assert_allclose(row.impacts, expected, atol=5.1e-5)

    for summary in serving.feature_impact_summary(spark, small_data_dir).collect():
        impacts = np.stack(actual.impacts[actual.prediction == summary.prediction])
        mean_abs_impact = np.abs(
            impacts[:, model.features.index(summary.feature)]
        ).mean()
        assert summary[2:] == pytest.approx((len(impacts), mean_abs_impact), abs=5.1e-5)


def test_model_is_broadcast_once(spark, champion):
    model = load_model(spark, champion)
    assert scoring.broadcast_model(model) is scoring.broadcast_model(model)


def test_falls_back_to_local_model_when_registry_is_unusable(spark, folder, champion):
    def get_model_source(local_path=champion):
        return registry.load_serving_model(
            spark, f"{folder}/registry", local_path
        ).loaded_from

    assert get_model_source() == "local"
    registry.promote_model(
        spark, f"{folder}/registry", save_stump_model(spark, f"{folder}/m", 1), run_id=1
    )
    assert get_model_source() == "registry"
    for part_file in Path(folder).glob("m/model_nodes.parquet/part-*"):
        part_file.write_text(json.dumps("damaged for the test"))
    assert get_model_source() == "local"
    with pytest.raises(ModelUnavailable, match="no model loads"):
        get_model_source(local_path=f"{folder}/nothing")


def test_restarted_stream_scores_each_flow_exactly_once_across_promotion(
    spark, folder, champion, challenger
):
    def run_stream():
        score_stream(
            spark, f"{folder}/live", f"{folder}/out", champion, f"{folder}/registry"
        )

    first_df = live_flows(spark, [[1.0, 0.0], [1.0, 0.0], [1.0], None])
    write_micro_batch(first_df, f"{folder}/live")
    with stopped_before("/counters/"):
        run_stream()
    registry.promote_model(spark, f"{folder}/registry", challenger, run_id=1)
    write_micro_batch(
        first_df.union(live_flows(spark, [[1.0, 0.0], [NAN, 0.0]], first_id=4)),
        f"{folder}/live",
    )
    run_stream()

    outputs = ScoringOutputs(spark, f"{folder}/out")
    predictions_df = outputs.predictions.read().select(
        "live_id", "model_name", "prediction"
    )
    assert sorted(predictions_df.collect()) == [
        (0, "old", "calm"),
        (1, "old", "calm"),
        (4, "new", "flood"),
    ]
    rejected = sorted(outputs.rejected.read().select("live_id", "reason").collect())
    assert rejected == [(2, "bad_length"), (3, "no_features"), (5, "bad_value")]
    assert sorted(outputs.counters.read().collect()) == [
        ("a", "calm", "LOW", 2, 1.4622, [0, 0, 2, 2, 2, 2, 2, 2]),
        ("a", "flood", "CRITICAL", 1, 0.7311, [0, 0, 1, 1, 1, 1, 1, 1]),
    ]
    assert outputs.model_totals.read().collect() == [("a", 3, 3, 0)]
