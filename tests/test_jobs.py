"""Tests for the jobs from capture preparation to model promotion, on a small synthetic dataset."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    NAN,
    FAST_PARAMS,
    XY_FLOWS_SCHEMA,
    timestamp_at,
    make_clusters,
    write_micro_batch,
    live_flows,
    stopped_before,
    save_stump_model,
    table,
)
from weirwatch.operators import promotion
from weirwatch.plans import prepare, registry, retrain, stages
from weirwatch.session import create_local_df
from weirwatch.streaming.serve import serve_and_retrain

CLASS_SIZES = {"calm": 150, "flood": 39, "rare": 1}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    lines = [f"{x},0,{y}, {label}" for _, label, (x, y) in make_clusters(CLASS_SIZES)]
    (folder / "a.csv").write_text(
        "\n".join([" x, constant, y, Label", *lines, "inf,0,,"])
    )
    return str(folder)


@pytest.fixture
def flows_path(spark, folder):
    rows = [
        (i, *vector, label)
        for i, label, vector in make_clusters({"calm": 150, "flood": 50})
    ]
    write_micro_batch(create_local_df(spark, rows, XY_FLOWS_SCHEMA), f"{folder}/flows")
    return f"{folder}/flows"


def test_prepared_sets_are_balanced_standardised_and_deterministic(
    spark, raw_dir, folder
):
    def read_prepared_sets():
        prepared = prepare.PreparedSets.load(spark, folder)
        return sorted(prepared.train.collect()), sorted(prepared.test.collect())

    summary_df = prepare.prepare_captures(spark, raw_dir, folder, FAST_PARAMS.prepare)
    assert sorted(summary_df.collect()) == [
        ("calm", 0, 150, 30, 60, 0, 2),
        ("flood", 1, 39, 8, 60, 29, 2),
        ("rare", 2, 1, 0, 60, 59, 2),
    ]
    train_rows, test_rows = read_prepared_sets()
    vectors = np.array([row.features for row in train_rows])
    np.testing.assert_allclose(
        [vectors.mean(0), vectors.std(0)], [[0, 0], [1, 1]], atol=1e-12
    )
    assert not {tuple(row.features) for row in test_rows} & set(map(tuple, vectors))
    prepare.prepare_captures(spark, raw_dir, folder, FAST_PARAMS.prepare)
    assert read_prepared_sets() == (train_rows, test_rows)


def test_only_capture_file_changes_trigger_rebuild(spark, folder, monkeypatch):
    monkeypatch.setattr(prepare, "clean_captures", lambda *_: spark.range(1))
    monkeypatch.setattr(
        prepare, "write_sets", lambda df, path, _: df.write.parquet(path)
    )

    def write_and_rebuild(name: str, text: str) -> str:
        Path(folder, name).write_text(text)
        return stages.rebuild(spark, folder, f"{folder}/out", "prepare").first().action

    assert write_and_rebuild("a.csv", "x,label") == "ran"
    assert write_and_rebuild("notes.txt", "unrelated") == "skipped"
    assert write_and_rebuild("a.csv", "x,label\n1,calm") == "ran"
    assert write_and_rebuild("b.csv", "x,label") == "ran"


def test_promotion_is_atomic_and_idempotent(spark, folder):
    accuracies = {
        "below_floor": (0.9, NAN),
        "already_registered": (0.999, 0.999),
        "no_champion": (0.9, 0.999),
        "worse": (0.999, 0.998),
        "promote": (0.995, 0.995),
    }
    runs = [
        {
            "run_id": 10 * k + i,
            "experiment": name,
            "start_time": timestamp_at(0),
            "accuracy": accuracy,
        }
        for k, (name, pair) in enumerate(accuracies.items())
        for i, accuracy in enumerate(pair)
    ]
    versions = [
        {
            "experiment": name,
            "version_no": 3,
            "run_id": run_id,
            "alias_name": "production",
        }
        for name, run_id in zip(accuracies, (0, 11, None, 30, 40))
    ]
    runs, versions = table(spark, "training_runs", runs), table(
        spark, "model_versions", versions
    )
    decisions = {
        row.experiment: row.decision
        for row in promotion.decide_promotions(runs, versions).collect()
    }
    assert decisions == {name: name for name in accuracies}

    write_micro_batch(runs, f"{folder}/runs")
    write_micro_batch(versions, f"{folder}/versions")
    paths = f"{folder}/runs", f"{folder}/registry"
    initial_versions = sorted(
        registry.import_versions(spark, f"{folder}/versions", paths[1]).collect()
    )
    with stopped_before("/registry/"):
        registry.promote_latest_runs(spark, *paths)
    assert sorted(registry.read_versions(spark, paths[1]).collect()) == initial_versions
    for _ in range(2):
        updated_df = registry.promote_latest_runs(spark, *paths)
        promoted_df = updated_df.filter("experiment = 'promote'").select(
            "version_no", "run_id", "alias_name"
        )
        assert sorted(promoted_df.collect()) == [(3, 40, None), (4, 41, "production")]
        assert updated_df.count() == 6


def test_retraining_requires_trigger_and_promotion_requires_min_accuracy(
    spark, folder, flows_path
):
    champion = save_stump_model(spark, f"{folder}/champion", 5)
    no_drift_vectors = [
        vector for *_, vector in make_clusters({"calm": 75, "flood": 25})
    ]
    write_micro_batch(live_flows(spark, no_drift_vectors), f"{folder}/live")
    paths = (
        f"{folder}/live",
        flows_path,
        f"{folder}/registry",
        f"{folder}/out",
        champion,
    )

    skipped = retrain.retrain_on_drift(spark, *paths, params=FAST_PARAMS).first()
    assert (skipped.drift_detected, skipped.retrained, skipped.promoted) == (
        False,
        False,
        False,
    )
    assert not Path(folder, "out").exists()

    strict_params = replace(
        FAST_PARAMS, promotion=replace(FAST_PARAMS.promotion, accuracy_floor=1.1)
    )
    forced = retrain.retrain_on_drift(
        spark, *paths, force=True, params=strict_params
    ).first()
    assert (forced.reason, forced.decision) == ("forced", "below_floor")
    assert forced.champion_accuracy == 1
    assert registry.read_versions(spark, f"{folder}/registry").isEmpty()
