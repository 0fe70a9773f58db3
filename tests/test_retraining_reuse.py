"""Tests that a new champion causes training to rerun only if the flows' threat levels change."""

from dataclasses import replace

from tests.builders import (
    FAST_PARAMS,
    XY_FLOWS_SCHEMA,
    make_clusters,
    write_micro_batch,
    save_stump_model,
)
from weirwatch.config import PrepareParams
from weirwatch.plans import retrain, stages
from weirwatch.session import create_local_df
from weirwatch.sources import store, tables
from weirwatch.sources.models import load_model


def test_new_champion_reuses_prepared_sets_unless_threat_levels_change(spark, folder):
    rows = [
        (i, *vector, label)
        for i, label, vector in make_clusters({"calm": 20, "novel": 20})
    ]
    write_micro_batch(create_local_df(spark, rows, XY_FLOWS_SCHEMA), f"{folder}/flows")
    params = replace(FAST_PARAMS, prepare=PrepareParams(balance=False))
    out_dir = f"{folder}/out"
    retrainer = retrain.Retrainer(
        spark, f"{folder}/flows", f"{folder}/registry", out_dir, params
    )
    workspace = stages.Workspace.under(out_dir)

    def prepare_sets(champion) -> str:
        retrainer._prepare(workspace, champion)
        return store.resolve_version_path(spark, workspace.prepared)

    old_champion = load_model(spark, save_stump_model(spark, f"{folder}/first", 5))
    new_champion = replace(
        old_champion, classes=["calm", "novel"], threat_levels=["LOW", "HIGH"]
    )
    assert prepare_sets(old_champion) == prepare_sets(new_champion)
    rebuilt_path = prepare_sets(
        replace(new_champion, threat_levels=["LOW", "CRITICAL"])
    )
    assert tables.threat_levels(spark, rebuilt_path) == {
        "calm": "LOW",
        "novel": "CRITICAL",
    }
