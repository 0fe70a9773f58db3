"""Run the prepare, train and evaluate stages, skipping any that are up to date."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirwatch.config import Params
from weirwatch.plans import evaluate, prepare, train
from weirwatch.session import create_local_df
from weirwatch.sources import captures, files, store
from weirwatch.sources.models import load_model

log = logging.getLogger(__name__)

STAGES = ("prepare", "train", "evaluate")
RECORD_FILE = "_stage.json"


@dataclasses.dataclass(frozen=True)
class Workspace:
    """Output directories shared by the pipeline stages."""

    prepared: str
    model: str
    reports: str
    tracking: str

    @classmethod
    def under(cls, root: str) -> Workspace:
        return cls(*[f"{root}/{field.name}" for field in dataclasses.fields(cls)])


def run_stage(
    spark: SparkSession,
    stage_dir: str,
    inputs: dict,
    write_outputs: Callable[[str], object],
    is_reusable: Callable[[str], bool] = lambda version_dir: True,
) -> str:
    """Run ``write_outputs`` and publish the result, unless ``inputs`` and outputs are unchanged.

    The stage metadata is published in the same rename as the outputs, so it never describes a
    partial write. ``is_reusable`` can force a rerun by rejecting the existing output directory.
    Returns ``ran`` or ``skipped``.
    """
    latest_dir = store.latest_version_path(spark, stage_dir)
    if latest_dir and files.exists(spark, f"{latest_dir}/{RECORD_FILE}"):
        metadata = files.read_json(spark, f"{latest_dir}/{RECORD_FILE}")
        inputs_match = metadata["inputs"] == inputs
        if (
            inputs_match
            and metadata["outputs"] == files.fingerprint(spark, latest_dir)
            and is_reusable(latest_dir)
        ):
            log.info("%s is up to date", stage_dir)
            return "skipped"
    with store.publish_version(spark, stage_dir) as temp_dir:
        write_outputs(temp_dir)
        metadata = {"inputs": inputs, "outputs": files.fingerprint(spark, temp_dir)}
        files.write_json(spark, f"{temp_dir}/{RECORD_FILE}", metadata)
    return "ran"


def rebuild(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    stage: str = "evaluate",
    params: Params = Params(),
) -> DataFrame:
    """Bring ``stage`` and its upstream stages up to date with the capture files in ``raw_dir``."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}")
    workspace = Workspace.under(out_dir)
    runners = {
        "prepare": lambda: run_prepare_stage(spark, raw_dir, workspace, params),
        "train": lambda: run_train_stage(spark, workspace, params),
        "evaluate": lambda: run_evaluate_stage(spark, workspace),
    }
    required_stages = STAGES[: STAGES.index(stage) + 1]
    actions = [
        (name, runners[name]() if name in required_stages else "not_reached")
        for name in STAGES
    ]
    return create_local_df(spark, actions, "stage string, action string")


def run_prepare_stage(
    spark: SparkSession, raw_dir: str, workspace: Workspace, params: Params
) -> str:
    inputs = {
        "captures": captures.fingerprint(spark, raw_dir),
        "params": dataclasses.asdict(params.prepare),
    }

    def write_outputs(temp_dir: str) -> None:
        cleaned = prepare.clean_captures(spark, raw_dir, params.prepare)
        prepare.write_sets(cleaned, temp_dir, params.prepare)

    return run_stage(spark, workspace.prepared, inputs, write_outputs)


def run_train_stage(spark: SparkSession, workspace: Workspace, params: Params) -> str:
    prepared_dir = store.resolve_version_path(spark, workspace.prepared)
    experiment = params.promotion.experiment
    inputs = {
        "prepared": files.fingerprint(spark, prepared_dir),
        "experiment": experiment,
        "params": dataclasses.asdict(params.train),
    }

    def write_outputs(temp_dir: str) -> None:
        candidates = params.train.by_model()
        train.write_session(
            spark, prepared_dir, temp_dir, workspace.tracking, candidates, experiment
        )

    return run_stage(spark, workspace.model, inputs, write_outputs)


def run_evaluate_stage(spark: SparkSession, workspace: Workspace) -> str:
    prepared_dir, model_dir = (
        store.resolve_version_path(spark, path)
        for path in (workspace.prepared, workspace.model)
    )
    inputs = {
        "prepared": files.fingerprint(spark, prepared_dir),
        "model": files.fingerprint(spark, model_dir),
    }

    def write_outputs(temp_dir: str) -> None:
        test_df = prepare.PreparedSets.load(spark, prepared_dir).raw_test()
        evaluate.write_reports(test_df, load_model(spark, model_dir), temp_dir)

    return run_stage(spark, workspace.reports, inputs, write_outputs)
