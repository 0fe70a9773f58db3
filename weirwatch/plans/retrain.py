"""Drift-triggered retraining: check recent traffic, then train, validate and register a model."""

from __future__ import annotations

import dataclasses
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import Params
from weirwatch.operators import drift, labels, promotion
from weirwatch.plans import drift_check, evaluate, prepare, registry, stages, train
from weirwatch.session import create_local_df
from weirwatch.sources import files, store, tables
from weirwatch.sources.models import Model, load_model

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = """n_drifted_features int, drift_detected boolean, reason string,
    retrained boolean, candidate_accuracy double, champion_accuracy double, decision string,
    promoted boolean"""


@dataclass(frozen=True)
class RetrainOutcome:
    """Result of a drift check and any retraining. Fields match `OUTCOME_SCHEMA`."""

    n_drifted_features: int
    drift_detected: bool
    reason: str | None = None
    retrained: bool = False
    candidate_accuracy: float | None = None
    champion_accuracy: float | None = None
    decision: str | None = None
    promoted: bool = False

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [dataclasses.astuple(self)], OUTCOME_SCHEMA)


def retrain_on_drift(
    spark: SparkSession,
    live_path: str,
    flows_path: str,
    registry_dir: str,
    out_dir: str,
    local_model: str | None = None,
    force: bool = False,
    params: Params = Params(),
) -> DataFrame:
    """Retrain if the fleet's latest flows drifted or if forced, and promote a qualifying model.

    The champion is the registry's production model, falling back to ``local_model``. If retraining
    is not triggered, nothing is written to ``out_dir`` or the registry.
    """
    serving = registry.load_serving_model(
        spark, registry_dir, local_model, params.promotion.experiment
    )
    features = serving.model.features
    live_flows = store.read_table(spark, live_path, tables.SCHEMAS["live_flows"])
    current = drift.get_latest_flows(
        live_flows, len(features), params.drift.buffer_rows
    )
    baseline = drift_check.build_baseline_runs(
        spark, flows_path, features, params.drift
    )
    retrainer = Retrainer(spark, flows_path, registry_dir, out_dir, params)
    return retrainer.respond(baseline, current, serving.model, force).to_table(spark)


@dataclass(frozen=True)
class Retrainer:
    """Retrains on the flows at ``flows_path``, reusing completed stages with unchanged inputs."""

    spark: SparkSession
    flows_path: str
    registry_dir: str
    out_dir: str
    params: Params

    def respond(
        self,
        baseline: DataFrame,
        current: DataFrame,
        champion: Model,
        force: bool = False,
    ) -> RetrainOutcome:
        """Test ``current`` for drift; retrain and attempt promotion on drift or ``force``."""
        drift_params = self.params.drift
        tests = drift.feature_tests(baseline, current, [], drift_params)
        drift_result = drift.detect_drift(
            tests, [], len(champion.features), drift_params
        ).first()
        outcome = RetrainOutcome(
            drift_result.n_drifted_features, drift_result.drift_detected
        )
        if not (force or outcome.drift_detected):
            return outcome
        reason = "forced" if force else "drift detected"
        log.info("retraining: %s", reason)
        return self._challenge(champion, dataclasses.replace(outcome, reason=reason))

    def _challenge(self, champion: Model, outcome: RetrainOutcome) -> RetrainOutcome:
        spark = self.spark
        promotion_params = self.params.promotion
        workspace = stages.Workspace.under(self.out_dir)
        self._prepare(workspace, champion)
        stages.run_train_stage(spark, workspace, self.params)
        stages.run_evaluate_stage(spark, workspace)

        best_run = train.read_metrics(spark, workspace.model)
        is_registered = registry.is_registered(
            spark, self.registry_dir, promotion_params.experiment, best_run["run_id"]
        )
        holdout = prepare.PreparedSets.load(spark, workspace.prepared).raw_test()
        comparison = (
            evaluate.compare_on(
                holdout,
                load_model(spark, workspace.model),
                champion,
                promotion_params.margin,
            )
            .withColumn(
                "decision",
                promotion.promotion_decision(promotion_params, F.lit(is_registered)),
            )
            .first()
        )
        if comparison.decision == "promote":
            registry.promote_model(
                spark,
                self.registry_dir,
                best_run["model_path"],
                best_run["run_id"],
                promotion_params.experiment,
            )
        return dataclasses.replace(
            outcome,
            retrained=True,
            candidate_accuracy=comparison.candidate_accuracy,
            champion_accuracy=comparison.champion_accuracy,
            decision=comparison.decision,
            promoted=comparison.decision == "promote",
        )

    def _prepare(self, workspace: stages.Workspace, champion: Model) -> None:
        """Run the prepare stage with the champion's features, so that callers need not change.

        Only the threat levels of classes present in the flows can invalidate the stage. A promoted
        model may list different classes from the previous one, which must not trigger retraining.
        """
        threat_levels = dict(zip(champion.classes, champion.threat_levels))
        inputs = {
            "flows": files.fingerprint(self.spark, self.flows_path),
            "features": champion.features,
            "params": dataclasses.asdict(self.params.prepare),
        }

        def write_datasets(staging_dir: str) -> None:
            cleaned = prepare.clean_for_features(
                self.spark, self.flows_path, champion.features
            )
            prepare.write_sets(cleaned, staging_dir, self.params.prepare, threat_levels)

        def has_same_levels(version_dir: str) -> bool:
            stored_levels = tables.threat_levels(self.spark, version_dir).items()
            return all(
                threat_levels.get(name, labels.DEFAULT_THREAT_LEVEL) == level
                for name, level in stored_levels
            )

        stages.run_stage(
            self.spark, workspace.prepared, inputs, write_datasets, has_same_levels
        )
