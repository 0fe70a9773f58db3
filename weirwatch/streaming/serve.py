"""Automated serving loop: score, check for drift, retrain, promote, and serve the new model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import Params
from weirwatch.plans import drift_check, registry
from weirwatch.plans.retrain import OUTCOME_SCHEMA, Retrainer
from weirwatch.session import cut_lineage
from weirwatch.sources.store import AppendTable, UpsertTable
from weirwatch.streaming import runner
from weirwatch.streaming.drift import BUFFER_SCHEMA, update_buffers
from weirwatch.streaming.scoring import (
    ScoringOutputs,
    validate_and_score_flows,
    stream_deduplicated_flows,
)

CYCLES_SCHEMA = f"""cycle_no bigint, model_name string, version_no int, n_scored bigint,
    {OUTCOME_SCHEMA}"""


def serve_and_retrain(
    spark: SparkSession,
    live_path: str,
    flows_path: str,
    registry_dir: str,
    out_dir: str,
    local_model: str | None = None,
    force: bool = False,
    params: Params = Params(),
) -> DataFrame:
    """Score incoming flows with the production model and replace it when traffic drifts.

    Each micro-batch is one cycle and appends a row to ``cycles``. Training reruns only when the
    labelled flows or the parameters have changed, so persistent drift triggers a single retraining
    rather than one per cycle. Flows that arrive during a cycle are processed in the next one. With
    ``force``, a challenger is evaluated against the champion in every cycle, regardless of drift.
    """
    outputs = ScoringOutputs(spark, out_dir)
    buffer = UpsertTable(spark, f"{out_dir}/buffer", ["recency"], BUFFER_SCHEMA)
    cycles = AppendTable(spark, f"{out_dir}/cycles", CYCLES_SCHEMA)
    retrainer = Retrainer(spark, flows_path, registry_dir, out_dir, params)

    def process_batch(flows: DataFrame, batch_id: int) -> None:
        serving = registry.load_serving_model(
            spark, registry_dir, local_model, params.promotion.experiment
        )
        features = serving.model.features
        scored = cut_lineage(
            validate_and_score_flows(flows, serving.model, params=params.serving)
        )
        predictions = outputs.write(scored, batch_id)
        update_buffers(buffer, flows, batch_id, len(features), params.drift.buffer_rows)
        baseline = drift_check.refresh_baseline(
            spark, flows_path, features, f"{out_dir}/baseline", params.drift
        )
        outcome = retrainer.respond(baseline.index, buffer.read(), serving.model, force)
        metadata_cols = {
            "cycle_no": F.lit(batch_id).cast("bigint"),
            "model_name": F.lit(serving.model.name),
            "version_no": F.lit(serving.version_no).cast("int"),
            "n_scored": F.lit(predictions.count()).cast("bigint"),
        }
        cycles.append(outcome.to_table(spark).withColumns(metadata_cols), batch_id)

    job = runner.StreamingJob(spark, out_dir, params.stream)
    job.run(stream_deduplicated_flows(job, live_path), process_batch)
    return cycles.read()
