"""Classify streaming flows with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import PromotionParams, ServingParams, StreamParams
from weirwatch.functions.histograms import CONFIDENCE
from weirwatch.functions.numbers import vector_validation_error
from weirwatch.operators import routing
from weirwatch.operators.requests import sum_columns
from weirwatch.operators.scoring import TOP_FEATURES_SCHEMA, class_counters
from weirwatch.plans.registry import load_serving_model
from weirwatch.plans.score import CALL_ANSWERS_SCHEMA, answer_calls, load_challenger
from weirwatch.session import run_concurrently
from weirwatch.sources import calls, tables
from weirwatch.sources.models import Model
from weirwatch.sources.store import AppendTable, UpsertTable
from weirwatch.streaming import runner

PREDICTIONS_SCHEMA = f"""live_id bigint, ts timestamp, instance string, model_name string,
    ab_mode string, served_by string, prediction string, confidence double, threat_level string,
    {TOP_FEATURES_SCHEMA}, shadow_prediction string, shadow_confidence double, agree boolean"""
REJECTED_SCHEMA = tables.SCHEMAS["live_flows"] + ", reason string"
COUNTERS_SCHEMA = """instance string, prediction string, threat_level string, n_flows bigint,
    confidence_sum double, confidence_buckets array<bigint>"""
TOTALS_SCHEMA = """instance string, routed_requests bigint, champion_total bigint,
    challenger_total bigint"""


def score_stream(
    spark: SparkSession,
    live_path: str,
    out_dir: str,
    model: str | None = None,
    registry_dir: str | None = None,
    experiment: str = PromotionParams.experiment,
    challenger: str | None = None,
    counters: bool = True,
    params: ServingParams = ServingParams(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Append a prediction for each incoming flow and keep the counters consistent with them.

    On startup, loads the registry's production model, falling back to ``model``. With a
    ``challenger``, flows are routed as in `weirwatch.operators.routing.route`.
    """
    champion = load_serving_model(spark, registry_dir, model, experiment).model
    challenger_model = load_challenger(spark, challenger, champion)
    job = runner.StreamingJob(spark, out_dir, stream)
    outputs = ScoringOutputs(spark, out_dir, counters)
    job.run(
        validate_and_score_flows(
            stream_deduplicated_flows(job, live_path),
            champion,
            challenger_model,
            params,
        ),
        outputs.write,
    )
    return outputs.predictions.read()


def score_call_stream(
    spark: SparkSession,
    calls_path: str,
    model: str,
    out_dir: str,
    registry_dir: str | None = None,
    experiment: str = PromotionParams.experiment,
    challenger: str | None = None,
    params: ServingParams = ServingParams(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Validate incoming raw calls and append a prediction and explanation for each of their flows.

    On startup, loads the registry's production model, falling back to ``model``. A ``challenger``
    is used for calls to the A/B endpoint. Per-class and per-model counters are updated from the
    predictions.
    """
    serving = load_serving_model(spark, registry_dir, model, experiment)
    challenger_model = load_challenger(spark, challenger, serving.model)
    predictions = AppendTable(spark, f"{out_dir}/predictions", CALL_ANSWERS_SCHEMA)
    accepted = AppendTable(spark, f"{out_dir}/accepted_flows")
    rejected = AppendTable(spark, f"{out_dir}/rejected_calls")
    counters = Counters(spark, out_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = calls.check_calls(batch, len(serving.model.features))
        scored = answer_calls(validated, serving, challenger_model, params)
        run_concurrently(
            spark,
            lambda: counters.count(predictions.append(scored, batch_id), batch_id),
            lambda: accepted.append(calls.accepted_flows(validated), batch_id),
            lambda: rejected.append(calls.rejected_calls(validated), batch_id),
        )

    job = runner.StreamingJob(spark, out_dir, stream)
    job.run(
        job.follow(calls_path, "predict_calls").dropDuplicates(["call_id", "ts"]),
        process_batch,
    )
    return predictions.read()


def stream_deduplicated_flows(job: runner.StreamingJob, live_path: str) -> DataFrame:
    return job.follow(live_path, "live_flows").dropDuplicates(["live_id", "ts"])


def validate_and_score_flows(
    flows: DataFrame,
    champion: Model,
    challenger: Model | None = None,
    params: ServingParams = ServingParams(),
) -> DataFrame:
    """Return valid flows with predictions, and invalid ones with ``features`` and a ``reason``."""
    is_valid = F.isnull("reason")
    features = F.col("features")
    validation_error = vector_validation_error(features, len(champion.features))
    validated = flows.withColumn("reason", validation_error).withColumns(
        {"features": F.when(is_valid, features), "invalid": F.when(~is_valid, features)}
    )
    model_name = F.when(F.col("served_by") == routing.CHAMPION, champion.name)
    return (
        routing.route(validated, champion, challenger, params)
        .withColumn("model_name", model_name.otherwise((challenger or champion).name))
        .drop("features")
        .withColumnRenamed("invalid", "features")
    )


class Counters:
    """Running totals per instance: ``counters`` by class and ``model_totals`` by model.

    Totals are computed from the stored predictions, so they stay consistent with them even if an
    interrupted batch is replayed with a different model.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        key_cols = ["instance", "prediction", "threat_level"]
        self.counters = UpsertTable(
            spark, f"{out_dir}/counters", key_cols, COUNTERS_SCHEMA
        )
        self.model_totals = UpsertTable(
            spark, f"{out_dir}/model_totals", ["instance"], TOTALS_SCHEMA
        )

    def count(self, predictions: DataFrame, batch_id: int) -> None:
        bucket_sums = [
            F.sum(F.col("confidence_buckets")[i])
            for i in range(len(CONFIDENCE.columns))
        ]
        agg_exprs = [
            *sum_columns("n_flows", "confidence_sum"),
            F.array(*bucket_sums).alias("confidence_buckets"),
        ]
        totals = routing.model_totals(predictions)
        run_concurrently(
            self.spark,
            lambda: runner.update_running_totals(
                self.counters, class_counters(predictions), batch_id, agg_exprs
            ),
            lambda: runner.update_running_totals(
                self.model_totals, totals, batch_id, sum_columns(*totals.columns[1:])
            ),
        )


class ScoringOutputs(Counters):
    """Output tables of a flow scoring stream."""

    def __init__(self, spark: SparkSession, out_dir: str, with_counters: bool = True):
        super().__init__(spark, out_dir)
        self.with_counters = with_counters
        self.predictions = AppendTable(
            spark, f"{out_dir}/predictions", PREDICTIONS_SCHEMA
        )
        self.rejected = AppendTable(spark, f"{out_dir}/rejected_flows", REJECTED_SCHEMA)

    def write(self, scored: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of `validate_and_score_flows` output and return its stored predictions."""
        valid = scored.filter(F.isnull("reason")).drop("features", "reason")
        invalid = scored.filter(F.isnotnull("reason")).select(
            "live_id", "ts", "instance", "features", "reason"
        )
        stored_predictions, _ = run_concurrently(
            self.spark,
            lambda: self.predictions.append(valid, batch_id),
            lambda: self.rejected.append(invalid, batch_id),
        )
        if self.with_counters:
            self.count(stored_predictions, batch_id)
        return stored_predictions
