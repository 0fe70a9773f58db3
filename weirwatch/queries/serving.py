"""Scoring and explaining live traffic with the deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import ServingParams
from weirwatch.functions.numbers import is_valid_vector
from weirwatch.operators import routing, scoring
from weirwatch.operators.requests import deduplicate_requests
from weirwatch.plans import score
from weirwatch.queries import inputs
from weirwatch.session import new_scratch_dir
from weirwatch.sources import tables
from weirwatch.sources.models import load_model
from weirwatch.streaming.scoring import ScoringOutputs, score_call_stream, score_stream

_PREDICTION_COLUMNS = ["prediction", "confidence", "threat_level"]
EXPLAINED_CALL_COLUMNS = ["call_id", "flow_no", *_PREDICTION_COLUMNS, "top_features"]


def validate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each call, writing accepted flows and rejected calls to separate outputs."""
    calls = tables.load(spark, data_dir, "predict_calls")
    validated = score.admit_calls(
        calls, inputs.N_FEATURES, new_scratch_dir(spark, "calls")
    )
    n_flows = F.array_size("vectors").alias("n_flows")
    return validated.select("call_id", "endpoint", "verdict", n_flows)


def score_flows_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's prediction and class probabilities per flow, null if it is invalid."""
    model = load_model(spark, inputs.deployed_model_path(data_dir))
    flows = tables.load(spark, data_dir, "live_flows", spread=True).withColumn(
        "is_valid", is_valid_vector(F.col("features"), len(model.features))
    )
    vector = F.when(F.col("is_valid"), F.col("features"))
    scored = scoring.score(
        flows, model, scoring.classify(model, vector, probabilities=True)
    )
    return scoring.deduplicate_flows(
        scored.select(
            "live_id", "is_valid", *_PREDICTION_COLUMNS, "verdict.probabilities"
        )
    )


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for the margin of each flow's predicted class."""
    model = load_model(spark, inputs.deployed_model_path(data_dir))
    explanation = scoring.explain(
        model, F.col("features"), places=scoring.DECIMAL_PLACES
    )
    scored = scoring.score(
        inputs.load_distinct_live_flows(spark, data_dir), model, explanation
    )
    return scored.select(
        "live_id", "prediction", "verdict.base_value", "verdict.impacts"
    )


def decision_path_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's top three features by absolute decision path attribution."""
    model = load_model(spark, inputs.deployed_model_path(data_dir))
    explanation = scoring.classify_with_top_features(model, F.col("features"), "path")
    scored = scoring.score(inputs.live_flows(spark, data_dir), model, explanation)
    return (
        scoring.deduplicate_flows(
            scored.select("live_id", "prediction", "verdict.top_features")
        )
        .select(
            "live_id", "prediction", F.posexplode("top_features").alias("place", "top")
        )
        .select(
            "live_id", (F.col("place") + 1).alias("impact_rank"), "prediction", "top.*"
        )
    )


def feature_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feature attributions by predicted class across all live traffic."""
    model = load_model(spark, inputs.deployed_model_path(data_dir))
    return scoring.impact_summary(
        inputs.load_distinct_live_flows(spark, data_dir), model
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored predictions into class name, threat level, confidence and decoding status."""
    scores = tables.load(spark, data_dir, "holdout_scores")
    decoded = scoring.decode(scores, tables.threat_levels(spark, data_dir))
    return decoded.select(
        "sample_id", "model_name", "status", "prediction", "threat_level", "confidence"
    ).distinct()


def ab_shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served champion prediction and shadow challenger prediction for each flow."""
    predictions = score.score_flows(
        spark,
        tables.table_path(data_dir, "live_flows"),
        inputs.deployed_model_path(data_dir),
        new_scratch_dir(spark, "shadow"),
        inputs.deployed_model_path(data_dir, routing.CHALLENGER),
    )
    return predictions.select(
        "live_id",
        "served_by",
        *_PREDICTION_COLUMNS,
        "shadow_prediction",
        "shadow_confidence",
        "agree",
    )


def ab_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests handled by the champion and the challenger on each instance."""
    request_log = tables.load(spark, data_dir, "request_log")
    return routing.model_totals(
        deduplicate_requests(request_log, "instance", "ab_mode", "served_by")
    )


def ab_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate champion and challenger predictions for logged shadow-mode requests."""
    shadow_requests = tables.load(spark, data_dir, "request_log").filter(
        F.col("ab_mode") == "shadow"
    )
    champion_label = F.get("predictions.label", 0).alias("champion_label")
    return routing.agreement_matrix(
        deduplicate_requests(
            shadow_requests,
            champion_label,
            F.col("shadow_label").alias("challenger_label"),
        )
    )


def score_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live flows as a stream and return the stored predictions."""
    outputs = _run_scoring_stream(spark, data_dir, counters=False)
    return outputs.predictions.read().select(
        "live_id", "ts", "instance", *_PREDICTION_COLUMNS
    )


def score_calls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw calls as a stream and return each flow's stored prediction and top features."""
    calls_path = tables.table_path(data_dir, "predict_calls")
    out_dir = new_scratch_dir(spark, "calls")
    predictions = score_call_stream(
        spark, calls_path, inputs.deployed_model_path(data_dir), out_dir
    )
    return predictions.select(*EXPLAINED_CALL_COLUMNS)


def route_calls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw calls with the production model, routing 10% of A/B calls to the challenger."""
    out_dir = new_scratch_dir(spark, "routing")
    predictions = score_call_stream(
        spark,
        tables.table_path(data_dir, "predict_calls"),
        inputs.deployed_model_path(data_dir),
        out_dir,
        f"{out_dir}/registry",
        inputs.init_registry(spark, data_dir, f"{out_dir}/registry"),
        inputs.deployed_model_path(data_dir, routing.CHALLENGER),
        ServingParams(mode="split", share=0.1),
    )
    return predictions.select(
        "call_id",
        "flow_no",
        "instance",
        "endpoint",
        "served_by",
        "version_no",
        *_PREDICTION_COLUMNS,
    )


def score_and_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scoring stream and return its final per-instance counters and confidence buckets."""
    return _run_scoring_stream(spark, data_dir).counters.read()


def ab_split_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a scoring stream that routes 10% of flows to the challenger."""
    challenger_path = inputs.deployed_model_path(data_dir, routing.CHALLENGER)
    split_params = ServingParams(mode="split", share=0.1)
    outputs = _run_scoring_stream(
        spark, data_dir, challenger=challenger_path, params=split_params
    )
    return outputs.predictions.read().select(
        "live_id", "instance", "served_by", *_PREDICTION_COLUMNS
    )


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, **options
) -> ScoringOutputs:
    out_dir = new_scratch_dir(spark, "scoring")
    live_path = tables.table_path(data_dir, "live_flows")
    score_stream(
        spark, live_path, out_dir, inputs.deployed_model_path(data_dir), **options
    )
    return ScoringOutputs(spark, out_dir)
