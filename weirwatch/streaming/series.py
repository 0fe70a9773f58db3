"""Incrementally maintained monitoring series. Duplicates count once; late rows update results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import StreamParams
from weirwatch.operators import metrics, requests
from weirwatch.operators.labels import THREAT_LEVELS
from weirwatch.session import run_concurrently
from weirwatch.sources import tables
from weirwatch.sources.models import resolve_model_dir
from weirwatch.sources.store import AppendTable, UpsertTable
from weirwatch.streaming import runner


def track_dashboard(
    spark: SparkSession,
    requests_path: str,
    scrapes_path: str,
    out_dir: str,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track request rate, prediction rate, latency and drift status for each instance."""
    job = runner.StreamingJob(spark, out_dir, stream)
    series = requests.dashboard(
        job.follow(requests_path, "request_log"), job.follow(scrapes_path, "scrapes")
    )
    return job.keep_current(series, ["instance", "tick"], "dashboard", time="tick")


def track_request_rates(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track requests per second for each instance and endpoint."""
    job = runner.StreamingJob(spark, out_dir, stream)
    series = requests.request_rates(job.follow(requests_path, "request_log"))
    return job.keep_current(
        series, ["instance", "endpoint", "tick"], "request_rates", time="tick"
    )


def track_prediction_totals(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    model: str | None = None,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track running totals of served predictions by instance, class and threat level."""
    job = runner.StreamingJob(spark, out_dir, stream)
    request_log = job.follow(requests_path, "request_log")
    totals = requests.prediction_totals(request_log, _load_threat_levels(spark, model))
    return job.keep_current(totals, ["instance", "prediction"], "prediction_totals")


def track_prediction_rates(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    model: str | None = None,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track fleet-wide predictions per second for each class."""
    job = runner.StreamingJob(spark, out_dir, stream)
    request_log = job.follow(requests_path, "request_log")
    series = requests.prediction_rates(request_log, _load_threat_levels(spark, model))
    return job.keep_current(
        series, ["tick", "prediction"], "prediction_rates", time="tick"
    )


def track_hourly_latency(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track fleet-wide latency quantiles for each endpoint and hour."""
    job = runner.StreamingJob(spark, out_dir, stream)
    series = requests.hourly_latency(job.follow(requests_path, "request_log"))
    return job.keep_current(
        series, ["endpoint", "hour_start"], "hourly_latency", time="hour_start"
    )


def track_late_requests(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    grace_s: int = requests.GRACE_S,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Count the requests logged before each five-minute window closed, and quarantine late rows.

    Lateness is based on ``logged_at`` rather than a watermark, so replays are deterministic.
    """
    job = runner.StreamingJob(spark, out_dir, stream)
    request_log = job.follow(requests_path, "request_log")
    deduplicated = requests.deduplicate_requests(
        request_log, "logged_at", "instance", "endpoint", "status", "latency_s"
    )
    late_requests = AppendTable(spark, f"{out_dir}/late_requests", deduplicated.schema)
    key_cols = ["instance", "window_start"]
    schema = requests.count_by_lateness(deduplicated).schema
    windows = UpsertTable(spark, f"{out_dir}/windows", key_cols, schema, "window_start")
    agg_exprs = requests.sum_columns(*schema.names[len(key_cols) :])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = requests.count_by_lateness(batch, grace_s)
        run_concurrently(
            spark,
            lambda: late_requests.append(
                batch.filter(requests.is_late(grace_s)), batch_id
            ),
            lambda: runner.update_running_totals(
                windows, increments, batch_id, agg_exprs
            ),
        )

    job.run(deduplicated, process_batch)
    return windows.read()


def track_class_outcomes(
    spark: SparkSession,
    scores_path: str,
    model: str,
    out_dir: str,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Track true positives, false positives and false negatives for each model and class."""
    job = runner.StreamingJob(spark, out_dir, stream)
    scores = job.follow(scores_path, "holdout_scores")
    decoded = metrics.decode_predictions(
        scores, list(_load_threat_levels(spark, model))
    )
    class_metrics = metrics.class_outcomes(decoded.withColumn("n_rows", F.lit(1)))
    return job.keep_current(
        class_metrics, ["model_name", "class_name"], "class_outcomes"
    )


def _load_threat_levels(spark: SparkSession, model: str | None) -> dict[str, str]:
    return (
        tables.threat_levels(spark, resolve_model_dir(spark, model))
        if model
        else THREAT_LEVELS
    )
