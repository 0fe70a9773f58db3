"""Monitoring queries for the scoring service, based on ``request_log`` and ``scrapes``.

A query whose name ends in ``_stream`` replays its input tables through a streaming job and returns
the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.operators import alerts, requests, scrapes
from weirwatch.session import new_scratch_dir
from weirwatch.sources import tables
from weirwatch.streaming import series
from weirwatch.streaming.alerts import track_alerts, track_latency_states
from weirwatch.streaming.notifications import send_notifications
from weirwatch.streaming.silences import track_silences


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative histogram of prediction confidence per instance."""
    return requests.confidence_histogram(tables.load(spark, data_dir, "request_log"))


def error_ratio_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server error ratio per instance and tick over a trailing five-minute window."""
    return requests.error_ratios(tables.load(spark, data_dir, "request_log"))


def latency_quantiles_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per endpoint and tick from histogram buckets."""
    return requests.bucketed_latency(
        tables.load(spark, data_dir, "request_log"), ["endpoint"]
    )


def latency_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency quantiles per instance, endpoint and five-minute window."""
    return requests.exact_latency(tables.load(spark, data_dir, "request_log"))


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and error rates from scraped counters, handling counter resets."""
    return scrapes.counter_rates(tables.load(spark, data_dir, "scrapes"))


def scraped_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles from scraped histogram buckets, handling counter resets."""
    return scrapes.latency_quantiles(tables.load(spark, data_dir, "scrapes"))


def drift_status_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's latest drift gauges and whether retraining is needed."""
    return scrapes.drift_panel(tables.load(spark, data_dir, "scrapes"))


def error_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of high error rate and whether it lasted long enough to fire an alert."""
    return alerts.find_error_episodes(tables.load(spark, data_dir, "request_log"))


def alert_inhibition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firing ticks of error-rate and latency alerts, flagging those an outage mutes."""
    firing_df = alerts.apply_inhibition(_load_firing_ticks(spark, data_dir))
    target_alerts_df = firing_df.filter(
        F.col("alert_name").isin(*alerts.MUTED_WHILE_DOWN)
    )
    return target_alerts_df.select("instance", "alert_name", "tick", "muted")


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the firing instances per alert and tick."""
    return alerts.groups(_load_firing_ticks(spark, data_dir))


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second over the trailing minute, by instance and endpoint."""
    return _replay_stream(series.track_request_rates, spark, data_dir, "request_log")


def prediction_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by instance, class and threat level."""
    return _replay_stream(
        series.track_prediction_totals, spark, data_dir, "request_log", model=data_dir
    )


def prediction_class_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service-wide predictions per second over a trailing five-minute window, by class."""
    return _replay_stream(
        series.track_prediction_rates, spark, data_dir, "request_log", model=data_dir
    )


def latency_quantiles_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles per endpoint and hour, with a rank error of at most 0.5%."""
    return _replay_stream(series.track_hourly_latency, spark, data_dir, "request_log")


def late_request_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late requests per instance and five-minute window."""
    return _replay_stream(series.track_late_requests, spark, data_dir, "request_log")


def service_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series per instance and tick."""
    return _replay_stream(
        series.track_dashboard, spark, data_dir, "request_log", "scrapes"
    )


def instance_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one minute without a successful scrape."""
    return _replay_stream(track_silences, spark, data_dir, "scrapes")


def latency_alert_states_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the prediction latency alert's state at each tick, from pending to firing."""
    return _replay_stream(track_latency_states, spark, data_dir, "request_log")


def alert_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each of the four alerts fired and resolved on each instance."""
    return _replay_stream(track_alerts, spark, data_dir, "request_log", "scrapes")


def alert_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grouped alert notifications sent until the last alert resolves."""
    return _replay_stream(
        send_notifications, spark, data_dir, "request_log", "scrapes", final=True
    )


def _load_firing_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    source_dfs = [
        tables.load(spark, data_dir, name) for name in ("request_log", "scrapes")
    ]
    return alerts.get_firing_ticks(
        alerts.explode_breaches(alerts.evaluate_rules(*source_dfs))
    )


def _replay_stream(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *names: str,
    **options,
) -> DataFrame:
    paths = [tables.table_path(data_dir, name) for name in names]
    return job(spark, *paths, new_scratch_dir(spark, job.__name__), **options)
