"""Service metrics from the request log. Batch and streaming inputs are supported unless noted."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions import ticks
from weirwatch.functions.histograms import CONFIDENCE, LATENCY
from weirwatch.functions.numbers import INFINITY, is_finite
from weirwatch.operators.columns import name_at
from weirwatch.operators.labels import THREAT_LEVELS, threat_level
from weirwatch.operators.ordered import exact_quantiles

QUANTILES = {"p50_s": 0.5, "p95_s": 0.95}
GRACE_S = 120


def is_server_error() -> Column:
    return F.coalesce(F.col("status").between(500, 599), F.lit(False))


def has_latency() -> Column:
    return (F.col("latency_s") >= 0) & (F.col("latency_s") < INFINITY)


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests, selecting only the id, timestamp and ``columns`` before the shuffle."""
    projected = requests.select("request_id", "ts", *columns)
    # Streaming stores the deduplication keys as state; in batch, distinct on all columns is fastest.
    return (
        projected.dropDuplicates(["request_id", "ts"])
        if projected.isStreaming
        else projected.distinct()
    )


def aggregate_trailing_window(
    events: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], length_s: int
) -> DataFrame:
    """Aggregate the events of the preceding ``length_s`` seconds for every ``tick``.

    Each of ``agg_exprs`` must keep its input column name and support re-aggregating its output.
    Batch input is pre-aggregated per tick, so that only those rows fan out to the later ticks.
    """
    if not events.isStreaming:
        events = events.groupBy(*keys, ticks.first_tick(F.col("ts")).alias("ts")).agg(
            *agg_exprs
        )
    windows = events.groupBy(*keys, ticks.trailing_window("ts", length_s)).agg(
        *agg_exprs
    )
    return windows.withColumn(
        "window", ticks.window_tick(F.col("window"))
    ).withColumnRenamed("window", "tick")


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def latency_quantile_columns() -> list[Column]:
    return [LATENCY.quantile(q).alias(name) for name, q in QUANTILES.items()]


def request_rates(requests: DataFrame) -> DataFrame:
    """Compute requests per second over the trailing minute, by instance and endpoint."""
    events = deduplicate_requests(requests, "instance", "endpoint").withColumn(
        "n_requests", F.lit(1)
    )
    counts = aggregate_trailing_window(
        events, ["instance", "endpoint"], sum_columns("n_requests"), ticks.MINUTE_S
    )
    return counts.withColumn("rate_per_s", F.col("n_requests") / ticks.MINUTE_S)


def error_ratios(requests: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Compute each instance's server error ratio over the trailing five minutes."""
    events = deduplicate_requests(
        requests, "instance", is_server_error().cast("int").alias("n_errors")
    )
    return (
        aggregate_trailing_window(
            events.withColumn("n_requests", F.lit(1)),
            ["instance"],
            sum_columns("n_requests", "n_errors"),
            ticks.LOOKBACK_S,
        )
        .withColumn("error_ratio", F.col("n_errors") / F.col("n_requests"))
        .withColumn("breach", F.col("error_ratio") > threshold)
    )


def bucketed_latency(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate p50 and p95 latency over the trailing five minutes from histogram buckets."""
    latencies = deduplicate_requests(requests.filter(has_latency()), *keys, "latency_s")
    events = latencies.withColumns(LATENCY.observe(F.col("latency_s")))
    return aggregate_trailing_window(
        events, keys, LATENCY.merge(), ticks.LOOKBACK_S
    ).select(
        *keys, "tick", LATENCY.total.alias("n_requests"), *latency_quantile_columns()
    )


def exact_latency(requests: DataFrame) -> DataFrame:
    """Compute exact latency quantiles per instance, endpoint and five-minute window. Batch only."""
    keys = ["instance", "endpoint", "window_start"]
    latencies = (
        requests.filter(has_latency())
        .withColumn("window_start", ticks.floor_time(F.col("ts"), ticks.LOOKBACK_S))
        .select(*keys, "request_id", F.col("latency_s").alias("value"))
    )
    return exact_quantiles(latencies, keys, QUANTILES).withColumnRenamed(
        "n_values", "n_requests"
    )


def hourly_latency(requests: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate hourly latency quantiles per endpoint within ``rank_error``, via mergeable sketches."""
    quantiles = F.percentile_approx(
        "latency_s", list(QUANTILES.values()), math.ceil(5 / rank_error)
    )
    return (
        deduplicate_requests(requests.filter(has_latency()), "endpoint", "latency_s")
        .groupBy("endpoint", F.window("ts", "1 hour"))
        .agg(F.count("*").alias("n_requests"), quantiles.alias("found"))
        .select(
            "endpoint",
            F.col("window.start").alias("hour_start"),
            "n_requests",
            *[
                F.col("found")[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ],
        )
    )


def is_late(grace_s: int = GRACE_S) -> Column:
    """Check whether a request was logged after its five-minute window and grace period ended."""
    window_start = ticks.floor_time(F.col("ts"), ticks.LOOKBACK_S)
    return F.col("logged_at") > ticks.add_seconds(
        window_start, ticks.LOOKBACK_S + grace_s
    )


def count_by_lateness(
    distinct_requests: DataFrame, grace_s: int = GRACE_S
) -> DataFrame:
    """Count on-time requests and errors, and late requests, per instance and five-minute window."""
    late = is_late(grace_s)
    window_start = ticks.floor_time(F.col("ts"), ticks.LOOKBACK_S).alias("window_start")
    return distinct_requests.groupBy("instance", window_start).agg(
        F.count_if(~late).alias("on_time_requests"),
        F.count_if(~late & is_server_error()).alias("on_time_errors"),
        F.count_if(late).alias("late_requests"),
    )


def _explode_predictions(requests: DataFrame, field: str) -> DataFrame:
    """Deduplicate requests and explode the given prediction ``field`` to one row per prediction."""
    projected = requests.select("request_id", "ts", "instance", f"predictions.{field}")
    distinct_requests = deduplicate_requests(
        projected.filter(F.array_size(field) > 0), "instance", field
    )
    return distinct_requests.withColumn(field, F.explode(field))


def _explode_predicted_labels(requests: DataFrame) -> DataFrame:
    labels = _explode_predictions(requests, "label").filter(F.col("label").isNotNull())
    return labels.withColumnRenamed("label", "prediction").withColumn(
        "n_predictions", F.lit(1)
    )


def prediction_totals(
    requests: DataFrame, levels: Mapping[str, str] = THREAT_LEVELS
) -> DataFrame:
    """Count all predictions served so far, by instance and class."""
    level = threat_level(F.col("prediction"), levels).alias("threat_level")
    totals = (
        _explode_predicted_labels(requests)
        .groupBy("instance", "prediction")
        .agg(*sum_columns("n_predictions"))
    )
    return totals.select("instance", "prediction", level, "n_predictions")


def prediction_rates(
    requests: DataFrame, levels: Mapping[str, str] = THREAT_LEVELS
) -> DataFrame:
    """Compute fleet-wide predictions per second over the trailing five minutes, by class."""
    events = _explode_predicted_labels(requests)
    return aggregate_trailing_window(
        events, ["prediction"], sum_columns("n_predictions"), ticks.LOOKBACK_S
    ).select(
        "tick",
        "prediction",
        threat_level(F.col("prediction"), levels).alias("threat_level"),
        "n_predictions",
        (F.col("n_predictions") / ticks.LOOKBACK_S).alias("rate_per_s"),
    )


def confidence_histogram(requests: DataFrame) -> DataFrame:
    """Build each instance's cumulative histogram of prediction confidence, one row per bucket."""
    confidence = F.col("confidence")
    bounds = [*map(str, CONFIDENCE.bounds), "+Inf"]
    return (
        _explode_predictions(requests, "confidence")
        .filter(is_finite(confidence))
        .withColumns(CONFIDENCE.observe(confidence))
        .groupBy("instance")
        .agg(*CONFIDENCE.merge(), F.sum(confidence).alias("confidence_sum"))
        .select(
            "*",
            F.posexplode(F.array(*CONFIDENCE.columns)).alias(
                "bucket", "cumulative_count"
            ),
        )
        .select(
            "instance",
            name_at(bounds, F.col("bucket")).alias("upper_bound"),
            "cumulative_count",
            CONFIDENCE.total.alias("total_count"),
            "confidence_sum",
        )
    )


def dashboard(requests: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Compute request and prediction rates, latency quantiles and drift per instance and tick."""
    distinct_requests = deduplicate_requests(
        requests,
        "instance",
        F.when(has_latency(), F.col("latency_s")).alias("latency_s"),
        F.coalesce(F.array_size("predictions"), F.lit(0)).alias("n_predictions"),
    )
    # Only the latest scrape is used, so scrapes need no deduplication.
    gauges = scrapes.select("instance", "ts", "drift_detected").filter(
        "drift_detected IN (0, 1)"
    )
    events = distinct_requests.unionByName(gauges, allowMissingColumns=True)
    is_request = F.col("request_id").isNotNull()
    age_s = ticks.seconds_between(F.col("ts"), ticks.window_tick(F.col("window")))
    return (
        events.withColumn("window", ticks.trailing_window("ts", ticks.LOOKBACK_S))
        .withColumns(LATENCY.observe(F.col("latency_s")))
        .groupBy("instance", "window")
        .agg(
            F.count_if(is_request & (age_s < ticks.MINUTE_S)).alias("recent_requests"),
            F.sum("n_predictions").alias("n_predictions"),
            F.max_by("drift_detected", F.when(~is_request, F.col("ts"))).alias(
                "drift_detected"
            ),
            *LATENCY.merge(),
        )
        .filter(F.col("n_predictions").isNotNull())
        .select(
            "instance",
            ticks.window_tick(F.col("window")).alias("tick"),
            (F.col("recent_requests") / ticks.MINUTE_S).alias("request_rate"),
            (F.col("n_predictions") / ticks.LOOKBACK_S).alias("prediction_rate"),
            *latency_quantile_columns(),
            drift_status().alias("drift_status"),
        )
    )


def drift_status() -> Column:
    return name_at(["OK", "DRIFT"], F.col("drift_detected"))
