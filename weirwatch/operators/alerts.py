"""Alert rules, evaluated at every tick for every instance.

Requests and scrapes are aggregated to one row per instance and tick before any sorting. Each
instance therefore has 2,880 rows per day, regardless of traffic skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.config import AlertRules
from weirwatch.functions import ticks
from weirwatch.functions.histograms import LATENCY
from weirwatch.operators import requests as series

API_DOWN = "APIDown"
DRIFT = "DataDriftDetected"
ERROR_RATE = "APIHighErrorRate"
HIGH_LATENCY = "HighPredictionLatency"
MUTED_WHILE_DOWN = (ERROR_RATE, HIGH_LATENCY)
ALERT_KEY = ["instance", "alert_name"]
# Maps each alert to the `evaluate_rules` column holding the latest event time of its source.
ALERT_SOURCES = {
    API_DOWN: "read",
    DRIFT: "read",
    ERROR_RATE: "requested",
    HIGH_LATENCY: "requested",
}


def severity() -> Column:
    return (
        F.when(F.col("alert_name") == API_DOWN, "critical")
        .otherwise("warning")
        .alias("severity")
    )


def evaluate_rules(
    requests: DataFrame, scrapes: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """List the ``breached`` rules for each instance and tick with data in its lookback window.

    Supports both batch and streaming DataFrames.
    """
    is_timed_prediction = _is_prediction_with_latency(rules)
    flags = {
        "n_requests": F.lit(True),
        "n_errors": series.is_server_error(),
        "n_timed": is_timed_prediction,
        "n_slow": is_timed_prediction & (F.col("latency_s") > rules.slow_latency_s),
    }
    flag_cols = [flag.cast("int").alias(name) for name, flag in flags.items()]
    deduplicated_df = series.deduplicate_requests(
        requests, "instance", *flag_cols, _ts_without_watermark().alias("requested")
    )
    # Only the latest scrape is used, so scrapes do not need deduplicating.
    gauges = scrapes.select(
        "instance", "ts", "up", "drift_detected", _ts_without_watermark().alias("read")
    )
    events = deduplicated_df.unionByName(gauges, allowMissingColumns=True)
    aggregations = [
        *series.sum_columns(*flags),
        *[F.max(ts_col).alias(ts_col) for ts_col in ("read", "requested")],
        *[F.max_by(gauge, "read").alias(gauge) for gauge in ("up", "drift_detected")],
    ]
    breached_rules = _breached_rule_names(
        {
            API_DOWN: F.col("up") == 0,
            DRIFT: F.col("drift_detected") == 1,
            ERROR_RATE: F.try_divide("n_errors", "n_requests") > rules.error_ratio,
            HIGH_LATENCY: F.try_divide("n_slow", "n_timed") > rules.slow_ratio,
        }
    )
    window_metrics = series.aggregate_trailing_window(
        events, ["instance"], aggregations, ticks.LOOKBACK_S
    )
    return window_metrics.select(
        "instance", "tick", breached_rules, "read", "requested"
    )


def evaluate_latency_rule(
    requests: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Evaluate only the latency rule of `evaluate_rules`, adding the estimated ``p95_s`` per tick."""
    latency = F.col("latency_s")
    events = series.deduplicate_requests(
        requests.filter(_is_prediction_with_latency(rules)), "instance", latency
    )
    events = events.withColumns(
        {
            "n_slow": (latency > rules.slow_latency_s).cast("int"),
            **LATENCY.observe(latency),
        }
    )
    aggregations = [*series.sum_columns("n_slow"), *LATENCY.merge()]
    return series.aggregate_trailing_window(
        events, ["instance"], aggregations, ticks.LOOKBACK_S
    ).select(
        "instance",
        "tick",
        LATENCY.quantile(0.95).alias("p95_s"),
        _breached_rule_names(
            {HIGH_LATENCY: F.col("n_slow") / LATENCY.total > rules.slow_ratio}
        ),
    )


def explode_breaches(evaluations: DataFrame) -> DataFrame:
    """Return one row per instance, tick and breached rule."""
    exploded_df = evaluations.withColumn("alert_name", F.explode("breached"))
    return exploded_df.drop("breached", *ALERT_SOURCES.values())


def with_active_since(breaches: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``active_since``, the start of the sequence of consecutive ticks containing each row.

    If a sequence began before this input, its first row may supply the start in ``active_since``.
    """
    start_tick = F.coalesce(*{"active_since"}.intersection(breaches.columns), "tick")
    tick_window = Window.partitionBy(*keys).orderBy("tick")
    expected_tick = ticks.add_seconds(F.lag("tick").over(tick_window), ticks.TICK_S)
    return breaches.withColumn(
        "active_since", F.when(~expected_tick.eqNullSafe(F.col("tick")), start_tick)
    ).withColumn("active_since", F.max("active_since").over(tick_window))


def get_hold_durations(rules: AlertRules) -> dict[str, int]:
    """Return the seconds each alert stays pending before it fires, rounded up to whole ticks."""
    durations = {
        API_DOWN: rules.down_hold_s,
        DRIFT: rules.drift_hold_s,
        ERROR_RATE: rules.error_hold_s,
        HIGH_LATENCY: rules.latency_hold_s,
    }
    return {name: ticks.ceil_to_tick(seconds) for name, seconds in durations.items()}


def with_alert_state(
    breaches: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Add start and firing times and ``state`` (pending or firing) to `explode_breaches` output."""
    alert_name = F.col("alert_name")
    has_fired = F.col("tick") >= F.col("fired_at")
    hold_s = F.coalesce(
        *[
            F.when(alert_name == alert, s)
            for alert, s in get_hold_durations(rules).items()
        ]
    )
    return (
        with_active_since(breaches, ALERT_KEY)
        .withColumn("fired_at", ticks.add_seconds(F.col("active_since"), hold_s))
        .withColumn("state", F.when(has_fired, "firing").otherwise("pending"))
    )


def get_firing_ticks(
    breaches: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    return with_alert_state(breaches, rules).filter(F.col("state") == "firing")


def build_alert_history(firing_ticks: DataFrame) -> DataFrame:
    """Return one row per alert with when it fired and resolved (its first non-breaching tick)."""
    return firing_ticks.groupBy(*ALERT_KEY, "fired_at").agg(
        ticks.add_seconds(F.max("tick"), ticks.TICK_S).alias("resolved_at"), severity()
    )


def apply_inhibition(firing_ticks: DataFrame) -> DataFrame:
    """Flag error-rate and latency alerts as ``muted`` while APIDown is firing for the instance."""
    alert_name = F.col("alert_name")
    is_down = F.bool_or(alert_name == API_DOWN).over(
        Window.partitionBy("instance", "tick")
    )
    return firing_ticks.withColumn(
        "muted", alert_name.isin(*MUTED_WHILE_DOWN) & is_down
    )


def groups(firing_ticks: DataFrame) -> DataFrame:
    """Return the number of firing instances and the earliest firing time per alert and tick."""
    return firing_ticks.groupBy("alert_name", "tick").agg(
        severity(),
        F.count("*").alias("n_instances"),
        F.min("fired_at").alias("oldest_fired_at"),
    )


def find_error_episodes(
    requests: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Return each period of high error rate, with ``fired_at`` if it lasted long enough to fire."""
    breaches = series.error_ratios(requests, rules.error_ratio).filter("breach")
    firing_time = ticks.add_seconds(
        F.col("first_tick"), ticks.ceil_to_tick(rules.error_hold_s)
    )
    return (
        with_active_since(breaches, ["instance"])
        .groupBy("instance", F.col("active_since").alias("first_tick"))
        .agg(F.max("tick").alias("last_tick"), F.max("error_ratio").alias("peak_ratio"))
        .withColumn("fired_at", F.when(firing_time <= F.col("last_tick"), firing_time))
    )


def _ts_without_watermark() -> Column:
    """Return ``ts`` without watermark metadata, since a stream allows only one such column."""
    return F.timestamp_micros(F.unix_micros("ts"))


def _is_prediction_with_latency(rules: AlertRules) -> Column:
    return (F.col("endpoint") == rules.slow_endpoint) & series.has_latency()


def _breached_rule_names(conditions: Mapping[str, Column]) -> Column:
    names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.array_compact(names).alias("breached")
