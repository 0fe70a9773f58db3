"""Per-instance metrics from collector scrapes: rates, latency, gauges and scrape gaps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions import ticks
from weirwatch.functions.histograms import LATENCY
from weirwatch.operators.requests import drift_status, latency_quantile_columns

SILENCE_S = 60
# Drifted-feature count thresholds for the panel's yellow and red bands.
YELLOW_FROM, RED_FROM = 10, 35
_BLOCK_S = 1_800


def counter_rates(scrapes: DataFrame) -> DataFrame:
    """Compute five-minute request and error rates, treating a counter decrease as a reset to 0."""
    counters = {"request_increase": "requests_total", "error_increase": "errors_total"}

    def compute_deltas(previous: Column) -> dict[str, Column]:
        return {
            delta_name: F.col(name)
            - F.when(F.col(name) >= previous[name], previous[name]).otherwise(0)
            for delta_name, name in counters.items()
        }

    valid_scrapes = scrapes.filter("requests_total >= 0 AND errors_total >= 0")
    return _trailing_increases(
        valid_scrapes, list(counters.values()), compute_deltas
    ).select(
        "instance",
        "tick",
        *counters,
        (F.col("request_increase") / F.col("seconds")).alias("request_rate"),
        F.try_divide("error_increase", "request_increase").alias("error_ratio"),
    )


def latency_quantiles(scrapes: DataFrame) -> DataFrame:
    """Compute five-minute latency quantiles.

    A decrease in any non-cumulative bucket count is treated as a reset of the whole histogram.
    """
    bucket_cols = LATENCY.columns

    def is_non_decreasing(counts: Sequence[Column]) -> Column:
        return reduce(and_, [curr >= prev for prev, curr in pairwise([0, *counts])])

    def compute_deltas(previous: Column) -> dict[str, Column]:
        no_reset = is_non_decreasing(
            [F.col(name) - previous[name] for name in bucket_cols]
        )
        return {
            c: F.col(c) - F.when(no_reset, previous[c]).otherwise(0)
            for c in bucket_cols
        }

    valid_scrapes = (
        scrapes.filter(F.array_size("latency_buckets") == len(bucket_cols))
        .withColumns(
            {name: F.get("latency_buckets", i) for i, name in enumerate(bucket_cols)}
        )
        .filter(is_non_decreasing([F.col(name) for name in bucket_cols]))
    )
    return (
        _trailing_increases(valid_scrapes, bucket_cols, compute_deltas)
        .filter(LATENCY.total > 0)
        .select(
            "instance",
            "tick",
            LATENCY.total.alias("n_requests"),
            *latency_quantile_columns(),
        )
    )


def _trailing_increases(
    scrapes: DataFrame,
    counters: Sequence[str],
    delta_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Sum the deltas and ``seconds`` between consecutive scrapes in each tick's lookback window.

    Scrapes are partitioned by instance and by the half-hour block of the ticks they contribute
    to, so a long or dense series is spread over many tasks.
    """
    ts = F.col("ts")
    tick = F.col("tick")
    previous = F.col("previous")

    def last_tick(timestamp: Column) -> Column:
        return ticks.add_seconds(
            ticks.first_tick(timestamp), ticks.LOOKBACK_S - ticks.TICK_S
        )

    blocks = [
        ticks.floor_time(bound, _BLOCK_S)
        for bound in (ticks.first_tick(ts), last_tick(ts))
    ]
    window = Window.partitionBy("instance", "block").orderBy("ts")
    tick_range = F.unix_micros(ticks.first_tick(ts)), F.unix_micros(
        last_tick(previous["ts"])
    )
    deltas = delta_fn(previous)
    return (
        scrapes.withColumn("block", F.explode(F.array_distinct(F.array(*blocks))))
        .select("instance", "block", "ts", *counters)
        .distinct()
        .withColumn("previous", F.lag(F.struct("ts", *counters)).over(window))
        .filter(tick_range[0] <= tick_range[1])
        .withColumns(
            {**deltas, "micros": F.unix_micros(ts) - F.unix_micros(previous["ts"])}
        )
        .withColumn(
            "tick",
            F.explode(
                F.sequence(*tick_range, F.lit(ticks.TICK_S * ticks.MICROS_PER_SECOND))
            ),
        )
        .withColumn("tick", F.timestamp_micros(tick))
        .filter(ticks.floor_time(tick, _BLOCK_S) == F.col("block"))
        .groupBy("instance", "block", "tick")
        .agg(
            *[F.sum(name).alias(name) for name in deltas],
            (F.sum("micros") / ticks.MICROS_PER_SECOND).alias("seconds"),
        )
    )


def drift_panel(scrapes: DataFrame) -> DataFrame:
    """Return each instance's latest non-null drift gauges, with status text and colour band."""
    n_drifted = F.col("drift_features")

    def ts_if_not_null(gauge: str) -> Column:
        return F.when(F.col(gauge).isNotNull(), F.col("ts"))

    band = F.when(n_drifted >= RED_FROM, "red").when(n_drifted >= YELLOW_FROM, "yellow")
    return (
        scrapes.groupBy("instance")
        .agg(
            *[
                F.max_by(g, ts_if_not_null(g)).alias(g)
                for g in ("drift_detected", "drift_features")
            ],
            F.max(ts_if_not_null("drift_detected")).alias("checked_at"),
        )
        .withColumns(
            {
                "drift_status": drift_status(),
                "band": band.when(n_drifted.isNotNull(), "green"),
                "retrain": F.col("drift_detected").eqNullSafe(1),
            }
        )
    )


def build_uptime_spans(scrapes: DataFrame, max_gap_s: int = SILENCE_S) -> DataFrame:
    """Group successful scrapes into spans from ``first_seen`` to ``last_seen``.

    Each span is shorter than ``max_gap_s``, so it cannot contain a reportable gap.
    """
    return (
        scrapes.filter(F.col("up") == 1)
        .groupBy("instance", ticks.floor_time(F.col("ts"), max_gap_s).alias("period"))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .drop("period")
    )


def merge_spans(spans: DataFrame, max_gap_s: int = SILENCE_S) -> DataFrame:
    """Merge each instance's uptime spans that overlap or are at most ``max_gap_s`` apart.

    ``back_at`` is the start of the instance's next span, or null for its last span.
    """
    window = Window.partitionBy("instance").orderBy("first_seen", "last_seen")
    max_prev_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_return",
            F.col("first_seen") > ticks.add_seconds(max_prev_end, max_gap_s),
        )
        .withColumn("span_no", F.count_if("is_return").over(window))
        .groupBy("instance", "span_no")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("back_at", F.lead("first_seen").over(window))
        .drop("span_no")
    )


def with_failed_scrape_counts(
    spans: DataFrame, failed_scrapes: DataFrame, since: int, now: int
) -> DataFrame:
    """Add ``n_failed``, the number of failed scrapes in the gap after each merged span.

    ``failed_scrapes`` must be distinct and fall between ``since`` and ``now`` (epoch microseconds).
    The join key includes the hour to avoid comparing each scrape with every gap of its instance.
    """

    def hour_bucket(micros: Column) -> Column:
        return F.floor(micros / (3_600 * ticks.MICROS_PER_SECOND))

    ts = F.col("ts")
    first_hour = hour_bucket(F.greatest(F.unix_micros("last_seen"), F.lit(since)))
    last_hour = hour_bucket(F.coalesce(F.unix_micros("back_at"), F.lit(now)))
    is_in_gap = (ts > F.col("last_seen")) & (
        F.isnull("back_at") | (ts < F.col("back_at"))
    )
    return (
        spans.withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .join(
            failed_scrapes.withColumn("hour", hour_bucket(F.unix_micros(ts))),
            ["instance", "hour"],
            "left",
        )
        .groupBy(*spans.columns)
        .agg(F.count_if(is_in_gap).alias("n_failed"))
    )


def find_scrape_gaps(
    spans: DataFrame, now: int, max_gap_s: int = SILENCE_S
) -> DataFrame:
    """Return the merged spans followed by a gap longer than ``max_gap_s``.

    ``silent_s`` is the gap's duration. An ongoing gap is measured up to ``now``.
    """
    gap_end = F.coalesce("back_at", F.timestamp_micros(F.lit(now)))
    gaps = spans.withColumn(
        "silent_s", ticks.seconds_between(F.col("last_seen"), gap_end)
    )
    return gaps.filter(F.col("silent_s") > max_gap_s)
