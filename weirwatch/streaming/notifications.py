"""Maintain a log of grouped alert notifications from the request and scrape streams."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import AlertRules, NotificationPolicy, StreamParams
from weirwatch.operators import alerts, notifications
from weirwatch.session import cut_lineage, run_concurrently
from weirwatch.sources import store
from weirwatch.sources.store import AppendTable, UpsertTable
from weirwatch.streaming import runner
from weirwatch.streaming.alerts import BreachRuns, stream_rule_evaluations

NOTIFICATIONS_SCHEMA = """alert_name string, severity string, sent_at timestamp, reason string,
    n_firing bigint, n_new bigint, n_resolved bigint, flush_no bigint"""
FLUSHED_SCHEMA = """alert_name string, flush_no bigint, instance string, fired_at timestamp,
    event string"""


def send_notifications(
    spark: SparkSession,
    requests_path: str,
    scrapes_path: str,
    out_dir: str,
    delay_s: int = 0,
    final: bool = False,
    rules: AlertRules = AlertRules(),
    policy: NotificationPolicy = NotificationPolicy(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Append grouped notifications to a log as event time advances.

    Every alert that is ever unmuted is reported as firing and later as resolved; the
    ``flushed_alerts`` table lists them by ``flush_no``. Sent notifications are immutable, so late
    rows are reflected in the next flush. Watermarks are recomputed in each batch from each rule's
    source and only determine when a flush is due, so source lag or clock skew causes no data loss.
    Flushes are delayed by ``delay_s`` to allow for late data. With ``final``, the input is treated
    as complete and all pending flushes are emitted.
    """
    job = runner.StreamingJob(spark, out_dir, stream)
    evaluations = stream_rule_evaluations(job, requests_path, scrapes_path, rules)
    runs = BreachRuns(evaluations, out_dir)
    log = _NotificationLog(spark, out_dir, policy)
    final_watermarks = dict.fromkeys(alerts.ALERT_SOURCES, math.inf)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (since := runner.min_timestamp_micros(batch, "tick")) is not None:
            firing_snapshots = (
                alerts.get_firing_ticks(df, rules)
                for df in runs.revise(batch, batch_id, since)
            )
            log.step(
                2 * batch_id,
                _compute_watermarks(batch, delay_s),
                *map(notifications.episodes, firing_snapshots),
            )

    # Batches use even step IDs; the end-of-input flush uses the next odd ID.
    if log.last_step() % 2:
        log.step(log.last_step(), final_watermarks)
    job.run(evaluations, process_batch)
    if final and store.latest_batch_id(spark, log.sent.folder) is not None:
        log.step(log.last_step() | 1, final_watermarks)
    return log.sent.read()


class _NotificationLog:
    """The notification log and its state tables. Steps are idempotent."""

    def __init__(self, spark: SparkSession, out_dir: str, policy: NotificationPolicy):
        self.spark, self.policy = spark, policy
        self.sent = AppendTable(spark, f"{out_dir}/notifications", NOTIFICATIONS_SCHEMA)
        self.flushed = AppendTable(spark, f"{out_dir}/flushed_alerts", FLUSHED_SCHEMA)
        self.queue = UpsertTable(
            spark,
            f"{out_dir}/queue",
            notifications.EPISODE_KEYS,
            notifications.QUEUE_SCHEMA,
        )
        self.groups = UpsertTable(
            spark, f"{out_dir}/groups", ["alert_name"], notifications.GROUPS_SCHEMA
        )

    def last_step(self) -> int:
        return store.latest_batch_id(self.spark, self.sent.folder) or 0

    def step(
        self,
        step_id: int,
        watermarks_s: Mapping[str, float],
        *episode_snapshots: DataFrame,
    ) -> None:
        """Apply any before/after ``episode_snapshots`` to the queue, then emit the due flushes."""
        queue, groups = self.queue.read(step_id), self.groups.read(step_id)
        if episode_snapshots:
            queue = cut_lineage(
                notifications.update_queue(queue, *episode_snapshots, groups)
            )
        flushes = cut_lineage(
            notifications.compute_due_flushes(queue, groups, watermarks_s, self.policy)
        )
        self.sent.append(notifications.build_messages(flushes), step_id)
        pending, flushed_groups = notifications.apply_flushes(queue, groups, flushes)
        run_concurrently(
            self.spark,
            lambda: self.flushed.append(
                notifications.get_flushed_alerts(queue, flushes), step_id
            ),
            lambda: self.queue.replace(pending, step_id),
            lambda: self.groups.replace(flushed_groups, step_id),
        )


def _compute_watermarks(batch: DataFrame, delay_s: int) -> dict[str, int]:
    """Return each alert's watermark: the median latest source time per instance, minus ``delay_s``."""
    sources = set(alerts.ALERT_SOURCES.values())
    latest_times = batch.groupBy("instance").agg(
        *[F.max(F.unix_seconds(s)).alias(s) for s in sources]
    )
    median = latest_times.agg(
        *[F.percentile_approx(s, 0.5).alias(s) for s in sources]
    ).first()
    event_times = {
        name: median[source] for name, source in alerts.ALERT_SOURCES.items()
    }
    return {
        name: time - delay_s for name, time in event_times.items() if time is not None
    }
