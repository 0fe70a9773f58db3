"""Streaming alert evaluation over requests and scrapes.

The streaming state holds the aggregates for each tick. The small fraction of ticks that breach a
rule is also persisted with the start time of each run of consecutive breaches, and alerts are
recomputed from each micro-batch's earliest tick onward. As a result, late data can extend, split,
merge or retract an alert, alerts survive restarts, and batch cost does not grow with history.

Each row contributes to the ticks of the next five minutes, so an alert's end time is always known
in advance: it resolves at ``resolved_at``, even if its instance stops reporting, unless later rows
update that time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import AlertRules, StreamParams
from weirwatch.functions import ticks
from weirwatch.operators import alerts
from weirwatch.sources.store import UpsertTable
from weirwatch.streaming import runner


def track_alerts(
    spark: SparkSession,
    requests_path: str,
    scrapes_path: str,
    out_dir: str,
    rules: AlertRules = AlertRules(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Maintain a table of when each alert fired and resolved on each instance."""
    job = runner.StreamingJob(spark, out_dir, stream)
    return _maintain_breach_derived_table(
        job,
        stream_rule_evaluations(job, requests_path, scrapes_path, rules),
        lambda breaches: alerts.build_alert_history(
            alerts.get_firing_ticks(breaches, rules)
        ),
        "alerts",
        [*alerts.ALERT_KEY, "resolved_at"],
    )


def track_latency_states(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    rules: AlertRules = AlertRules(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Maintain the prediction latency alert's state (pending or firing) for each breaching tick."""
    job = runner.StreamingJob(spark, out_dir, stream)
    return _maintain_breach_derived_table(
        job,
        alerts.evaluate_latency_rule(job.follow(requests_path, "request_log"), rules),
        lambda breaches: alerts.with_alert_state(breaches, rules).drop(
            "alert_name", "fired_at"
        ),
        "states",
        ["instance", "tick"],
    )


def stream_rule_evaluations(
    job: runner.StreamingJob, requests_path: str, scrapes_path: str, rules: AlertRules
) -> DataFrame:
    sources = job.follow(requests_path, "request_log"), job.follow(
        scrapes_path, "scrapes"
    )
    return alerts.evaluate_rules(*sources, rules)


class BreachRuns:
    """A table of breaching ticks, each with the start time of its run of consecutive breaches."""

    def __init__(self, evaluations: DataFrame, out_dir: str):
        schema = (
            alerts.explode_breaches(evaluations)
            .withColumn("active_since", F.col("tick"))
            .schema
        )
        folder = f"{out_dir}/breaches"
        key_cols = [*alerts.ALERT_KEY, "tick"]
        self.table = UpsertTable(
            evaluations.sparkSession, folder, key_cols, schema, "tick"
        )

    def revise(
        self, updates_df: DataFrame, batch_id: int, since: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge re-evaluated ticks, all of which are at or after ``since`` (epoch microseconds).

        Returns the breaches before and after the update, starting at the last unchanged tick. That
        tick's rows carry all the state needed from earlier ticks.
        """
        start_micros = since - ticks.TICK_S * ticks.MICROS_PER_SECOND
        previous_df = self.table.read(batch_id, start_micros)
        retained_active_since = F.when(
            F.unix_micros("tick") < since, F.col("active_since")
        )
        merged_df = (
            previous_df.join(updates_df, ["instance", "tick"], "left_anti")
            .withColumn("active_since", retained_active_since)
            .unionByName(alerts.explode_breaches(updates_df), allowMissingColumns=True)
        )
        self.table.replace(
            alerts.with_active_since(merged_df, alerts.ALERT_KEY),
            batch_id,
            start_micros,
        )
        return previous_df, self.table.read(batch_id + 1, start_micros)


def _maintain_breach_derived_table(
    job: runner.StreamingJob,
    evaluations: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table_name: str,
    key_cols: Sequence[str],
) -> DataFrame:
    """Incrementally maintain ``table_name`` by applying ``transform`` to the breaches.

    The last of ``key_cols`` must be the timestamp up to which a row can still change.
    """
    breach_runs = BreachRuns(evaluations, job.out_dir)
    schema = transform(breach_runs.table.read(before=0)).schema
    derived_table = UpsertTable(
        job.spark, f"{job.out_dir}/{table_name}", key_cols, schema, key_cols[-1]
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if (since := runner.min_timestamp_micros(updates_df, "tick")) is not None:
            _, breaches = breach_runs.revise(updates_df, batch_id, since)
            derived_table.replace(transform(breaches), batch_id, since)

    job.run(evaluations, process_batch)
    return derived_table.read()
