"""Grouped notifications: one message per alert name, not one per instance and tick.

Alerts stay queued until both their firing and resolved notifications have been sent. A group is
first flushed after a short delay once one of its alerts fires, and then at every update interval
while any is firing. A flush reports every alert that fired or resolved since the previous one,
including short-lived and late-arriving alerts, or sends a reminder after a long time unchanged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.config import NotificationPolicy
from weirwatch.functions import ticks
from weirwatch.operators.alerts import ALERT_KEY, apply_inhibition, severity

EPISODE_KEYS = [*ALERT_KEY, "fired_at"]
# Times are in epoch seconds. ``start_s`` is set to null once the firing notification is sent.
QUEUE_SCHEMA = """instance string, alert_name string, fired_at timestamp, start_s bigint,
    end_s bigint"""
# Per-group state: the last flush and the time of the last notification.
GROUPS_SCHEMA = "alert_name string, flush_no bigint, due_s bigint, sent_s bigint"
_FLUSHES_SCHEMA = f"""{GROUPS_SCHEMA}, reason string, n_firing bigint, n_new bigint, n_resolved bigint,
    covered array<bigint>"""


def episodes(firing_ticks: DataFrame) -> DataFrame:
    """Return each alert's first unmuted tick (null if none) and the tick at which it resolves."""
    tick_s = F.unix_seconds("tick")
    return (
        apply_inhibition(firing_ticks)
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.min(F.when(~F.col("muted"), tick_s)).alias("start_s"),
            (F.max(tick_s) + ticks.TICK_S).alias("end_s"),
        )
    )


def update_queue(
    queue: DataFrame,
    old_episodes: DataFrame,
    new_episodes: DataFrame,
    group_state: DataFrame,
) -> DataFrame:
    """Merge the changes between ``old_episodes`` and ``new_episodes`` into the queue.

    A retracted alert is dropped if no notification was sent for it, and otherwise resolves
    immediately. An alert that extends past its resolved notification is queued again.
    """
    queued, old, new = (F.col(name) for name in ("queued", "old", "new"))
    struct_dfs = [
        df.select(*EPISODE_KEYS, F.struct("start_s", "end_s").alias(name))
        for name, df in (
            ("queued", queue),
            ("old", old_episodes),
            ("new", new_episodes),
        )
    ]
    is_notified = queued.isNotNull() & queued["start_s"].isNull()
    needs_notification = old["start_s"].isNull() | (
        new["end_s"] > F.greatest(old["end_s"], "due_s")
    )
    start = F.when(~is_notified, F.least(queued["start_s"], new["start_s"]))
    retracted_end = F.when(old.isNotNull(), F.unix_seconds("fired_at"))
    end = F.coalesce(new["end_s"], retracted_end, queued["end_s"])
    return (
        struct_dfs[0]
        .join(struct_dfs[1], EPISODE_KEYS, "full")
        .join(struct_dfs[2], EPISODE_KEYS, "full")
        .join(F.broadcast(group_state), "alert_name", "left")
        .where(
            is_notified | ((queued.isNotNull() | needs_notification) & (start < end))
        )
        .select(*EPISODE_KEYS, start.alias("start_s"), end.alias("end_s"))
    )


def compute_due_flushes(
    queue: DataFrame,
    group_state: DataFrame,
    now_s: Mapping[str, float],
    policy: NotificationPolicy,
) -> DataFrame:
    """Return the flushes due before each group's ``now_s``, with the event times they cover.

    Each flush time depends on the previous one, so a group is processed sequentially. Events are
    pre-aggregated to at most two rows per group and tick, regardless of the number of instances.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FLUSHES_SCHEMA))

    def compute_group_flushes(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        start_counts, end_counts = (
            Counter(
                {row["time_s"]: row["count"] for row in rows if row["event"] == event}
            )
            for event in ("new", "resolved")
        )
        cutoff_s = now_s.get(rows[0]["alert_name"], -math.inf)
        return pa.Table.from_pylist(
            list(
                _iter_group_flushes(rows[0], start_counts, end_counts, cutoff_s, policy)
            ),
            schema,
        )

    event_counts = (
        _unpivot_events(queue).groupBy("alert_name", "event", "time_s").count()
    )
    with_state = event_counts.join(F.broadcast(group_state), "alert_name", "left")
    return with_state.groupBy("alert_name").applyInArrow(
        compute_group_flushes, _FLUSHES_SCHEMA
    )


def build_messages(flushes: DataFrame) -> DataFrame:
    """Return the sent messages: ``firing``, ``update``, ``repeat`` or ``resolved`` (none firing)."""
    sent_at = F.timestamp_seconds("due_s").alias("sent_at")
    return flushes.where(F.isnotnull("reason")).select(
        "alert_name",
        severity(),
        sent_at,
        "reason",
        "n_firing",
        "n_new",
        "n_resolved",
        "flush_no",
    )


def get_flushed_alerts(queue: DataFrame, flushes: DataFrame) -> DataFrame:
    """Return the alerts reported by each flush, with ``event`` set to new or resolved."""
    flushed_times = flushes.select(
        "alert_name", "flush_no", F.explode("covered").alias("time_s")
    )
    return (
        _unpivot_events(queue)
        .join(flushed_times, ["alert_name", "time_s"])
        .drop("time_s")
    )


def apply_flushes(
    queue: DataFrame, group_state: DataFrame, flushes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the updated queue and group state after applying ``flushes``."""

    def get_latest_state(df: DataFrame) -> DataFrame:
        return df.groupBy("alert_name").agg(
            *[F.max(c).alias(c) for c in group_state.columns[1:]]
        )

    start = F.col("start_s")
    last_flush_s = F.coalesce("due_s", F.lit(-(2**62)))
    pending = (
        queue.join(F.broadcast(get_latest_state(flushes)), "alert_name", "left")
        .where(F.col("end_s") > last_flush_s)
        .select(
            *EPISODE_KEYS, F.when(start > last_flush_s, start).alias("start_s"), "end_s"
        )
    )
    return pending, get_latest_state(
        group_state.unionByName(flushes.select(*group_state.columns))
    )


def _unpivot_events(queue: DataFrame) -> DataFrame:
    renamed = queue.withColumnsRenamed({"start_s": "new", "end_s": "resolved"})
    return renamed.unpivot(EPISODE_KEYS, ["new", "resolved"], "event", "time_s")


def _iter_group_flushes(
    state: dict,
    start_counts: Counter,
    end_counts: Counter,
    now_s: float,
    policy: NotificationPolicy,
) -> Iterator[dict]:
    first_wait_s, interval_s = (
        ticks.ceil_to_tick(s) for s in (policy.first_wait_s, policy.update_s)
    )
    flush_no = state["flush_no"] or 0
    due_s = state["due_s"] or -math.inf
    sent_s = state["sent_s"]
    n_firing = start_counts.pop(None, 0)
    pending_times = sorted({*start_counts, *end_counts}, reverse=True)
    while pending_times:
        due_s = (
            due_s + interval_s
            if n_firing
            else max(pending_times[-1] + first_wait_s, due_s + ticks.TICK_S)
        )
        if due_s >= now_s:
            return
        flushed_times = []
        while pending_times and pending_times[-1] <= due_s:
            flushed_times.append(pending_times.pop())
        n_new, n_resolved = (
            sum(events[time] for time in flushed_times)
            for events in (start_counts, end_counts)
        )
        was_firing = n_firing > 0
        n_firing = n_firing + n_new - n_resolved
        if not n_firing:
            reason = "resolved"
        elif flushed_times:
            reason = "update" if was_firing else "firing"
        else:
            reason = "repeat" if due_s - sent_s >= policy.repeat_s else None
        flush_no = flush_no + 1
        sent_s = due_s if reason else sent_s
        counts = {"n_firing": n_firing, "n_new": n_new, "n_resolved": n_resolved}
        flush = {
            "flush_no": flush_no,
            "due_s": due_s,
            "sent_s": sent_s,
            "reason": reason,
        }
        yield {
            "alert_name": state["alert_name"],
            **flush,
            **counts,
            "covered": flushed_times,
        }
