"""Streaming drift detection: buffers of recent flows and drift results per ten-minute window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import DriftParams, StreamParams
from weirwatch.functions import ticks
from weirwatch.functions.numbers import is_valid_vector
from weirwatch.operators import drift
from weirwatch.plans.drift_check import load_baseline
from weirwatch.session import broadcast_if_small
from weirwatch.sources import tables
from weirwatch.sources.models import resolve_model_dir
from weirwatch.sources.store import AppendTable, UpsertTable
from weirwatch.streaming import runner
from weirwatch.streaming.scoring import stream_deduplicated_flows

WINDOW_S = 600
BUFFER_SCHEMA = tables.SCHEMAS["live_flows"] + ", recency int"
HISTORY_SCHEMA = """window_start timestamp, n_current bigint, drift_detected boolean,
    n_drifted_features int, n_features_total int, share_drifted double, status string"""
_OPENED_WINDOWS_SCHEMA = "window_start timestamp, first_batch bigint"


def buffer_recent_flows(
    spark: SparkSession,
    live_path: str,
    model: str,
    out_dir: str,
    params: DriftParams = DriftParams(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Maintain each instance's latest valid flows in the ``buffers`` table for drift checks.

    No streaming state is needed: a duplicate is either still in the table or too old to be added.
    """
    n_features = len(tables.feature_names(spark, resolve_model_dir(spark, model)))
    buffers = UpsertTable(
        spark, f"{out_dir}/buffers", ["instance", "recency"], BUFFER_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_buffers(
            buffers, batch, batch_id, n_features, params.buffer_rows, ["instance"]
        )

    job = runner.StreamingJob(spark, out_dir, stream)
    job.run(job.follow(live_path, "live_flows", keeps_state=False), process_batch)
    return buffers.read()


def update_buffers(
    buffers: UpsertTable,
    flows: DataFrame,
    batch_id: int,
    n_features: int,
    buffer_size: int,
    group_cols: Sequence[str] = (),
) -> None:
    """Upsert a batch of flows into the affected buffers. A buffer never shrinks."""
    buffered = buffers.read(before=batch_id).drop("recency")
    if group_cols:
        buffered = buffered.join(
            flows.select(*group_cols).distinct(), list(group_cols), "left_semi"
        )
    buffers.upsert(
        drift.get_latest_flows(
            buffered.unionByName(flows), n_features, buffer_size, group_cols
        ),
        batch_id,
    )


def track_drift_windows(
    spark: SparkSession,
    live_path: str,
    baseline_dir: str,
    out_dir: str,
    params: DriftParams = DriftParams(),
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Upsert a fleet-wide drift result for each ten-minute window into ``drift_history``.

    Exact tests need all of a window's values, which can be too large for a single state store row.
    The values are stored in a table instead, and each batch retests only the windows it affects.
    """
    baseline = load_baseline(spark, baseline_dir)
    if baseline is None:
        raise FileNotFoundError(f"no drift baseline in {baseline_dir}")
    n_features = len(baseline.features)
    key_cols = ["window_start"]
    job = runner.StreamingJob(spark, out_dir, stream)
    valid_flows = (
        stream_deduplicated_flows(job, live_path)
        .filter(is_valid_vector(F.col("features"), n_features))
        .withColumn("window_start", ticks.floor_time(F.col("ts"), WINDOW_S))
        .select("window_start", "live_id", "features")
    )
    window_flows = AppendTable(spark, f"{out_dir}/window_flows", valid_flows.schema)
    windows = UpsertTable(
        spark, f"{out_dir}/windows", key_cols, _OPENED_WINDOWS_SCHEMA, "window_start"
    )
    history = UpsertTable(
        spark, f"{out_dir}/drift_history", key_cols, HISTORY_SCHEMA, "window_start"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_keys = broadcast_if_small(
            window_flows.append(batch, batch_id).select(*key_cols).distinct()
        )
        if (
            since := runner.min_timestamp_micros(affected_keys, "window_start")
        ) is None:
            return
        window_updates = affected_keys.withColumn(
            "first_batch", F.lit(batch_id).cast("bigint")
        )
        runner.update_running_totals(
            windows,
            window_updates,
            batch_id,
            [F.min("first_batch").alias("first_batch")],
        )
        affected_windows = windows.read(batch_id + 1, since).join(
            affected_keys, key_cols, "left_semi"
        )
        (first_batch,) = affected_windows.agg(F.min("first_batch")).first()
        current = window_flows.read(batch_id + 1, first_batch).join(
            affected_keys, key_cols, "left_semi"
        )
        test_results = drift.feature_tests(baseline.index, current, key_cols, params)
        history.upsert(
            drift.detect_drift(test_results, key_cols, n_features, params), batch_id
        )

    job.run(valid_flows, process_batch)
    return history.read()
