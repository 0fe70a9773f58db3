"""Tests that streaming results are unaffected by out-of-order rows, duplicates and restarts."""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    timestamp_at,
    write_micro_batch,
    make_micro_batches,
    stopped_before,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from weirwatch.config import DriftParams, StreamParams
from weirwatch.plans.drift_check import store_baseline
from weirwatch.queries import drift_sql, evaluation_sql, monitoring, monitoring_sql
from weirwatch.session import run_concurrently
from weirwatch.sources import store, tables
from weirwatch.streaming import alerts, series
from weirwatch.streaming.drift import buffer_recent_flows, track_drift_windows
from weirwatch.streaming.silences import track_silences

LOG = ["request_log"]
BOTH = ["request_log", "scrapes"]


@pytest.fixture
def restart(spark, folder, data_dir):
    """Run a job on two micro-batches, interrupt it before it writes the second, then restart it."""

    def run_with_restart(job, sources, output):
        start_job = partial(
            job,
            spark,
            *[f"{folder}/{name}" for name in sources],
            out_dir=f"{folder}/out",
        )
        batches = {name: make_micro_batches(data_dir, name) for name in sources}
        for name in sources:
            write_micro_batch(batches[name][0], f"{folder}/{name}")
        start_job()
        for name in sources:
            write_micro_batch(batches[name][1], f"{folder}/{name}")
        with stopped_before(f"/{output}/batch=1"):
            start_job()
        return start_job()

    return run_with_restart


@pytest.fixture
def replay(restart, data_dir):
    """Assert that a job's output after a restart matches the reference SQL."""

    def assert_matches_sql(job, sources, output, sql):
        actual_df = restart(job, sources, output)
        expected = run_sql(sql, data_dir)
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)

    return assert_matches_sql


@pytest.mark.parametrize(
    ("job", "sources", "output", "sql"),
    [
        (
            series.track_dashboard,
            BOTH,
            "dashboard",
            monitoring_sql.SERVICE_DASHBOARD_STREAM,
        ),
        (
            series.track_request_rates,
            LOG,
            "request_rates",
            monitoring_sql.REQUEST_RATE_STREAM,
        ),
        (
            track_silences,
            ["scrapes"],
            "silences",
            monitoring_sql.INSTANCE_SILENCE_STREAM,
        ),
        (alerts.track_alerts, BOTH, "alerts", monitoring_sql.ALERT_RULES_STREAM),
        (
            alerts.track_latency_states,
            LOG,
            "states",
            monitoring_sql.LATENCY_ALERT_STATES_STREAM,
        ),
    ],
    ids=["dashboard", "request rates", "silences", "alerts", "latency states"],
)
def test_monitoring_streams(replay, job, sources, output, sql):
    replay(job, sources, output, sql)


def test_late_requests_are_counted_and_stored(spark, folder, replay):
    replay(
        series.track_late_requests,
        LOG,
        "windows",
        monitoring_sql.LATE_REQUEST_WINDOWS_STREAM,
    )
    windows_df = store.read_table(spark, f"{folder}/out/windows")
    (late_count,) = windows_df.groupBy().sum("late_requests").first()
    assert late_count == store.read_table(spark, f"{folder}/out/late_requests").count()


@pytest.mark.parametrize(
    ("job", "output", "sql"),
    [
        (
            series.track_prediction_totals,
            "prediction_totals",
            monitoring_sql.PREDICTION_COUNTERS_STREAM,
        ),
        (
            series.track_prediction_rates,
            "prediction_rates",
            monitoring_sql.PREDICTION_CLASS_RATE_STREAM,
        ),
    ],
    ids=["totals", "rates"],
)
def test_prediction_series(replay, data_dir, job, output, sql):
    replay(partial(job, model=data_dir), LOG, output, sql)


def test_class_outcomes(replay, data_dir):
    job = partial(series.track_class_outcomes, model=data_dir)
    replay(
        job, ["holdout_scores"], "class_outcomes", evaluation_sql.CLASS_OUTCOMES_STREAM
    )


def test_buffers_evict_oldest_flows(replay, data_dir):
    job = partial(
        buffer_recent_flows, model=data_dir, params=DriftParams(buffer_rows=20)
    )
    replay(
        job,
        ["live_flows"],
        "buffers",
        f"{drift_sql.RECENT_FLOW_BUFFER_STREAM} AND recency <= 20",
    )


def test_drift_windows(spark, folder, replay, data_dir):
    store_baseline(
        spark, tables.table_path(data_dir, "flows"), data_dir, f"{folder}/baseline"
    )
    job = partial(track_drift_windows, baseline_dir=f"{folder}/baseline")
    replay(job, ["live_flows"], "drift_history", drift_sql.DRIFT_WINDOWS_STREAM)


def test_hourly_latency_quantiles_are_within_rank_error_bound(spark, data_dir, restart):
    sql = """SELECT endpoint, date_trunc('hour', ts) AS hour_start, list(latency_s) AS latencies
        FROM (SELECT DISTINCT * FROM request_log) WHERE isfinite(latency_s) AND latency_s >= 0
        GROUP BY ALL ORDER BY ALL"""
    actual = sorted(
        monitoring.latency_quantiles_approx_stream(spark, data_dir).collect()
    )
    actual += sorted(
        restart(series.track_hourly_latency, LOG, "hourly_latency").collect()
    )
    expected = list(run_sql(sql, data_dir)["latencies"].to_numpy())
    for row, latencies in zip(actual, expected * 2, strict=True):
        assert row.n_requests == len(latencies)
        for q, value in ((0.5, row.p50_s), (0.95, row.p95_s)):
            assert np.mean(latencies <= value) >= q - 0.005
            assert np.mean(latencies >= value) >= 1 - q - 0.005


def test_allowed_lateness_expires_old_windows(spark, folder):
    for request_id, seconds in enumerate([0, 3_600, 3_590, 0]):
        request = {
            "request_id": request_id,
            "ts": timestamp_at(seconds),
            "instance": "a",
            "endpoint": "/",
        }
        write_micro_batch(table(spark, "request_log", [request]), f"{folder}/log")
        rates_df = series.track_request_rates(
            spark, f"{folder}/log", folder, StreamParams(lateness_s=60)
        )
    assert [row.n_requests for row in sorted(rates_df.collect())] == [1, 1, 2, 2]
    late_df = store.read_table(spark, f"{folder}/too_late/request_log")
    assert late_df.select("request_id", "instance", "endpoint").collect() == [
        (3, "a", "/")
    ]


def test_late_rows_from_both_sources_are_quarantined(spark, folder):
    for request_id, seconds in enumerate([3_600, 0]):
        row = {
            "request_id": request_id,
            "ts": timestamp_at(seconds),
            "instance": "a",
            "up": 0,
        }
        for name in BOTH:
            write_micro_batch(table(spark, name, [row]), f"{folder}/{name}")
        paths = [f"{folder}/{name}" for name in BOTH]
        alerts_df = alerts.track_alerts(
            spark, *paths, folder, stream=StreamParams(lateness_s=60)
        )
    assert alerts_df.toArrow()["fired_at"].to_pylist() == [timestamp_at(3_660)]
    assert [
        store.read_table(spark, f"{folder}/too_late/{name}").count() for name in BOTH
    ] == [1, 1]


@pytest.mark.slow
def test_rows_scanned_stay_bounded_over_forty_batches(spark, folder, monkeypatch):
    """Instance ``a`` is down for five minutes every half hour; ``b`` goes down permanently."""
    session, n_batches = spark.newSession(), 40
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for batch in range(n_batches):
        scrapes = [
            {"instance": name, "ts": timestamp_at(s), "up": int(is_up)}
            for s in range(1_800 * batch, 1_800 * (batch + 1), 30)
            for name, is_up in (("a", (s + 150) % 1_800 >= 300), ("b", s < 600))
        ]
        write_micro_batch(
            table(session, "scrapes", scrapes), f"{folder}/scrapes.parquet"
        )
    write_micro_batch(
        table(session, "request_log", []), f"{folder}/request_log.parquet"
    )

    original_scan = store.UpsertTable._scan
    rows_read = defaultdict(list)

    def counting_scan(self, hours, wanted):
        df = original_scan(self, hours, wanted)
        footers = [
            pq.read_metadata(name.removeprefix("file://")) for name in df.inputFiles()
        ]
        rows_read[self.folder].append(sum(footer.num_rows for footer in footers))
        return df

    monkeypatch.setattr(store.UpsertTable, "_scan", counting_scan)
    paths = [tables.table_path(folder, name) for name in BOTH]
    stream_params = StreamParams(max_files=1)
    alerts_df, silences_df = run_concurrently(
        session,
        lambda: alerts.track_alerts(
            session, *paths, f"{folder}/alerts", stream=stream_params
        ),
        lambda: track_silences(
            session, paths[1], f"{folder}/silences", stream=stream_params
        ),
    )
    assert_same_rows(
        silences_df.toArrow(), run_sql(monitoring_sql.INSTANCE_SILENCE_STREAM, folder)
    )
    assert_same_rows(
        alerts_df.toArrow(), run_sql(monitoring_sql.ALERT_RULES_STREAM, folder)
    )
    for *batch_reads, _final_read in rows_read.values():
        assert len(batch_reads) >= n_batches
        assert max(batch_reads) == max(batch_reads[: len(batch_reads) // 5])
