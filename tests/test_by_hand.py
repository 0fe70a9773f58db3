"""Test operators on small synthetic inputs against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, timestamp_at, table
from weirwatch.operators import (
    alerts,
    labels,
    metrics,
    profiling,
    promotion,
    requests,
    scoring,
    scrapes,
)
from weirwatch.session import create_local_df


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]


@pytest.fixture(scope="module")
def log(spark):
    entries = [
        (10, 0.07, [("BENIGN", 0.5), ("BENIGN", 0.96)], 11),
        (20, 0.2, [("novel", NAN), (None, 1.0)], 420),
        (25, -1.0, None, 421),
    ]
    rows = [
        {
            "request_id": s,
            "ts": timestamp_at(s),
            "logged_at": timestamp_at(logged_s),
            "instance": "a",
            "status": 500,
        }
        | {"latency_s": latency, "predictions": predictions}
        for s, latency, predictions, logged_s in entries
    ]
    return table(spark, "request_log", rows * 2)


def test_prediction_totals_and_rates(log):
    totals = collect_sorted_rows(
        requests.prediction_totals(log), "prediction", "threat_level", "n_predictions"
    )
    assert totals == [("BENIGN", "LOW", 2), ("novel", "HIGH", 1)]
    rates = requests.prediction_rates(log).filter("prediction = 'BENIGN'")
    assert collect_sorted_rows(rates, "tick", "rate_per_s") == [
        (timestamp_at(s), 2 / 300) for s in range(30, 301, 30)
    ]


def test_confidence_histogram(log):
    result = requests.confidence_histogram(log)
    expected = {
        "0.5": 1,
        "0.7": 1,
        "0.8": 1,
        "0.9": 1,
        "0.95": 1,
        "0.99": 2,
        "1.0": 3,
        "+Inf": 3,
    }
    assert (
        dict(collect_sorted_rows(result, "upper_bound", "cumulative_count")) == expected
    )
    assert result.first().confidence_sum == pytest.approx(2.46)


def test_request_is_late_only_after_grace_period(log):
    result = requests.count_by_lateness(log.distinct())
    assert collect_sorted_rows(
        result, "on_time_requests", "on_time_errors", "late_requests"
    ) == [(2, 2, 1)]


def test_dashboard(spark, log):
    gauges = [
        {"instance": "a", "ts": timestamp_at(s), "drift_detected": flag}
        for s, flag in ((5, 0), (70, 1))
    ]
    result = (
        requests.dashboard(log, table(spark, "scrapes", gauges))
        .orderBy("tick")
        .collect()
    )
    assert len(result) == 10
    assert result[0][2:] == pytest.approx((3 / 60, 4 / 300, 0.1, 0.235, "OK"))
    assert result[2][2:] == pytest.approx((0, 4 / 300, 0.1, 0.235, "DRIFT"))


def test_drift_panel_shows_latest_non_null_gauges(spark):
    gauges = [("a", 0, 1, 40), ("a", 1, 0, 9), ("a", 2, None, None), ("b", 0, 0, 10)]
    gauges += [("c", 0, 1, 34), ("d", 0, 1, 35), ("e", 0, None, None)]
    rows = [
        {
            "instance": name,
            "ts": timestamp_at(s),
            "drift_detected": flag,
            "drift_features": count,
        }
        for name, s, flag, count in gauges
    ]
    result = scrapes.drift_panel(table(spark, "scrapes", rows))
    assert collect_sorted_rows(
        result, "instance", "drift_status", "band", "retrain"
    ) == [
        ("a", "OK", "green", False),
        ("b", "OK", "yellow", False),
        ("c", "DRIFT", "yellow", True),
        ("d", "DRIFT", "red", True),
        ("e", None, None, False),
    ]


def test_latency_quantiles_handle_counter_reset(spark):
    buckets = {5: [50] * 10, 15: [50, 50, *[60] * 8], 25: [0, 0, 0, *[10] * 7]}
    rows = [
        {"instance": "a", "ts": timestamp_at(s), "latency_buckets": b}
        for s, b in buckets.items()
    ]
    first_row = (
        scrapes.latency_quantiles(table(spark, "scrapes", rows)).orderBy("tick").first()
    )
    assert first_row[2:] == pytest.approx((20, 0.1, 0.235))


def test_reports_only_scrape_gaps_longer_than_one_minute(spark):
    up_by_second = {0: 1, 60: 1, 90: 0, 121: 1, 150: 0, 200: 0}
    scrapes_df = table(
        spark,
        "scrapes",
        [
            {"instance": "a", "ts": timestamp_at(s), "up": up}
            for s, up in up_by_second.items()
        ],
    )
    start_us, now_us = (int(timestamp_at(s).timestamp()) * 10**6 for s in (0, 200))
    spans = scrapes.merge_spans(scrapes.build_uptime_spans(scrapes_df))
    failed_scrapes = scrapes_df.filter("up = 0").select("instance", "ts")
    result = scrapes.find_scrape_gaps(
        scrapes.with_failed_scrape_counts(spans, failed_scrapes, start_us, now_us),
        now_us,
    )
    assert collect_sorted_rows(
        result, "last_seen", "back_at", "silent_s", "n_failed"
    ) == [
        (timestamp_at(60), timestamp_at(121), 61, 1),
        (timestamp_at(121), None, 79, 2),
    ]


def test_alert_groups(spark):
    firing_alerts = [
        (alerts.API_DOWN, timestamp_at(90), timestamp_at(60)),
        (alerts.API_DOWN, timestamp_at(90), timestamp_at(90)),
        (alerts.HIGH_LATENCY, timestamp_at(90), timestamp_at(30)),
    ]
    result = alerts.groups(
        create_local_df(
            spark,
            firing_alerts,
            "alert_name string, tick timestamp, fired_at timestamp",
        )
    )
    assert collect_sorted_rows(
        result, "severity", "n_instances", "oldest_fired_at"
    ) == [
        ("critical", 2, timestamp_at(60)),
        ("warning", 1, timestamp_at(30)),
    ]


def test_models_are_compared_on_shared_samples(spark):
    predictions = [
        ("m", 1, "x"),
        ("m", 2, "x"),
        ("m", 3, "y"),
        ("n", 1, "x"),
        ("n", 2, "y"),
    ]
    predictions_df = create_local_df(
        spark, predictions, "model_name string, sample_id long, predicted_class string"
    )
    result = metrics.pairwise_comparison(
        predictions_df.withColumn("true_class", F.lit("x"))
    )
    assert sorted(result.collect()) == [
        ("m", "n", 2, 1, 0.5, 1, True),
        ("n", "m", 2, 0.5, 1, 1, False),
    ]


def test_selects_best_finished_run_and_breaks_ties_by_earliest_start(spark):
    runs = [
        ("FINISHED", 0.9, 5),
        ("FINISHED", 0.9, 4),
        ("FAILED", 1.0, 0),
        ("FINISHED", NAN, 0),
    ]
    rows = [
        {
            "run_id": i,
            "session_id": 1,
            "status": status,
            "f1_macro": f1,
            "start_time": timestamp_at(s),
        }
        for i, (status, f1, s) in enumerate(runs)
    ]
    result = promotion.select_best_runs(table(spark, "training_runs", rows))
    assert collect_sorted_rows(result, "run_id", "n_candidates") == [(1, 2)]


def test_decodes_predictions_and_flags_invalid_rows(spark):
    model_outputs = [
        (1, [0.12346, 0.87654]),
        (None, None),
        (2, [0.5, 0.5]),
        (0, [NAN, 0.5]),
    ]
    rows = [
        {"sample_id": i, "pred_idx": pred_idx, "probabilities": p}
        for i, (pred_idx, p) in enumerate(model_outputs)
    ]
    result = scoring.decode(
        table(spark, "holdout_scores", rows), {"calm": "LOW", "flood": "HIGH"}
    )
    assert collect_sorted_rows(
        result, "sample_id", "status", "prediction", "threat_level", "confidence"
    ) == [
        (0, "ok", "flood", "HIGH", 0.8765),
        (1, "no_prediction", None, None, None),
        (2, "unknown_code", None, None, None),
        (3, "bad_probabilities", "calm", "LOW", None),
    ]


def test_capture_profile_and_label_dictionary(spark):
    rows = [
        (1, "p", 1.0, "DDoS "),
        (2, "p", INF, "DDoS"),
        (3, "q", None, " "),
        (4, "q", 2.0, "novel"),
    ]
    flows = create_local_df(
        spark, rows, "flow_id bigint, capture string, x double, label string"
    )
    assert sorted(profiling.profile_captures(flows).collect()) == [
        (False, "p", 2, 2, 1, 1, 1),
        (False, "q", 2, 1, 1, 1, 0),
        (True, "", 4, 3, 2, 2, 1),
    ]
    label_dictionary = labels.dictionary(
        spark, {"BENIGN": 5, "Heartbleed": 2, "novel": 1}
    )
    assert collect_sorted_rows(label_dictionary, "class_idx", "threat_level") == [
        (0, "LOW"),
        (1, "CRITICAL"),
        (2, "HIGH"),
    ]
