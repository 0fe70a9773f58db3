"""Test alert rules, notifications and scraped counters on short synthetic time series."""

import pytest

from tests.builders import NAN, timestamp_at, write_micro_batch, stopped_before, table
from tests.comparison import run_sql
from weirwatch.config import NotificationPolicy
from weirwatch.operators import alerts, scrapes
from weirwatch.queries import monitoring, monitoring_sql
from weirwatch.streaming.notifications import send_notifications


def make_scrapes(instance: str, downtime: range, until: int = 1_800) -> list[dict]:
    return [
        {"instance": instance, "ts": timestamp_at(s), "up": int(s not in downtime)}
        for s in range(0, until, 15)
    ]


def make_requests(instance: str, seconds: range, **fields) -> list[dict]:
    base_id = 10_000 * ord(instance) + 1_000_000 * fields.get("status", 0)
    common_fields = {"instance": instance, "endpoint": "/predict", **fields}
    return [
        {"request_id": base_id + s, "ts": timestamp_at(s), **common_fields}
        for s in seconds
    ]


def get_firing_alerts(spark, requests, scraped):
    sources = table(spark, "request_log", requests), table(spark, "scrapes", scraped)
    return alerts.get_firing_ticks(
        alerts.explode_breaches(alerts.evaluate_rules(*sources))
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_alerts_fire_after_pending_period_and_resolve_when_data_stops(spark):
    scraped = make_scrapes("a", range(60, 150)) + make_scrapes("b", range(60, 120))
    scraped += make_scrapes("c", range(99), until=99)
    slow_requests = make_requests("d", range(1, 61), latency_s=2.5) + make_requests(
        "e", range(1, 61), latency_s=NAN
    )
    assert collect_sorted_rows(
        alerts.build_alert_history(get_firing_alerts(spark, slow_requests, scraped))
    ) == [
        ("a", alerts.API_DOWN, timestamp_at(120), timestamp_at(150), "critical"),
        ("c", alerts.API_DOWN, timestamp_at(60), timestamp_at(390), "critical"),
        ("d", alerts.HIGH_LATENCY, timestamp_at(330), timestamp_at(360), "warning"),
    ]


def test_error_rate_at_threshold_does_not_breach_despite_duplicates(spark):
    requests = (
        make_requests("a", range(1, 20), status=200)
        + make_requests("a", range(1, 2), status=503) * 9
    )
    requests += make_requests("b", range(1, 19)) + make_requests(
        "b", range(1, 2), status=500
    )
    episodes = alerts.find_error_episodes(table(spark, "request_log", requests))
    assert collect_sorted_rows(episodes) == [
        ("b", timestamp_at(30), timestamp_at(300), 1 / 19, timestamp_at(150))
    ]


def test_outage_alert_inhibits_other_alerts_only_while_firing(spark):
    failed_requests = make_requests("a", range(1), status=500)
    outage_scrapes = make_scrapes("a", range(120, 240))
    result = alerts.apply_inhibition(
        get_firing_alerts(spark, failed_requests, outage_scrapes)
    )
    assert collect_sorted_rows(result.filter("muted").select("tick")) == [
        (timestamp_at(180),),
        (timestamp_at(210),),
    ]


def test_counter_decrease_is_treated_as_reset(spark):
    counters = [(10, 100, 5), (20, 130, 5), (25, None, 9), (30, 10, 6)]
    rows = [
        {"instance": "a", "ts": timestamp_at(s), "requests_total": r, "errors_total": e}
        for s, r, e in counters
    ]
    rates = collect_sorted_rows(
        scrapes.counter_rates(table(spark, "scrapes", rows * 2))
    )
    assert rates == [
        ("a", timestamp_at(tick), 40, 1, 2.0, 0.025) for tick in range(30, 330, 30)
    ]


@pytest.mark.parametrize("cuts", [[1_800], [140, 700, 1_800]])
def test_notifications_are_delayed_grouped_inhibited_repeated_and_resolved(
    spark, folder, cuts
):
    scraped = make_scrapes("a", range(60, 1_500)) + make_scrapes("b", range(200, 1_500))
    requests = make_requests("a", range(100, 1_000, 10), status=500)
    policy = NotificationPolicy(repeat_s=600)
    for start, end in zip([0, *cuts], cuts):
        for name, rows in (("request_log", requests), ("scrapes", scraped)):
            batch_rows = [
                row
                for row in rows
                if timestamp_at(start) <= row["ts"] < timestamp_at(end)
            ]
            write_micro_batch(table(spark, name, batch_rows), f"{folder}/{name}")
        notifications = send_notifications(
            spark, f"{folder}/request_log", f"{folder}/scrapes", folder, policy=policy
        )
    columns = ["sent_at", "alert_name", "reason", "n_firing", "n_new", "n_resolved"]
    assert collect_sorted_rows(notifications.select(*columns)) == [
        (timestamp_at(150), alerts.API_DOWN, "firing", 1, 1, 0),
        (timestamp_at(450), alerts.API_DOWN, "update", 2, 1, 0),
        (timestamp_at(1_050), alerts.API_DOWN, "repeat", 2, 0, 0),
        (timestamp_at(1_650), alerts.API_DOWN, "resolved", 0, 0, 2),
    ]


def run_notifications(spark, folder, requests=(), scraped=(), **options) -> list[tuple]:
    for name, rows in (("request_log", requests), ("scrapes", scraped)):
        write_micro_batch(table(spark, name, rows), f"{folder}/{name}")
    notifications = send_notifications(
        spark, f"{folder}/request_log", f"{folder}/scrapes", folder, **options
    )
    return collect_sorted_rows(
        notifications.select("sent_at", "alert_name", "reason", "n_new", "n_resolved")
    )


def test_future_timestamp_or_lagging_source_does_not_drop_alerts(spark, folder):
    assert (
        run_notifications(
            spark,
            folder,
            scraped=[{"instance": "a", "ts": timestamp_at(7_200), "up": 1}],
        )
        == []
    )
    outage_notifications = [
        (timestamp_at(150), alerts.API_DOWN, "firing", 1, 0),
        (timestamp_at(1_650), alerts.API_DOWN, "resolved", 0, 1),
    ]
    assert (
        run_notifications(spark, folder, scraped=make_scrapes("a", range(60, 1_500)))
        == outage_notifications
    )
    late_requests = make_requests("b", range(1, 60), status=500) + make_requests(
        "b", range(900, 901), status=200
    )
    error_notifications = [
        (timestamp_at(180), alerts.ERROR_RATE, "firing", 1, 0),
        (timestamp_at(480), alerts.ERROR_RATE, "resolved", 0, 1),
    ]
    assert run_notifications(spark, folder, late_requests) == sorted(
        outage_notifications + error_notifications
    )


def test_reports_short_lived_alerts_and_resolves_all_at_end_of_input(spark, folder):
    scraped = make_scrapes("a", range(60, 600), until=600) + make_scrapes(
        "b", range(200, 320), until=600
    )
    with stopped_before("/queue/batch=1"):
        run_notifications(spark, folder, scraped=scraped, final=True)
    assert run_notifications(spark, folder, final=True) == [
        (timestamp_at(150), alerts.API_DOWN, "firing", 1, 0),
        (timestamp_at(450), alerts.API_DOWN, "update", 1, 1),
        (timestamp_at(1_050), alerts.API_DOWN, "resolved", 0, 1),
    ]


def test_every_uninhibited_alert_in_standard_tables_is_sent_and_resolved(
    spark, data_dir
):
    uninhibited_sql = f"""SELECT alert_name, count(*) AS n, count(*) AS m
        FROM ({monitoring_sql.ALERT_RULES_STREAM}) AS episode
        WHERE epoch(resolved_at - fired_at) / 30 > (
            SELECT count(*) FROM ({monitoring_sql.ALERT_INHIBITION}) AS seen
            WHERE muted AND seen.instance = episode.instance
                AND seen.alert_name = episode.alert_name
                AND tick >= fired_at AND tick < resolved_at)
        GROUP BY ALL ORDER BY ALL"""
    notifications = monitoring.alert_notifications_stream(spark, data_dir)
    expected = [
        tuple(row.values()) for row in run_sql(uninhibited_sql, data_dir).to_pylist()
    ]
    assert (
        collect_sorted_rows(
            notifications.groupBy("alert_name").sum("n_new", "n_resolved")
        )
        == expected
    )
