"""DuckDB reference SQL for the queries in `weirwatch.queries.monitoring`.

Evaluation ticks are indexed by ``t``, where tick ``t`` is 30 * t seconds after the epoch.
"""

_LATENCY_BOUNDS = "[0.01, 0.05, 0.1, 0.25, 0.5, 1, 2, 5, 10, 'inf'::DOUBLE]"

_INPUTS = """
requests AS (
    SELECT *, (epoch_us(ts) + 29999999) // 30000000 AS first_t,
        coalesce(status BETWEEN 500 AND 599, false) AS is_error,
        CASE WHEN isfinite(latency_s) AND latency_s >= 0 THEN latency_s END AS latency
    FROM (SELECT DISTINCT * FROM request_log)
),
readings AS (SELECT DISTINCT *, (epoch_us(ts) + 29999999) // 30000000 AS first_t FROM scrapes),
seen_requests AS (SELECT *, first_t + unnest(range(10)) AS t FROM requests),
seen_readings AS (SELECT *, first_t + unnest(range(10)) AS t FROM readings)"""


def _bucket_counts_sql(latencies: str) -> str:
    return (
        f"[len([v FOR v IN {latencies} IF v <= bound]) FOR bound IN {_LATENCY_BOUNDS}]"
    )


def _quantile_sql(q: float) -> str:
    """Build SQL that interpolates quantile ``q`` from the cumulative counts in ``buckets``."""
    rank = f"{q} * buckets[10]"
    prev_count = "if(i = 1, 0, buckets[i - 1])"
    lower = f"if(i = 1, 0, {_LATENCY_BOUNDS}[i - 1])"
    interpolated = f"{lower} + ({_LATENCY_BOUNDS}[i] - {lower}) * ({rank} - {prev_count}) / (buckets[i] - {prev_count})"
    reaches_rank = f"buckets[i] >= {rank} AND {rank} > 0"
    return (
        f"[if(i = 10, 10, {interpolated}) FOR i IN range(1, 11) IF {reaches_rank}][1]"
    )


_QUANTILES = f"{_quantile_sql(0.5)} AS p50_s, {_quantile_sql(0.95)} AS p95_s"

CONFIDENCE_HISTOGRAM = f"""
WITH {_INPUTS}
SELECT instance, upper_bound,
    count(*) FILTER (served.confidence <= upper_bound::DOUBLE) AS cumulative_count,
    count(*) AS total_count, sum(served.confidence) AS confidence_sum
FROM (SELECT instance, unnest(predictions) AS served FROM requests),
    unnest(['0.5', '0.7', '0.8', '0.9', '0.95', '0.99', '1.0', '+Inf']) bounds(upper_bound)
WHERE isfinite(served.confidence) GROUP BY instance, upper_bound"""

_ERROR_RATIOS = """
ratios AS (
    SELECT instance, t, count(*) AS n_requests, count(*) FILTER (is_error) AS n_errors,
        n_errors / n_requests AS error_ratio, 20 * n_errors > n_requests AS breach
    FROM seen_requests GROUP BY instance, t
)"""

ERROR_RATIO_WINDOWS = f"""
WITH {_INPUTS}, {_ERROR_RATIOS}
SELECT instance, to_timestamp(30 * t) AS tick, n_requests, n_errors, error_ratio, breach
FROM ratios"""

ERROR_RATE_EPISODES = f"""
WITH {_INPUTS}, {_ERROR_RATIOS}
SELECT instance, to_timestamp(30 * min(t)) AS first_tick, to_timestamp(30 * max(t)) AS last_tick,
    max(error_ratio) AS peak_ratio,
    CASE WHEN count(*) > 4 THEN to_timestamp(30 * min(t) + 120) END AS fired_at
FROM (
    SELECT *, t - row_number() OVER (PARTITION BY instance ORDER BY t) AS run
    FROM ratios WHERE breach
)
GROUP BY instance, run"""

LATENCY_QUANTILES_BUCKETS = f"""
WITH {_INPUTS},
counted AS (
    SELECT endpoint, t, {_bucket_counts_sql("latencies")} AS buckets
    FROM (SELECT endpoint, t, list(latency) AS latencies FROM seen_requests GROUP BY ALL)
)
SELECT endpoint, to_timestamp(30 * t) AS tick, buckets[10] AS n_requests, {_QUANTILES}
FROM counted WHERE buckets[10] > 0"""

LATENCY_QUANTILES_EXACT = f"""
WITH {_INPUTS}
SELECT instance, endpoint, to_timestamp(300 * floor(epoch(ts) / 300)) AS window_start,
    count(*) AS n_requests, quantile_cont(latency, 0.5) AS p50_s,
    quantile_cont(latency, 0.95) AS p95_s
FROM requests WHERE latency IS NOT NULL GROUP BY ALL"""

REQUEST_RATE_STREAM = f"""
WITH {_INPUTS}
SELECT instance, endpoint, to_timestamp(30 * t) AS tick, count(*) AS n_requests,
    count(*) / 60 AS rate_per_s
FROM seen_requests WHERE t < first_t + 2 GROUP BY instance, endpoint, t"""

_SERVED = """
served AS (
    SELECT instance, first_t, t, answer.label AS prediction,
        coalesce(threat_level, 'HIGH') AS threat_level
    FROM (SELECT instance, first_t, t, unnest(predictions) AS answer FROM seen_requests)
    LEFT JOIN model_classes ON class_name = answer.label WHERE answer.label IS NOT NULL
)"""

PREDICTION_COUNTERS_STREAM = f"""
WITH {_INPUTS}, {_SERVED}
SELECT instance, prediction, threat_level, count(*) AS n_predictions
FROM served WHERE t = first_t GROUP BY ALL"""

PREDICTION_CLASS_RATE_STREAM = f"""
WITH {_INPUTS}, {_SERVED}
SELECT to_timestamp(30 * t) AS tick, prediction, threat_level, count(*) AS n_predictions,
    count(*) / 300 AS rate_per_s
FROM served GROUP BY ALL"""

LATE_REQUEST_WINDOWS_STREAM = f"""
WITH {_INPUTS},
judged AS (
    SELECT *, to_timestamp(300 * floor(epoch(ts) / 300)) AS window_start,
        logged_at > window_start + INTERVAL 7 MINUTE AS late
    FROM requests
)
SELECT instance, window_start, count(*) FILTER (NOT late) AS on_time_requests,
    count(*) FILTER (NOT late AND is_error) AS on_time_errors,
    count(*) FILTER (late) AS late_requests
FROM judged GROUP BY ALL"""

SERVICE_DASHBOARD_STREAM = f"""
WITH {_INPUTS},
traffic AS (
    SELECT instance, t, count(*) FILTER (t < first_t + 2) / 60 AS request_rate,
        coalesce(sum(len(predictions)), 0) / 300 AS prediction_rate, list(latency) AS latencies
    FROM seen_requests GROUP BY instance, t
),
gauges AS (
    SELECT instance, t, ['OK', 'DRIFT'][arg_max(drift_detected, ts) + 1] AS drift_status
    FROM seen_readings WHERE drift_detected IN (0, 1) GROUP BY instance, t
)
SELECT instance, to_timestamp(30 * t) AS tick, request_rate, prediction_rate, {_QUANTILES},
    drift_status
FROM (SELECT *, {_bucket_counts_sql("latencies")} AS buckets FROM traffic)
LEFT JOIN gauges USING (instance, t)"""

SCRAPED_COUNTER_RATES = f"""
WITH {_INPUTS},
pairs AS (
    SELECT *, requests_total - lag(requests_total) OVER seen AS more_requests,
        errors_total - lag(errors_total) OVER seen AS more_errors
    FROM seen_readings WHERE requests_total >= 0 AND errors_total >= 0
    WINDOW seen AS (PARTITION BY instance, t ORDER BY ts)
)
SELECT instance, to_timestamp(30 * t) AS tick,
    sum(if(more_requests < 0, requests_total, more_requests))::BIGINT AS request_increase,
    sum(if(more_errors < 0, errors_total, more_errors))::BIGINT AS error_increase,
    request_increase / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS request_rate,
    error_increase / nullif(request_increase, 0) AS error_ratio
FROM pairs GROUP BY instance, t HAVING count(*) > 1"""

SCRAPED_LATENCY_QUANTILES = f"""
WITH {_INPUTS},
owned AS (
    SELECT instance, t, ts,
        [latency_buckets[i] - if(i = 1, 0, latency_buckets[i - 1]) FOR i IN range(1, 11)] AS own
    FROM seen_readings
    WHERE len(latency_buckets) = 10 AND list_count(latency_buckets) = 10
),
pairs AS (
    SELECT *, lag(own) OVER (PARTITION BY instance, t ORDER BY ts) AS earlier
    FROM owned WHERE list_min(own) >= 0
),
gained AS (
    SELECT instance, t, list(if(list_min(more) < 0, own, more)) AS gains
    FROM (SELECT *, [own[i] - earlier[i] FOR i IN range(1, 11)] AS more FROM pairs)
    WHERE earlier IS NOT NULL GROUP BY instance, t
),
counted AS (
    SELECT *, [list_sum([list_sum(g[:i]) FOR g IN gains])::BIGINT FOR i IN range(1, 11)] AS buckets
    FROM gained
)
SELECT instance, to_timestamp(30 * t) AS tick, buckets[10] AS n_requests, {_QUANTILES}
FROM counted WHERE buckets[10] > 0"""

DRIFT_STATUS_PANEL = """
WITH latest AS (
    SELECT instance, arg_max(drift_detected, ts) AS drift_detected,
        arg_max(drift_features, ts) AS drift_features,
        max(ts) FILTER (drift_detected IS NOT NULL) AS checked_at
    FROM scrapes GROUP BY instance
)
SELECT *, CASE drift_detected WHEN 0 THEN 'OK' WHEN 1 THEN 'DRIFT' END AS drift_status,
    CASE WHEN drift_features < 10 THEN 'green' WHEN drift_features < 35 THEN 'yellow'
         WHEN drift_features >= 35 THEN 'red' END AS band,
    coalesce(drift_detected = 1, false) AS retrain
FROM latest"""

INSTANCE_SILENCE_STREAM = f"""
WITH {_INPUTS},
gaps AS (
    SELECT instance, ts AS last_seen, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS back_at
    FROM readings WHERE up = 1
),
timed AS (
    SELECT *,
        (epoch_us(coalesce(back_at, (SELECT max(ts) FROM scrapes))) - epoch_us(last_seen)) / 1e6
        AS silent_s
    FROM gaps
)
SELECT *, (
    SELECT count(*) FROM readings r
    WHERE r.instance = timed.instance AND r.ts > last_seen AND coalesce(r.ts < back_at, true)
) AS failed_scrapes
FROM timed WHERE silent_s > 60"""

LATENCY_ALERT_STATES_STREAM = f"""
WITH {_INPUTS},
slow AS (
    SELECT instance, t, list(latency) AS latencies,
        t - row_number() OVER (PARTITION BY instance ORDER BY t) AS run
    FROM seen_requests WHERE endpoint = '/predict' GROUP BY instance, t
    HAVING 20 * count(*) FILTER (latency > 2) > count(latency)
),
runs AS (
    SELECT *, {_bucket_counts_sql("latencies")} AS buckets, min(t) OVER (PARTITION BY instance, run) AS since
    FROM slow
)
SELECT instance, to_timestamp(30 * t) AS tick, {_quantile_sql(0.95)} AS p95_s,
    to_timestamp(30 * since) AS active_since, if(t >= since + 10, 'firing', 'pending') AS state
FROM runs"""

_FIRING = f"""{_INPUTS}, {_ERROR_RATIOS},
newest AS (
    SELECT * FROM seen_readings
    QUALIFY row_number() OVER (PARTITION BY instance, t ORDER BY ts DESC) = 1
),
breaches AS (
    SELECT instance, t, 'APIDown' AS alert_name, 2 AS hold FROM newest WHERE up = 0
    UNION ALL SELECT instance, t, 'DataDriftDetected', 0 FROM newest WHERE drift_detected = 1
    UNION ALL SELECT instance, t, 'APIHighErrorRate', 4 FROM ratios WHERE breach
    UNION ALL SELECT instance, t, 'HighPredictionLatency', 10
    FROM seen_requests WHERE endpoint = '/predict' GROUP BY instance, t
    HAVING 20 * count(*) FILTER (latency > 2) > count(latency)
),
firing AS (
    SELECT *, min(t) OVER (PARTITION BY instance, alert_name, run) + hold AS fired,
        if(alert_name = 'APIDown', 'critical', 'warning') AS severity
    FROM (
        SELECT *, t - row_number() OVER (PARTITION BY instance, alert_name ORDER BY t) AS run
        FROM breaches
    )
    QUALIFY t >= fired
)"""

ALERT_RULES_STREAM = f"""
WITH {_FIRING}
SELECT instance, alert_name, to_timestamp(30 * fired) AS fired_at,
    to_timestamp(30 * max(t) + 30) AS resolved_at, severity
FROM firing GROUP BY instance, alert_name, fired, severity"""

ALERT_INHIBITION = f"""
WITH {_FIRING}
SELECT instance, alert_name, to_timestamp(30 * t) AS tick, EXISTS (
    FROM firing d WHERE d.alert_name = 'APIDown' AND d.instance = f.instance AND d.t = f.t
) AS muted
FROM firing f WHERE alert_name IN ('APIHighErrorRate', 'HighPredictionLatency')"""

ALERT_GROUPS = f"""
WITH {_FIRING}
SELECT alert_name, to_timestamp(30 * t) AS tick, severity, count(*) AS n_instances,
    to_timestamp(30 * min(fired)) AS oldest_fired_at
FROM firing GROUP BY alert_name, t, severity"""
