"""DuckDB reference SQL for the queries in `weirwatch.queries.drift`."""

from weirwatch.queries.inputs_sql import CELLS, LIVE


def _drift_tests_sql(members_sql: str) -> str:
    """Build KS and chi-square CTEs per feature and group; ``members_sql`` selects ``(grp, id)``."""
    return f"""{CELLS}, {LIVE},
members AS ({members_sql}),
baseline AS (
    SELECT feature_idx, x, count(*) AS b FROM cells JOIN model_features ON feature = column_name
    WHERE x IS NOT NULL GROUP BY ALL
),
pooled AS (
    SELECT grp, feature_idx, x, b, 0 AS c FROM baseline, (SELECT DISTINCT grp FROM members)
    UNION ALL
    SELECT grp, feature_idx, x, 0, 1 FROM live_values JOIN members USING (id)
),
steps AS (
    SELECT *, nullif(sum(b) OVER whole, 0) AS n, nullif(sum(c) OVER whole, 0) AS m,
        abs(sum(b) OVER up / n - sum(c) OVER up / m) AS gap, lead(x) OVER up - x AS width,
        sum(b * x) OVER whole / n AS centre,
        (b + c) * n / (n + m) AS due_b, (b + c) * m / (n + m) AS due_c
    FROM (SELECT grp, feature_idx, x, sum(b) AS b, sum(c) AS c FROM pooled GROUP BY ALL)
    WINDOW whole AS (PARTITION BY grp, feature_idx),
        up AS (PARTITION BY grp, feature_idx ORDER BY x)
),
statistics AS (
    SELECT grp, feature_idx, count(*)::INT AS n_distinct, max(n)::BIGINT AS n, max(m)::BIGINT AS m,
        max(gap) AS ks_d, sum((b - due_b) ** 2 / due_b + (c - due_c) ** 2 / due_c) AS chi_square
    FROM steps GROUP BY grp, feature_idx
),
tests AS (
    SELECT *, ks_d ** 2 * n * m / (n + m) AS square, (n_distinct - 1) / 2 AS a, chi_square / 2 AS h,
        CASE WHEN square < 1e-3 THEN 1 WHEN square > 0 THEN greatest(1e-9, list_sum(
            [2 * (-1) ** (k - 1) * exp(-2 * k * k * square) FOR k IN range(1, 200)]
        )) END AS ks_p,
        CASE WHEN h = 0 THEN 1 WHEN h > 40 THEN 1e-9 WHEN h > 0 THEN greatest(1e-9, 1 - list_sum(
            [exp((a + k) * ln(h) - h - lgamma(a + k + 1)) FOR k IN range(200)]
        )) END AS chi_p,
        m >= 10 AND if(n_distinct <= 5, chi_p, ks_p) < 0.05 AS drifted
    FROM statistics
)"""


_ALL_TRAFFIC_TESTS = _drift_tests_sql("SELECT 0 AS grp, live_id AS id FROM live")

DRIFT_KS_PER_FEATURE = f"""
WITH {_ALL_TRAFFIC_TESTS}
SELECT feature, coalesce(n, 0) AS n_baseline, coalesce(m, 0) AS n_current, ks_d, ks_p AS p_value,
    coalesce(ks_p < 0.05, false) AS drifted
FROM model_features LEFT JOIN tests USING (feature_idx)"""

DRIFT_CHI_SQUARE_PER_FEATURE = f"""
WITH {_ALL_TRAFFIC_TESTS}
SELECT feature, n_distinct, n AS n_baseline, m AS n_current, chi_square, chi_p AS p_value,
    chi_p < 0.05 AS drifted
FROM model_features JOIN tests USING (feature_idx) WHERE n_distinct <= 5 AND n > 0 AND m > 0"""

DRIFT_DISTANCE_PER_FEATURE = f"""
WITH {_ALL_TRAFFIC_TESTS}
SELECT feature, if(count(*) > 5, 'wasserstein', 'jensen_shannon') AS method,
    CASE WHEN count(*) > 5
         THEN sum(gap * width) / greatest(sqrt(sum(p * (x - centre) ** 2)), 0.001)
         ELSE sqrt(sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
                       + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2) END AS distance,
    distance >= 0.1 AS drifted
FROM (SELECT *, b / n AS p, c / m AS q FROM steps WHERE n > 0 AND m > 0)
JOIN model_features USING (feature_idx) GROUP BY feature"""

_BUFFERS = """
    SELECT instance AS grp, live_id AS id FROM live
    QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ts DESC, live_id DESC) <= 500"""

DRIFT_CHECK = f"""
WITH {_drift_tests_sql(_BUFFERS)}
SELECT instance, coalesce(max(m), 0) AS n_current,
    count(*) FILTER (drifted) >= 35 AS drift_detected,
    (count(*) FILTER (drifted))::INT AS n_drifted_features, 70 AS n_features_total,
    round(n_drifted_features / 70, 4) AS share_drifted,
    if(n_current < 10, 'too_few_rows', 'ok') AS status
FROM (SELECT DISTINCT instance FROM live_flows) LEFT JOIN tests ON grp = instance
GROUP BY instance"""

DRIFT_FEATURE_TESTS = f"""
WITH {_drift_tests_sql(_BUFFERS)}
SELECT grp AS instance, feature, m AS n_current,
    if(n_distinct <= 5 AND n > 0, 'chi_square', 'ks') AS method,
    if(method = 'ks', ks_p, chi_p) AS p_value, coalesce(drifted, false) AS drifted
FROM tests JOIN model_features USING (feature_idx)"""

DRIFT_WINDOWS_STREAM = f"""
WITH {_drift_tests_sql("SELECT floor(epoch(ts) / 600) AS grp, live_id AS id FROM live")}
SELECT to_timestamp(grp * 600) AS window_start, max(m) AS n_current,
    (count(*) FILTER (drifted))::INT AS n_drifted_features,
    round(n_drifted_features / 70, 4) AS share_drifted, n_drifted_features >= 35 AS drift_detected
FROM tests GROUP BY grp"""

RECENT_FLOW_BUFFER = f"""
WITH {LIVE}
SELECT row_number() OVER (ORDER BY ts DESC, live_id DESC)::INT AS recency, live_id, ts, instance,
    features
FROM live QUALIFY recency <= 500"""

RECENT_FLOW_BUFFER_STREAM = f"""
WITH {LIVE}
SELECT instance,
    row_number() OVER (PARTITION BY instance ORDER BY ts DESC, live_id DESC)::INT AS recency,
    live_id, ts, features
FROM live QUALIFY recency <= 500"""
