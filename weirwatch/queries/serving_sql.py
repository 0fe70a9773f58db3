"""DuckDB reference SQL for the queries in `weirwatch.queries.serving`."""

from weirwatch.queries.inputs_sql import LIVE, is_complete_sql, scoring_sql

_CHAMPION_CTES = f"RECURSIVE {LIVE}, {scoring_sql('live_values', 'champion')}"

VALIDATE_CALLS = """
WITH calls AS (
    SELECT DISTINCT call_id, endpoint, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM predict_calls
),
shaped AS (
    SELECT *, CASE WHEN endpoint <> '/predict/batch' THEN [doc]
                   WHEN json_type(doc, '$.flows') = 'ARRAY' THEN json_extract(doc, '$.flows[*]')
              END AS flows
    FROM calls
),
flows AS (
    SELECT call_id, json_type(flow, '$.features') AS kind,
        json_extract(flow, '$.features[*]') AS elements
    FROM (SELECT call_id, unnest(flows) AS flow FROM shaped)
),
faults AS (
    SELECT call_id, bool_or(kind IS DISTINCT FROM 'ARRAY') AS bad_shape,
        bool_or(len(elements) <> 70) AS bad_length,
        bool_or(len([e FOR e IN elements IF json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND isfinite(try_cast(e AS DOUBLE))]) <> 70) AS bad_value
    FROM flows GROUP BY call_id
)
SELECT call_id, endpoint,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN flows IS NULL OR bad_shape THEN 'bad_shape'
         WHEN bad_length THEN 'bad_length' WHEN bad_value THEN 'bad_value' ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN len(flows)::INT END AS n_flows
FROM shaped LEFT JOIN faults USING (call_id)"""

SCORE_FLOWS_BATCH = f"""
WITH {_CHAMPION_CTES},
lists AS (SELECT id, list(p ORDER BY class_idx) AS probabilities FROM chances GROUP BY id)
SELECT id AS live_id, prediction IS NOT NULL AS is_valid, prediction, confidence, threat_level,
    probabilities
FROM (SELECT DISTINCT live_id AS id FROM live_flows)
LEFT JOIN answers USING (id) LEFT JOIN lists USING (id)"""

SCORE_FLOW_STREAM = f"""
WITH {_CHAMPION_CTES}
SELECT live_id, ts, instance, prediction, confidence, threat_level
FROM live JOIN answers ON id = live_id"""

SCORE_AND_COUNT_STREAM = f"""
WITH {_CHAMPION_CTES},
grouped AS (
    SELECT instance, prediction, threat_level, list(confidence) AS confidences
    FROM live JOIN answers ON id = live_id GROUP BY ALL
)
SELECT instance, prediction, threat_level, len(confidences) AS n_flows,
    list_sum(confidences) AS confidence_sum,
    [len([c FOR c IN confidences IF c <= bound])
     FOR bound IN [0.5, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0, 'inf'::DOUBLE]] AS confidence_buckets
FROM grouped"""

AB_SHADOW_SCORING = f"""
WITH RECURSIVE {LIVE}, {scoring_sql("live_values", "champion", "challenger")}
SELECT id AS live_id, a.model_role AS served_by, a.prediction, a.confidence, a.threat_level,
    b.prediction AS shadow_prediction, b.confidence AS shadow_confidence,
    a.prediction = b.prediction AS agree
FROM answers a JOIN answers b USING (id)
WHERE a.model_role = 'champion' AND b.model_role = 'challenger'"""

DECISION_PATH_ATTRIBUTIONS = f"""
WITH {_CHAMPION_CTES},
nodes AS (SELECT * FROM model_nodes WHERE model_role = 'champion'),
edges AS (
    SELECT tree_no, class_idx, feature_idx, node_no AS parent,
        unnest([left_no, right_no]) AS node_no
    FROM nodes WHERE feature_idx >= 0
),
below AS (
    SELECT tree_no, node_no, cover, leaf_value FROM nodes WHERE feature_idx < 0
    UNION ALL
    SELECT tree_no, parent, cover, leaf_value FROM below JOIN edges USING (tree_no, node_no)
),
worth AS (
    SELECT tree_no, node_no, sum(cover * leaf_value) / sum(cover) AS v FROM below GROUP BY ALL
),
credits AS (
    SELECT id, feature_idx, sum(child.v - above.v) AS credit
    FROM walk JOIN edges USING (tree_no, node_no) JOIN answers USING (id, class_idx)
    JOIN worth child USING (tree_no, node_no)
    JOIN worth above ON above.tree_no = edges.tree_no AND above.node_no = parent
    GROUP BY ALL
)
SELECT id AS live_id,
    row_number() OVER (
        PARTITION BY id ORDER BY round(abs(coalesce(credit, 0)), 9) DESC, feature_idx
    )::INT AS impact_rank,
    prediction, feature, CASE WHEN abs(credit) >= 1e-9 THEN credit ELSE 0 END AS impact
FROM (SELECT * FROM answers, model_features) LEFT JOIN credits USING (id, feature_idx)
QUALIFY impact_rank <= 3"""

DECODE_PREDICTIONS = f"""
SELECT DISTINCT sample_id, model_name,
    CASE WHEN pred_idx IS NULL THEN 'no_prediction' WHEN class_idx IS NULL THEN 'unknown_code'
         WHEN {is_complete_sql("probabilities", 15)} THEN 'ok' ELSE 'bad_probabilities' END AS status,
    class_name AS prediction, threat_level,
    CASE WHEN status = 'ok'
         THEN round(probabilities[pred_idx + 1]::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
    END AS confidence
FROM holdout_scores LEFT JOIN model_classes ON class_idx = pred_idx"""

AB_COUNTERS = """
SELECT instance, count(*) AS routed_requests,
    count(*) FILTER (ab_mode <> 'split' OR served_by = 'champion') AS champion_total,
    count(*) FILTER (ab_mode = 'shadow' OR ab_mode = 'split' AND served_by = 'challenger')
        AS challenger_total
FROM (SELECT DISTINCT * FROM request_log) WHERE ab_mode IN ('shadow', 'split', 'solo')
GROUP BY instance"""

AB_AGREEMENT_MATRIX = """
WITH shadowed AS (
    SELECT DISTINCT request_id, predictions[1].label AS champion_label,
        shadow_label AS challenger_label
    FROM request_log WHERE ab_mode = 'shadow'
)
SELECT champion_label, challenger_label, count(*) AS n_requests,
    n_requests / sum(n_requests) OVER (PARTITION BY champion_label) AS share,
    champion_label = challenger_label AS agree
FROM shadowed WHERE champion_label IS NOT NULL AND challenger_label IS NOT NULL
GROUP BY champion_label, challenger_label"""
