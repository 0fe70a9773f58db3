"""DuckDB reference SQL for the queries in `weirwatch.queries.evaluation`."""

from weirwatch.queries.inputs_sql import (
    COMPLETE_FLOWS,
    LABELLED,
    is_complete_sql,
    scoring_sql,
)

_STORED_OUTCOMES = """
outcomes AS (
    SELECT DISTINCT model_name, sample_id, t.class_name AS truth, p.class_name AS guess
    FROM holdout_scores JOIN model_classes t ON t.class_idx = true_idx
    JOIN model_classes p ON p.class_idx = pred_idx
)"""

_PER_CLASS = """
seen AS (SELECT DISTINCT model_name, unnest([truth, guess]) AS class_name FROM outcomes),
per_class AS (
    SELECT model_name, class_name,
        count(*) FILTER (truth = class_name AND guess = class_name) AS tp,
        count(*) FILTER (truth <> class_name AND guess = class_name) AS fp,
        count(*) FILTER (truth = class_name AND guess <> class_name) AS fn,
        tp + fn AS support, tp / greatest(tp + fp, 1) AS "precision",
        tp / greatest(tp + fn, 1) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM seen JOIN outcomes USING (model_name) GROUP BY model_name, class_name
)"""

CLASSIFICATION_REPORT = f"""
WITH {_STORED_OUTCOMES}, {_PER_CLASS}
SELECT model_name, 'class' AS row_type, class_name AS row_name, "precision", recall, f1, support
FROM per_class
UNION ALL
SELECT model_name, 'summary', 'macro avg', avg("precision"), avg(recall), avg(f1),
    sum(support)::BIGINT
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'summary', 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'summary', 'accuracy', NULL, NULL, avg((truth = guess)::INT), count(*)
FROM outcomes GROUP BY model_name"""

CLASSIFICATION_METRICS = f"""
WITH {_STORED_OUTCOMES}, {_PER_CLASS}
SELECT model_name, sum(support)::BIGINT AS n_rows, sum(tp) / sum(support) AS accuracy,
    avg(f1) AS f1_macro, weighted_avg(f1, support) AS f1_weighted,
    avg("precision") AS precision_macro, avg(recall) AS recall_macro,
    row_number() OVER (
        ORDER BY round(f1_macro, 12) DESC,
            list_position(['random_forest', 'boosted_depthwise', 'boosted_leafwise'], model_name)
                NULLS LAST,
            model_name
    ) = 1 AS is_best
FROM per_class GROUP BY model_name"""

CLASS_OUTCOMES_STREAM = f"""
WITH {_STORED_OUTCOMES}, {_PER_CLASS}
SELECT model_name, class_name, tp AS true_positives, fp AS false_positives,
    fn AS false_negatives, f1
FROM per_class"""

CONFUSION_MATRIX = f"""
WITH {_STORED_OUTCOMES},
grid AS (
    SELECT model_name, t.class_name AS truth, p.class_name AS guess
    FROM (SELECT DISTINCT model_name FROM outcomes), model_classes t, model_classes p
)
SELECT model_name, truth AS true_class, guess AS predicted_class, count(sample_id) AS n_rows,
    n_rows / greatest(sum(n_rows) OVER (PARTITION BY model_name, truth), 1) AS share
FROM grid LEFT JOIN outcomes USING (model_name, truth, guess) GROUP BY model_name, truth, guess"""

COMPARE_MODELS_PAIRWISE = f"""
WITH {_STORED_OUTCOMES}
SELECT a.model_name AS candidate, b.model_name AS champion, count(*) AS n_shared,
    avg((a.truth = a.guess)::INT) AS candidate_accuracy,
    avg((b.truth = b.guess)::INT) AS champion_accuracy,
    count(*) FILTER (a.guess <> b.guess) AS n_disagree,
    candidate_accuracy >= champion_accuracy AS passed
FROM outcomes a JOIN outcomes b USING (sample_id) WHERE a.model_name <> b.model_name
GROUP BY a.model_name, b.model_name"""

_STORED_SCORES = f"""
scores AS (
    SELECT model_name, class_name, probabilities[class_idx + 1] AS score,
        (true_idx = class_idx)::INT AS positive
    FROM (SELECT DISTINCT * FROM holdout_scores), model_classes
    WHERE true_idx IN (SELECT class_idx FROM model_classes) AND {is_complete_sql("probabilities", 15)}
)"""

# Compute AUC from the Mann-Whitney U statistic, using the mid-ranks of the positive samples.
_AREAS = """
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, class_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, class_name, score) - 1) / 2 AS mid_rank
    FROM scores
),
areas AS (
    SELECT model_name, class_name, sum(positive)::BIGINT AS n_positive,
        count(*) - n_positive AS n_negative,
        (sum(mid_rank * positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY model_name, class_name
)"""

ROC_AUC_PER_CLASS = f"WITH {_STORED_SCORES}, {_AREAS} SELECT * FROM areas"

ROC_CURVE_POINTS = f"""
WITH {_STORED_SCORES},
points AS (
    SELECT DISTINCT model_name, class_name, dense_rank() OVER down AS point_no, score AS threshold,
        sum(1 - positive) OVER down / nullif(sum(1 - positive) OVER curve, 0) AS fpr,
        sum(positive) OVER down / nullif(sum(positive) OVER curve, 0) AS tpr
    FROM scores
    WINDOW curve AS (PARTITION BY model_name, class_name),
        down AS (PARTITION BY model_name, class_name ORDER BY score DESC)
)
SELECT * FROM points
UNION ALL
SELECT model_name, class_name, 0, NULL, 0 * fpr, 0 * tpr FROM points WHERE point_no = 1"""

EVALUATE_DEPLOYED_MODEL = f"""
WITH RECURSIVE {COMPLETE_FLOWS}, {LABELLED}, {scoring_sql("flow_values", "champion")},
known AS (SELECT flow_id AS id, label FROM labelled JOIN model_classes ON class_name = label),
outcomes AS (
    SELECT model_role AS model_name, label AS truth, prediction AS guess
    FROM answers JOIN known USING (id)
),
scores AS (
    SELECT model_role AS model_name, class_name, p AS score, (label = class_name)::INT AS positive
    FROM chances JOIN known USING (id)
), {_PER_CLASS}, {_AREAS}
SELECT class_name, coalesce(support, 0) AS support, coalesce(tp + fp, 0) AS predicted_rows,
    coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall,
    coalesce(f1, 0) AS f1, auc
FROM model_classes LEFT JOIN per_class USING (class_name) LEFT JOIN areas USING (class_name)"""

METRICS_BY_LABEL_DAY = f"""
WITH RECURSIVE {COMPLETE_FLOWS}, {LABELLED}, {scoring_sql("flow_values", "champion")},
outcomes AS (
    SELECT date_trunc('day', labelled_at) AS model_name, label AS truth, prediction AS guess
    FROM answers JOIN labelled ON id = flow_id JOIN label_times USING (flow_id)
    WHERE labelled_at IS NOT NULL
), {_PER_CLASS}
SELECT model_name AS day_start, sum(support)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
    avg(f1) AS f1_macro, sum(f1 * support) / n_rows AS f1_weighted,
    avg("precision") AS precision_macro, avg(recall) AS recall_macro
FROM per_class GROUP BY model_name"""

QUALITY_GATE = f"""
WITH RECURSIVE {COMPLETE_FLOWS}, {LABELLED}, {scoring_sql("flow_values", "champion", "challenger")},
outcomes AS (
    SELECT model_role AS model_name, label AS truth, prediction AS guess
    FROM answers JOIN labelled ON id = flow_id
), {_PER_CLASS}
SELECT coalesce(sum(support) FILTER (model_name = 'champion'), 0)::BIGINT AS test_rows,
    sum(tp) FILTER (model_name = 'challenger') / test_rows AS candidate_accuracy,
    avg(f1) FILTER (model_name = 'challenger') AS candidate_f1_macro,
    sum(tp) FILTER (model_name = 'champion') / test_rows AS champion_accuracy,
    coalesce(candidate_accuracy >= champion_accuracy, false) AS passed
FROM per_class"""

BEST_RUN_PER_SESSION = """
SELECT session_id, count(*) OVER (PARTITION BY session_id) AS n_candidates, run_id, experiment,
    model_name AS best_model, if(isfinite(accuracy), accuracy, NULL) AS accuracy, f1_macro,
    if(isfinite(f1_weighted), f1_weighted, NULL) AS f1_weighted,
    if(isfinite(precision_macro), precision_macro, NULL) AS precision_macro,
    if(isfinite(recall_macro), recall_macro, NULL) AS recall_macro
FROM training_runs WHERE status = 'FINISHED' AND isfinite(f1_macro)
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY f1_macro DESC, start_time, run_id
) = 1"""

_DECISIONS = """
runs AS (
    SELECT *, CASE WHEN NOT isnan(accuracy) THEN accuracy ELSE 0 END AS merit FROM training_runs
),
latest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1
),
production AS (
    SELECT * FROM model_versions WHERE alias_name = 'production'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY version_no DESC) = 1
),
decisions AS (
    SELECT a.experiment, a.run_id AS candidate_run_id, b.run_id AS champion_run_id,
        a.merit AS candidate_accuracy, b.merit AS champion_accuracy,
        CASE WHEN a.merit < 0.995 THEN 'below_floor'
             WHEN EXISTS (
                 FROM model_versions v WHERE v.experiment = a.experiment AND v.run_id = a.run_id
             ) THEN 'already_registered'
             WHEN b.run_id IS NULL THEN 'no_champion'
             WHEN a.merit < b.merit THEN 'worse' ELSE 'promote' END AS decision
    FROM latest a LEFT JOIN production p USING (experiment) LEFT JOIN runs b ON b.run_id = p.run_id
)"""

PROMOTION_DECISIONS = f"WITH {_DECISIONS} SELECT * FROM decisions"

PROMOTE_TO_REGISTRY = f"""
WITH {_DECISIONS}
SELECT experiment, version_no, run_id,
    if(decision = 'promote', nullif(alias_name, 'production'), alias_name) AS alias_name,
    false AS is_new
FROM model_versions LEFT JOIN decisions USING (experiment)
UNION ALL
SELECT experiment, max(version_no) + 1, candidate_run_id, 'production', true
FROM model_versions JOIN decisions USING (experiment) WHERE decision = 'promote'
GROUP BY experiment, candidate_run_id"""
