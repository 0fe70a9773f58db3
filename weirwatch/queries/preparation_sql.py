"""DuckDB reference SQL for the queries in `weirwatch.queries.preparation`."""

from weirwatch.queries.inputs_sql import CELLS, COMPLETE_FLOWS, LABELLED, LIVE

_BY_COLUMN = """(
    SELECT column_name, column_type FROM (DESCRIBE flows)
    WHERE column_name NOT IN ('flow_id', 'capture', 'label')
) LEFT JOIN cells USING (column_name)"""

COLUMN_DROP_DECISIONS = f"""
WITH {CELLS}
SELECT column_name, count(flow_id) - count(x) AS n_missing,
    n_missing / nullif(count(flow_id), 0) AS missing_share,
    min(x) AS min_value, max(x) AS max_value,
    CASE WHEN 2 * n_missing > count(flow_id) THEN 'drop_missing'
         WHEN count(DISTINCT x) < 2 THEN 'drop_constant' ELSE 'keep' END AS decision
FROM {_BY_COLUMN} GROUP BY column_name"""

COLUMN_MEDIANS = f"""
WITH {CELLS}
SELECT column_name, count(x) AS n_values, median(x) AS median_value
FROM {_BY_COLUMN} GROUP BY column_name"""

CLEAN_FLOWS = f"""
WITH {CELLS}, {LABELLED},
places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE flows)),
kept AS (
    SELECT column_name, median(x) AS fill FROM cells GROUP BY column_name
    HAVING 2 * count(x) >= count(*) AND count(DISTINCT x) > 1
)
SELECT flow_id, list(coalesce(x, fill) ORDER BY place) AS features,
    (count(*) - count(x))::INT AS n_filled, label
FROM cells JOIN kept USING (column_name) JOIN places USING (column_name)
LEFT JOIN labelled USING (flow_id)
GROUP BY flow_id, label"""

NUMERIC_DOWNCAST_PLAN = f"""
WITH {CELLS}
SELECT column_name, lower(column_type) AS source_type, min(x) AS min_value, max(x) AS max_value,
    CASE WHEN column_type = 'DOUBLE' THEN
            CASE WHEN max(abs(x - coalesce(try_cast(x AS FLOAT), 0)::DOUBLE)) > 0.0005
                 THEN 'double' ELSE 'float' END
         WHEN min(x) < -2147483648 OR max(x) > 2147483647 THEN 'bigint'
         WHEN min(x) < -32768 OR max(x) > 32767 THEN 'int'
         WHEN min(x) < -128 OR max(x) > 127 THEN 'smallint'
         ELSE 'tinyint' END AS target_type
FROM {_BY_COLUMN} GROUP BY column_name, column_type"""

DATASET_PROFILE = f"""
WITH {CELLS}, {LABELLED},
per_flow AS (
    SELECT flow_id, count(x) < count(*) AS incomplete, count(*) FILTER (isinf(raw)) AS infinite
    FROM cells GROUP BY flow_id
)
SELECT grouping(capture) = 1 AS is_total, coalesce(capture, '') AS capture, count(*) AS n_rows,
    count(l.label) AS labelled_rows, count(DISTINCT l.label) AS n_classes,
    count(*) FILTER (incomplete) AS incomplete_rows,
    coalesce(sum(infinite), 0)::BIGINT AS infinite_cells
FROM flows JOIN per_flow USING (flow_id) LEFT JOIN labelled l USING (flow_id)
GROUP BY ROLLUP (capture)"""

CLASS_DISTRIBUTION = f"""
WITH {LABELLED}
SELECT label, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
    row_number() OVER (ORDER BY n_rows DESC, label)::INT AS size_rank
FROM labelled GROUP BY label"""

ENCODE_LABELS = f"""
WITH {LABELLED}
SELECT flow_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS class_idx FROM labelled"""

CLASS_CATALOGUE = f"""
WITH {LABELLED}
SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_idx,
    coalesce(threat_level, 'HIGH') AS threat_level, (count(*) OVER ())::INT AS n_classes
FROM (SELECT DISTINCT label AS class_name FROM labelled)
LEFT JOIN model_classes USING (class_name)"""

RESAMPLING_PLAN = f"""
WITH {LABELLED}
SELECT label, count(*) AS n_rows, least(n_rows, 100000) AS kept_rows,
    n_rows - kept_rows AS dropped_rows, 100000 - kept_rows AS synthetic_rows
FROM labelled GROUP BY label"""

_SCALER = f"""{COMPLETE_FLOWS},
scaler AS (
    SELECT feature_idx, feature, count(x) AS n_rows, avg(x) AS mean,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM model_features LEFT JOIN flow_values USING (feature_idx) GROUP BY feature_idx, feature
)"""

SCALER_FIT = f"WITH {_SCALER} SELECT * FROM scaler"

STANDARDISE_LIVE_FLOWS = f"""
WITH {_SCALER}, {LIVE}
SELECT id AS live_id, list((x - mean) / scale ORDER BY feature_idx) AS scaled
FROM live_values JOIN scaler USING (feature_idx) WHERE n_rows > 0 GROUP BY id"""
