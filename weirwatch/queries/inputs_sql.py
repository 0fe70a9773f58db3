"""DuckDB common table expressions (CTEs) shared by the reference queries.

The SQL follows each definition as literally as possible, regardless of performance, so that it
checks the Spark jobs independently instead of mirroring their implementation.
"""


def trim_sql(expr: str) -> str:
    whitespace = r"[\s\x0b\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_complete_sql(array_expr: str, length: int) -> str:
    return f"len({array_expr}) = {length} AND len([x FOR x IN {array_expr} IF isfinite(x)]) = {length}"


LABELLED = f"""
labelled AS (
    SELECT * FROM (SELECT flow_id, {trim_sql("label")} AS label FROM flows) WHERE label <> ''
)"""

CELLS = """
raw_cells AS (
    FROM (SELECT flow_id, COLUMNS(* EXCLUDE (flow_id, capture, label))::DOUBLE FROM flows)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (flow_id))))
),
cells AS (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x FROM raw_cells)"""

COMPLETE_FLOWS = f"""{CELLS},
flow_values AS (
    SELECT flow_id AS id, feature_idx, x FROM cells JOIN model_features ON feature = column_name
    QUALIFY count(x) OVER (PARTITION BY flow_id) = 70
)"""

LIVE = f"""
live AS (SELECT DISTINCT * FROM live_flows WHERE {is_complete_sql("features", 70)}),
live_values AS (
    SELECT live_id AS id, unnest(range(70)) AS feature_idx, unnest(features) AS x FROM live
)"""


def scoring_sql(source_table: str, *roles: str) -> str:
    """Build recursive CTEs that traverse the models' trees for ``(id, feature_idx, x)`` rows."""
    return f"""
standardised AS MATERIALIZED (
    SELECT id, feature_idx, (x - mean) / scale AS z
    FROM {source_table} JOIN model_features USING (feature_idx)
),
walk AS (
    SELECT id, model_role, tree_no, node_no
    FROM (SELECT DISTINCT id FROM standardised), model_nodes
    WHERE node_no = 0 AND model_role IN {list(roles)}
    UNION ALL
    SELECT id, model_role, tree_no, CASE WHEN z < threshold THEN left_no ELSE right_no END
    FROM walk JOIN model_nodes USING (model_role, tree_no, node_no)
    JOIN standardised USING (id, feature_idx)
),
margins AS (
    SELECT id, model_role, class_idx, sum(leaf_value) AS margin,
        exp(margin - max(margin) OVER (PARTITION BY id, model_role)) AS weight
    FROM walk JOIN model_nodes USING (model_role, tree_no, node_no)
    GROUP BY id, model_role, class_idx
),
chances AS (
    SELECT *, weight / total AS p
    FROM margins JOIN model_classes USING (class_idx)
    JOIN (SELECT id, model_role, sum(weight ORDER BY class_idx) AS total FROM margins GROUP BY ALL)
        USING (id, model_role)
),
answers AS (
    SELECT id, model_role, class_idx, class_name AS prediction, p, round(p, 4) AS confidence,
        threat_level
    FROM chances
    QUALIFY row_number() OVER (PARTITION BY id, model_role ORDER BY margin DESC, class_idx) = 1
)"""
