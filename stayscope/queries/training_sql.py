"""DuckDB reference SQL for the training data preparation queries. Model fitting has no SQL equivalent."""

from stayscope.queries.common_sql import COMPLETE, FEATURES, USABLE
from stayscope.queries.ingest_sql import EXPORT_ROWS
from stayscope.spec import CHURN

COLUMN_SUMMARY = " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, {ordinal} AS ordinal, '{field.data_type}' AS data_type, count(*) AS n_rows,
    count(*) - count({field.name}) AS n_null,
    count(*) FILTER (NOT isfinite({field.name}::DOUBLE)) AS n_nan_or_infinite,
    count(DISTINCT {field.name} + 0) FILTER (isfinite({field.name}::DOUBLE)) AS n_distinct
FROM customer_features""" for ordinal, field in enumerate(CHURN.fields))

TRAINING_DATA_VALIDATION = f"""
SELECT count(*) AS n_rows, count(*) FILTER (NOT {COMPLETE}) AS n_incomplete,
    count(*) FILTER ({COMPLETE} AND NOT {USABLE}) AS n_bad_label,
    count(*) FILTER ({USABLE} AND churn = 0) AS n_stayed, count(*) FILTER ({USABLE} AND churn = 1) AS n_churned,
    n_stayed + n_churned - ceil((n_stayed + n_churned) / 5)::BIGINT AS n_train,
    n_stayed + n_churned - n_train AS n_validation,
    CASE WHEN n_rows = 0 THEN 'empty' WHEN n_stayed < 2 OR n_churned < 2 THEN 'class_too_small'
        WHEN n_train < 2 OR n_validation < 2 THEN 'split_too_small' ELSE 'ok' END AS verdict
FROM customer_features"""

FEATURE_VECTORS = f"""
SELECT customer_id, [{FEATURES}]::DOUBLE[] AS features, churn::DOUBLE AS label FROM customer_features WHERE {USABLE}"""

LABELLED_TRAFFIC = f"""
WITH {EXPORT_ROWS},
reports AS (
    SELECT customer_id, landed_at, churn FROM export_rows WHERE customer_id IS NOT NULL AND churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY file_id DESC, line_no DESC) = 1),
labelled AS (
    SELECT log_id, customer_id, ts, {COMPLETE} AS complete,
        arg_max(churn, landed_at) FILTER (landed_at <= ts) AS known_churn,
        max(landed_at) FILTER (landed_at <= ts) AS known_at,
        arg_min(churn, landed_at) FILTER (landed_at > ts) AS next_churn,
        min(landed_at) FILTER (landed_at > ts) AS next_at
    FROM traffic_log LEFT JOIN reports USING (customer_id) GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (complete), complete AND next_at IS NOT NULL
    AND row_number() OVER (PARTITION BY customer_id, next_at, complete ORDER BY ts DESC, log_id DESC) = 1 AS trainable
FROM labelled"""
