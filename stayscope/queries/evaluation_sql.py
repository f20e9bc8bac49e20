"""DuckDB reference SQL that defines the expected results of the evaluation queries."""

from stayscope.queries.common_sql import (
    COMPLETE,
    PREDICTION,
    PROBABILITY,
    USABLE,
    day_of,
    scored,
    scored_as_deployed,
)

_LABELLED = f"(FROM customer_features WHERE {USABLE})"
_SCORED_BY_NEWEST = scored(_LABELLED)
_SCORED_BY_ALL_MODELS = scored(_LABELLED, "churn_models")

ACCURACY_BY_MODEL = f"""
SELECT model_id, count(z) AS n_rows, count(*) FILTER ({PREDICTION} = churn) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy,
    greatest(count(*) FILTER (churn = 0), count(*) FILTER (churn = 1)) / nullif(n_rows, 0) AS majority_accuracy
FROM churn_models LEFT JOIN {_SCORED_BY_ALL_MODELS} USING (model_id) GROUP BY model_id"""

AUC_BY_MODEL = f"""
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id ORDER BY z) + (count(*) OVER (PARTITION BY model_id, z) - 1) / 2 AS mid_rank,
        (1 - 2 * churn) * z AS miss
    FROM {_SCORED_BY_ALL_MODELS})
SELECT model_id, count(*) FILTER (churn = 1) AS n_churned, count(*) FILTER (churn = 0) AS n_stayed,
    (sum(mid_rank * churn) - n_churned * (n_churned + 1) / 2) / nullif(n_churned * n_stayed, 0) AS auc,
    avg(CASE WHEN miss > 40 THEN miss ELSE ln(1 + exp(miss)) END) AS log_loss
FROM churn_models LEFT JOIN ranked USING (model_id) GROUP BY model_id"""

CALIBRATION = f"""
SELECT model_id, least(9, floor(10 * {PROBABILITY}))::INT AS bin, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned,
    avg({PROBABILITY}) AS mean_probability, n_churned / n_rows AS churn_rate
FROM {_SCORED_BY_ALL_MODELS} GROUP BY 1, 2"""

CONFUSION_BY_SEGMENT = f"""
SELECT coalesce(plan::VARCHAR, 'all') AS tariff_plan, coalesce(ages::VARCHAR, 'all') AS age_group,
    count(*) FILTER (z > 0 AND churn = 1) AS tp, count(*) FILTER (z > 0 AND churn = 0) AS fp,
    count(*) FILTER (z <= 0 AND churn = 1) AS fn, count(*) FILTER (z <= 0 AND churn = 0) AS tn,
    (tp + tn) / nullif(count(*), 0) AS accuracy, tp / nullif(tp + fp, 0) AS churn_precision,
    tp / nullif(tp + fn, 0) AS churn_recall
FROM (SELECT tariff_plan AS plan, age_group AS ages, z, churn FROM {_SCORED_BY_NEWEST}) GROUP BY CUBE (plan, ages)"""

CUTOFF_SWEEP = f"""
SELECT cutoff_pct::INT AS cutoff_pct, count(*) FILTER ({PROBABILITY} > cutoff_pct / 100) AS n_flagged,
    count(*) FILTER ({PROBABILITY} > cutoff_pct / 100 AND churn = 1) AS n_caught,
    n_caught / nullif(n_flagged, 0) AS churn_precision, n_caught / nullif(sum(churn), 0) AS churn_recall,
    2 * n_caught / nullif(n_flagged + coalesce(sum(churn), 0), 0) AS f1
FROM range(1, 100) cutoffs(cutoff_pct) LEFT JOIN {_SCORED_BY_NEWEST} ON true GROUP BY cutoffs.cutoff_pct"""

DECILE_LIFT = f"""
WITH deciles AS (
    SELECT decile, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned
    FROM (
        SELECT churn,
            (10 * (row_number() OVER (ORDER BY z DESC, customer_id) - 1) // count(*) OVER () + 1)::INT AS decile
        FROM {_SCORED_BY_NEWEST})
    GROUP BY decile)
SELECT *, n_churned / n_rows AS churn_rate,
    n_churned / n_rows / nullif(sum(n_churned) OVER () / sum(n_rows) OVER (), 0) AS lift,
    sum(n_churned) OVER (ORDER BY decile) / nullif(sum(n_churned) OVER (), 0) AS captured_share
FROM deciles"""

_PREVIOUS_MODEL = "(FROM churn_models ORDER BY model_id DESC LIMIT 1 OFFSET 1)"
_SCORED_BY_PREVIOUS = f"(SELECT * EXCLUDE (model_id, z), z AS old FROM {scored('traffic_log', _PREVIOUS_MODEL)})"

SHADOW_COMPARISON = f"""
SELECT {day_of("ts")} AS day, endpoint, count(*) AS n_rows, count(*) FILTER (old <= 0 AND z > 0) AS n_to_churn,
    count(*) FILTER (old > 0 AND z <= 0) AS n_to_stay, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (SELECT *, abs({PROBABILITY} - 1 / (1 + exp(-old))) AS gap FROM {scored(_SCORED_BY_PREVIOUS)} WHERE z IS NOT NULL)
GROUP BY 1, 2"""

_LATEST_PER_CUSTOMER_DAY = f"""(
    SELECT *, {day_of("ts")} AS day FROM traffic_log WHERE customer_id IS NOT NULL AND {COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY ts DESC, log_id DESC) = 1)"""

LIVE_ACCURACY = f"""
SELECT day, model_id, count(*) AS n_customers, sum(churn)::BIGINT AS n_churned, count(*) FILTER (z > 0) AS n_predicted,
    count(*) FILTER ({PREDICTION} = churn) AS n_correct, n_correct / n_customers AS accuracy
FROM {scored_as_deployed(_LATEST_PER_CUSTOMER_DAY, "ts")}
JOIN (SELECT customer_id, churn FROM customer_features) USING (customer_id)
WHERE z IS NOT NULL AND churn IN (0, 1) GROUP BY day, model_id"""
