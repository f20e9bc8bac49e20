"""DuckDB reference SQL for the scoring queries."""

from stayscope.queries.common_sql import (
    BASELINE,
    COMPLETE,
    FEATURE_LIST,
    LATE,
    PREDICTION,
    PROBABILITY,
    WEIGHTS,
    scored,
    scored_as_deployed,
)

_SCORE_COLUMNS = f"{PREDICTION} AS prediction, {PROBABILITY} AS probability_churn"
_SCORED_CUSTOMERS = scored("customer_features")

CUSTOMER_SCORES = (
    f"SELECT customer_id, model_id, {_SCORE_COLUMNS} FROM {_SCORED_CUSTOMERS}"
)

RISK_BY_SEGMENT = f"""
SELECT coalesce(plan::VARCHAR, 'all') AS tariff_plan, coalesce(ages::VARCHAR, 'all') AS age_group,
    count(*) AS n_customers, count(*) FILTER (z > 0) AS n_predicted,
    coalesce(sum({PROBABILITY}), 0) AS expected_churners,
    coalesce(sum({PROBABILITY} * customer_value), 0) AS value_at_risk
FROM (SELECT tariff_plan AS plan, age_group AS ages, z, customer_value FROM {_SCORED_CUSTOMERS} WHERE z IS NOT NULL)
GROUP BY ROLLUP (plan, ages)"""

TOP_CUSTOMERS_BY_EXPECTED_LOSS = f"""
SELECT customer_id, tariff_plan, age_group,
    row_number() OVER (PARTITION BY tariff_plan, age_group ORDER BY value_at_risk DESC, customer_id)::INT AS risk_rank,
    probability_churn, value_at_risk
FROM (SELECT *, {_SCORE_COLUMNS}, probability_churn * customer_value AS value_at_risk FROM {_SCORED_CUSTOMERS} WHERE z IS NOT NULL)
QUALIFY risk_rank <= 100"""

_ATTRIBUTED = f"""{BASELINE},
attributed AS (
    SELECT customer_id, feature, x, weight * (x - mean) AS attribution
    FROM stored JOIN ranges USING (feature) JOIN {WEIGHTS} USING (feature))"""

ATTRIBUTIONS = (
    f"WITH {_ATTRIBUTED} SELECT customer_id, feature, attribution FROM attributed"
)

CHURN_REASONS = f"""
WITH {_ATTRIBUTED}
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY attribution DESC, ordinal)::INT AS reason_rank,
    feature, x AS feature_value, attribution
FROM attributed JOIN {FEATURE_LIST} USING (feature)
WHERE attribution > 0 AND customer_id IN (SELECT customer_id FROM {_SCORED_CUSTOMERS} WHERE z > 0)
QUALIFY reason_rank <= 3"""

_DISTINCT_TRAFFIC = "(SELECT DISTINCT * FROM traffic_log)"

TRAFFIC_AS_DEPLOYED = f"""
SELECT log_id, deployment_id, model_id, {_SCORE_COLUMNS} FROM {scored_as_deployed(_DISTINCT_TRAFFIC, "ts")}"""

LATEST_SCORES = f"""
SELECT customer_id, log_id, ts, {_SCORE_COLUMNS} FROM {scored("traffic_log")} WHERE customer_id IS NOT NULL AND {COMPLETE}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, log_id DESC) = 1"""

CLASS_FLIPS = f"""
SELECT log_id, customer_id, ts, lag(log_id) OVER history AS previous_log_id, {_SCORE_COLUMNS}
FROM {scored(_DISTINCT_TRAFFIC)} WHERE customer_id IS NOT NULL AND {COMPLETE} AND NOT {LATE}
WINDOW history AS (PARTITION BY customer_id ORDER BY ts, log_id)
QUALIFY (z > 0) <> lag(z > 0) OVER history"""
