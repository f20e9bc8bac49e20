"""DuckDB reference SQL for the load-test response queries."""

from stayscope.queries.common_sql import (
    deployment_at,
    elements,
    hour_of,
    json_member,
    strict_json,
)

_FAILED = "(http_status IS NULL OR http_status NOT BETWEEN 200 AND 399)"


def _json_number(key: str) -> str:
    return f"try_cast({json_member('entry', repr(key))} AS DOUBLE)"


_CHECKED_RESPONSES = f"""
documents AS (SELECT *, {strict_json("body")} AS document FROM load_responses),
unwrapped AS (SELECT *, {json_member("document", "'predictions'")} AS wrapped FROM documents),
listed AS (SELECT * EXCLUDE (document, wrapped, body), {elements("wrapped")} AS entries FROM unwrapped),
judged AS (
    SELECT response_id, bool_and(coalesce({_json_number("prediction")} IN (0, 1), false)) AS classes,
        bool_and(coalesce({_json_number("probability_churn")} BETWEEN 0 AND 1, false)) AS probabilities
    FROM (SELECT response_id, unnest(entries) AS entry FROM listed) GROUP BY response_id),
checked AS (
    SELECT *, coalesce(http_status = 200, false) AS status_ok, entries IS NOT NULL AS has_predictions,
        has_predictions AND coalesce(classes, true) AS classes_ok,
        has_predictions AND coalesce(probabilities, true) AS probabilities_ok,
        status_ok AND classes_ok AND probabilities_ok AS passed
    FROM listed LEFT JOIN judged USING (response_id))"""

RESPONSE_CHECKS = f"""
WITH {_CHECKED_RESPONSES} SELECT response_id, status_ok, has_predictions, classes_ok, probabilities_ok, passed FROM checked"""

PASS_COUNTS = f"""
WITH {_CHECKED_RESPONSES}
SELECT run_id, check_name, count(*) FILTER (ok) AS n_passed, count(*) FILTER (NOT ok) AS n_failed,
    n_passed / count(*) AS pass_rate
FROM (
    SELECT run_id, unnest(['status_ok', 'has_predictions', 'classes_ok', 'probabilities_ok', 'all']) AS check_name,
        unnest([status_ok, has_predictions, classes_ok, probabilities_ok, passed]) AS ok
    FROM checked)
GROUP BY run_id, check_name"""

SLO_BY_RUN = f"""
WITH {_CHECKED_RESPONSES}
SELECT run_id, count(*) AS n_requests, count(*) FILTER (checked.passed) AS n_successes,
    n_requests - n_successes AS n_failures, count(*) FILTER ({_FAILED}) / n_requests AS error_rate,
    quantile_cont(duration_ms, 0.95) AS p95_ms, error_rate < 0.01 AS error_rate_ok,
    coalesce(p95_ms < 2000, false) AS latency_ok, n_successes > 10 AS successes_ok,
    error_rate_ok AND latency_ok AND successes_ok AS passed
FROM checked GROUP BY run_id"""

SLO_BY_DEPLOYMENT = f"""
WITH {_CHECKED_RESPONSES},
served AS (SELECT r.* EXCLUDE (endpoint), {deployment_at("sent_at")} AS deployment_id FROM checked r)
SELECT deployment_id, endpoint, model_id, count(response_id) AS n_requests,
    count(*) FILTER (served.passed) AS n_successes,
    count(response_id) FILTER ({_FAILED}) / nullif(n_requests, 0) AS error_rate,
    quantile_cont(duration_ms, 0.95) AS p95_ms,
    coalesce(error_rate < 0.01 AND p95_ms < 2000 AND n_successes > 10, false) AS passed
FROM model_deployments LEFT JOIN served USING (deployment_id) GROUP BY deployment_id, endpoint, model_id"""

_HOURLY_STATS = f"""
hours AS (
    SELECT endpoint, {hour_of("sent_at")} AS hour, count(*) AS n_requests, count(*) FILTER ({_FAILED}) AS n_failed,
        quantile_cont(duration_ms, 0.95) AS p95_ms
    FROM load_responses GROUP BY 1, 2)"""

HOURLY_ERROR_RATE = f"""
WITH {_HOURLY_STATS}
SELECT endpoint, to_timestamp(hour * 3600) AS hour_start, n_requests, n_failed, n_failed / n_requests AS error_rate,
    (SELECT sum(n_failed) / sum(n_requests) FROM hours e
        WHERE e.endpoint = h.endpoint AND e.hour BETWEEN h.hour - 23 AND h.hour) AS error_rate_24h
FROM hours h"""

BREACH_EPISODES = f"""
WITH {_HOURLY_STATS},
breaches AS (
    SELECT *, coalesce(lag(hour) OVER (PARTITION BY endpoint ORDER BY hour) < hour - 1, true)::INT AS starts
    FROM hours WHERE 100 * n_failed >= n_requests OR p95_ms >= 2000)
SELECT endpoint, to_timestamp(min(hour) * 3600) AS started_at, to_timestamp((max(hour) + 1) * 3600) AS ended_at,
    count(*)::INT AS n_hours, sum(n_requests)::BIGINT AS n_requests, sum(n_failed)::BIGINT AS n_failed,
    max(p95_ms) AS worst_p95_ms
FROM (SELECT *, sum(starts) OVER (PARTITION BY endpoint ORDER BY hour) AS episode FROM breaches)
GROUP BY endpoint, episode"""

LATENCY_PERCENTILES = """
SELECT endpoint, count(duration_ms) AS n_timed, min(duration_ms) AS min_ms, avg(duration_ms) AS mean_ms,
    quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.9) AS p90_ms,
    quantile_cont(duration_ms, 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM load_responses GROUP BY ROLLUP (endpoint)"""

SERVICE_BY_LOAD = f"""
WITH spans AS (
    SELECT *, epoch_us(sent_at)::HUGEINT AS sent, sent + floor(duration_ms * 1000 + 0.5)::HUGEINT AS answered
    FROM load_responses WHERE duration_ms IS NOT NULL),
others AS (
    SELECT r.response_id, count(*) FILTER (o.endpoint = r.endpoint AND o.response_id <> r.response_id) AS n_open
    FROM spans r JOIN spans o ON o.sent <= r.sent AND r.sent < o.answered GROUP BY ALL)
SELECT endpoint, 1 + coalesce(n_open, 0) AS in_flight, count(*) AS n_requests,
    count(*) FILTER ({_FAILED}) / n_requests AS error_rate, quantile_cont(duration_ms, 0.95) AS p95_ms,
    error_rate < 0.01 AND p95_ms < 2000 AS within_limits
FROM spans LEFT JOIN others USING (response_id) GROUP BY 1, 2"""
