"""DuckDB reference SQL that defines the expected results of the baseline and drift queries."""

from stayscope.queries.common_sql import (
    BASELINE,
    BIN,
    CODED,
    FEATURE_LIST,
    LATE,
    PROBABILITY,
    WEIGHTS,
    day_of,
    deployment_at,
    histogram_distances,
    distances_from_baseline,
    unpivot_features,
    is_sampled,
    scored,
)
from stayscope.spec import CHURN

_SAMPLE = f"(SELECT DISTINCT * FROM traffic_log WHERE {is_sampled('log_id')})"
_ON_TIME_SAMPLE = f"(FROM {_SAMPLE} WHERE NOT {LATE})"
_IMPORTANCE = "avg(abs(weight * (x - mean)))"


def _served_ctes(traffic: str = "traffic_log") -> str:
    return f"""{BASELINE},
served AS (
    SELECT *, {BIN} AS bin
    FROM {unpivot_features(traffic, f"{day_of('ts')} AS day, endpoint, customer_id")} JOIN ranges USING (feature)),
day_bins AS (SELECT day, feature, bin, count(*) AS n FROM served GROUP BY ALL),
day_importance AS (
    SELECT day, feature, count(*) AS n_rows, {_IMPORTANCE} AS importance
    FROM served JOIN {WEIGHTS} USING (feature) GROUP BY ALL),
stored_importance AS (
    SELECT feature, {_IMPORTANCE} AS baseline_importance
    FROM stored JOIN ranges USING (feature) JOIN {WEIGHTS} USING (feature) GROUP BY ALL)"""


_SKEW = f"SELECT day, feature, n_rows, distance FROM {distances_from_baseline('day_bins', 'day')}"

_DAY_PAIRS = """(
    SELECT day, feature, bin, n AS a, 0 AS b FROM day_bins
    UNION ALL SELECT day + 1, feature, bin, 0, n FROM day_bins)"""
_DRIFT = f"""
SELECT day, feature, n_rows, n_other AS n_previous, distance FROM {histogram_distances(_DAY_PAIRS, "day")}
WHERE n_rows > 0 AND n_other > 0"""

_ATTRIBUTION_SKEW = """
SELECT day, feature, n_rows, importance, baseline_importance, abs(importance - baseline_importance) AS difference
FROM day_importance LEFT JOIN stored_importance USING (feature)"""

_ATTRIBUTION_DRIFT = """
SELECT d.day, d.feature, d.n_rows, d.importance, p.importance AS previous_importance,
    abs(d.importance - p.importance) AS difference
FROM day_importance d JOIN day_importance p ON p.feature = d.feature AND p.day = d.day - 1"""

FEATURE_SKEW = f"WITH {_served_ctes()} {_SKEW}"
FEATURE_DRIFT = f"WITH {_served_ctes()} {_DRIFT}"
ATTRIBUTION_SKEW = f"WITH {_served_ctes()} {_ATTRIBUTION_SKEW}"
ATTRIBUTION_DRIFT = f"WITH {_served_ctes()} {_ATTRIBUTION_DRIFT}"

_METRICS_WITH_ALERTS = f"""
metrics AS (
    SELECT day, feature, 'feature_skew' AS metric, n_rows, distance AS value FROM ({_SKEW})
    UNION ALL SELECT day, feature, 'feature_drift', n_rows, distance FROM ({_DRIFT})
    UNION ALL SELECT day, feature, 'attribution_skew', n_rows, difference FROM ({_ATTRIBUTION_SKEW})
    UNION ALL SELECT day, feature, 'attribution_drift', n_rows, difference FROM ({_ATTRIBUTION_DRIFT}))
SELECT day, feature, metric, n_rows, value, coalesce(t.threshold, 0.1) AS threshold,
    coalesce(value - coalesce(t.threshold, 0.1) > 1e-9, false) AS alert
FROM metrics LEFT JOIN alert_thresholds t USING (metric, feature)"""

DAILY_METRICS = f"WITH {_served_ctes(_SAMPLE)}, {_METRICS_WITH_ALERTS}"
ON_TIME_METRICS = f"WITH {_served_ctes(_ON_TIME_SAMPLE)}, {_METRICS_WITH_ALERTS}"

SAMPLE_SUMMARIES = f"""
WITH {_served_ctes(_ON_TIME_SAMPLE)}
SELECT day, feature, bin, count(*) AS n_rows, coalesce(sum(abs(weight * (x - mean))), 0) AS attribution_sum
FROM served JOIN {WEIGHTS} USING (feature) GROUP BY ALL"""

BASELINE_PROFILE = f"""
WITH {BASELINE}
SELECT feature, feature IN {CODED} AS coded, count(x) AS n_finite, count(customer_id) - count(x) AS n_missing,
    min(x) AS lo, max(x) AS hi, avg(x) AS mean, avg(abs(weight * (x - ranges.mean))) AS importance
FROM {WEIGHTS} LEFT JOIN stored USING (feature) LEFT JOIN ranges USING (feature) GROUP BY feature"""

BASELINE_HISTOGRAMS = f"""
WITH {BASELINE}
SELECT feature, bin, n AS n_rows, n / (SELECT count(*) FROM customer_features) AS share FROM stored_bins"""

ALERT_EPISODES = f"""
WITH {_served_ctes()},
alerts AS (
    SELECT *, coalesce(lag(day) OVER (PARTITION BY feature ORDER BY day) < day - 1, true)::INT AS starts
    FROM ({_SKEW}) LEFT JOIN (FROM alert_thresholds WHERE metric = 'feature_skew') USING (feature)
    WHERE distance - coalesce(threshold, 0.1) > 1e-9)
SELECT feature, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, max(distance) AS peak_distance,
    max(day) = (SELECT max(day) FROM served) AS ongoing
FROM (SELECT *, sum(starts) OVER (PARTITION BY feature ORDER BY day) AS episode FROM alerts)
GROUP BY feature, episode"""

_ENDPOINT_PAIRS = """(
    SELECT e.day, e.endpoint, feature, bin,
        if(b.endpoint = e.endpoint, n, 0) AS a, if(b.endpoint = e.endpoint, 0, n) AS b
    FROM (SELECT DISTINCT day, endpoint FROM served) e
    JOIN (SELECT day, endpoint, feature, bin, count(*) AS n FROM served GROUP BY ALL) b USING (day))"""

ENDPOINT_SKEW = f"""
WITH {_served_ctes()}
SELECT day, endpoint, feature, n_rows, n_other AS n_others, distance
FROM {histogram_distances(_ENDPOINT_PAIRS, "day, endpoint")}"""

VALUE_ANOMALIES = f"""
WITH {_served_ctes()}
SELECT day, endpoint, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
    count(*) FILTER (feature NOT IN {CODED} AND x < lo) AS n_below,
    count(*) FILTER (feature NOT IN {CODED} AND x > hi) AS n_above,
    count(x) FILTER (feature IN {CODED} AND known IS NULL) AS n_new_code
FROM served LEFT JOIN (SELECT DISTINCT feature, x, true AS known FROM stored) USING (feature, x) GROUP BY ALL"""

_SCORE_BIN = (
    f"'score' AS feature, least(9, floor(10 * {PROBABILITY})) AS bin, count(*) AS n"
)

SCORE_DRIFT = f"""
WITH served AS (SELECT {day_of("ts")} AS day, z FROM {scored("traffic_log")} WHERE z IS NOT NULL),
day_bins AS (SELECT day, {_SCORE_BIN} FROM served GROUP BY ALL),
stored_bins AS (SELECT {_SCORE_BIN} FROM {scored("customer_features")} WHERE z IS NOT NULL GROUP BY ALL)
SELECT day, count(*) AS n_rows, avg((z > 0)::INT) AS predicted_share, avg({PROBABILITY}) AS mean_probability, distance
FROM served JOIN {distances_from_baseline("day_bins", "day")} USING (day) GROUP BY day, distance"""

TRAINING_SERVING_DIFF = f"""
WITH {_served_ctes()}
SELECT day, feature, count(served.x - stored.x) AS n_pairs, count(*) FILTER (served.x = stored.x) AS n_equal,
    avg(served.x - stored.x) AS mean_gap, avg(abs(served.x - stored.x)) AS mean_abs_gap
FROM served JOIN stored USING (customer_id, feature) GROUP BY ALL"""

KS_DISTANCE = f"""
WITH {_served_ctes()},
days AS (SELECT DISTINCT day FROM served),
points AS (
    SELECT day, feature, x, sum(a) AS a, sum(b) AS b
    FROM (
        SELECT day, feature, x, count(*) AS a, 0 AS b FROM served GROUP BY day, feature, x
        UNION ALL SELECT day, feature, x, 0, n FROM days, (SELECT feature, x, count(*) AS n FROM stored GROUP BY ALL))
    WHERE x IS NOT NULL GROUP BY ALL),
curves AS (
    SELECT *, sum(a) OVER (side ORDER BY x) / nullif(sum(a) OVER side, 0)
        - sum(b) OVER (side ORDER BY x) / nullif(sum(b) OVER side, 0) AS gap
    FROM points WINDOW side AS (PARTITION BY day, feature))
SELECT day, feature, coalesce(sum(a), 0)::BIGINT AS n_values, coalesce(sum(b), 0)::BIGINT AS n_baseline,
    max(abs(gap)) AS ks_distance
FROM (FROM days, {FEATURE_LIST}) LEFT JOIN curves USING (day, feature)
WHERE feature NOT IN {CODED} GROUP BY day, feature"""

_DEPLOYED_DAY_PAIRS = """(
    SELECT deployment_id, day, feature, bin, n AS a, 0 AS b FROM bins
    UNION ALL SELECT deployment_id, day + 1, feature, bin, 0, n FROM bins)"""

DEPLOYMENT_METRICS = f"""
WITH {BASELINE},
placed AS MATERIALIZED (SELECT r.*, {deployment_at("ts")} AS deployment_id FROM (SELECT DISTINCT * FROM traffic_log) r),
served AS (
    SELECT *, {BIN} AS bin FROM {unpivot_features("placed", f"{day_of('ts')} AS day, deployment_id")}
    JOIN ranges USING (feature) JOIN model_deployments USING (deployment_id)),
bins AS (SELECT deployment_id, day, feature, bin, count(*) AS n FROM served GROUP BY ALL),
weights AS (
    SELECT model_id, unnest({CHURN.names}) AS feature,
        unnest([{", ".join(f"w_{name}" for name in CHURN.names)}]) AS weight
    FROM churn_models),
importances AS (
    SELECT deployment_id, model_id, day, feature, count(*) AS n_rows, {_IMPORTANCE} AS importance
    FROM served LEFT JOIN weights USING (model_id, feature) GROUP BY ALL),
stored_importances AS (
    SELECT model_id, feature, {_IMPORTANCE} AS expected
    FROM stored JOIN ranges USING (feature) JOIN weights USING (feature) GROUP BY ALL),
metrics AS (
    SELECT deployment_id, day, feature, 'feature_skew' AS metric, n_rows, distance AS value
    FROM {distances_from_baseline("bins", "deployment_id, day")}
    UNION ALL SELECT deployment_id, day, feature, 'feature_drift', n_rows, distance
    FROM {histogram_distances(_DEPLOYED_DAY_PAIRS, "deployment_id, day")} WHERE n_rows > 0 AND n_other > 0
    UNION ALL SELECT deployment_id, day, feature, 'attribution_skew', n_rows, abs(importance - expected)
    FROM importances LEFT JOIN stored_importances USING (model_id, feature)
    UNION ALL SELECT deployment_id, d.day, feature, 'attribution_drift', d.n_rows, abs(d.importance - p.importance)
    FROM importances d JOIN importances p USING (deployment_id, feature) WHERE p.day = d.day - 1)
SELECT deployment_id, endpoint, model_id, day, feature, metric, n_rows, value, coalesce(t.threshold, 0.1) AS threshold,
    coalesce(value - coalesce(t.threshold, 0.1) > 1e-9, false) AS alert
FROM metrics JOIN model_deployments USING (deployment_id) LEFT JOIN alert_thresholds t USING (metric, feature)"""
