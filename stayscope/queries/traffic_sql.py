"""DuckDB reference SQL for the exact traffic log queries."""

from stayscope.queries.common_sql import (
    COMPLETE,
    FEATURES,
    LATE,
    day_of,
    unpivot_features,
    is_sampled,
)

TRAFFIC_SAMPLE = f"SELECT log_id, ts, endpoint, customer_id FROM traffic_log WHERE {is_sampled('log_id')}"

DELIVERY_STATS = f"""
SELECT {day_of("ts")} AS day, endpoint, count(DISTINCT log_id) AS n_stored,
    count(DISTINCT log_id) FILTER ({LATE}) AS n_late, count(*) - n_stored AS n_copies,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM traffic_log GROUP BY 1, 2"""

CORRECTED_SUMMARIES = f"""
SELECT day, feature, count(x) FILTER (NOT late) AS n_on_time, count(x) FILTER (late) AS n_late,
    avg(x) FILTER (NOT late) AS mean_before, avg(x) AS mean_after, min(x) AS lo, max(x) AS hi
FROM {unpivot_features("(SELECT DISTINCT * FROM traffic_log)", f"{day_of('ts')} AS day, {LATE} AS late")}
GROUP BY day, feature"""

FREQUENT_INSTANCES = f"""
SELECT day, features, sum(n) OVER (PARTITION BY day)::BIGINT AS n_day, n AS n_estimate
FROM (
    SELECT {day_of("ts")} AS day, list_transform([{FEATURES}]::DOUBLE[], lambda x: x + 0) AS features, count(*) AS n
    FROM traffic_log WHERE {COMPLETE} GROUP BY 1, 2)
QUALIFY n >= 2 AND 50 * n >= n_day"""
