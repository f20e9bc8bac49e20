"""DuckDB reference SQL for the prediction request queries."""

from stayscope.queries.common_sql import (
    FEATURE_LIST,
    FEATURES,
    PREDICTION,
    PROBABILITY,
    day_of,
    elements,
    json_member,
    is_sampled,
    scored,
    scored_as_deployed,
    strict_json,
)
from stayscope.spec import CHURN

_ENVELOPES = f"""
documents AS (SELECT DISTINCT *, {strict_json("body")} AS document FROM predict_requests),
unwrapped AS (SELECT *, {json_member("document", "'instances'")} AS wrapped FROM documents),
envelopes AS (
    SELECT request_id, received_at, endpoint, caller, {elements("wrapped")} AS items, len(items)::INT AS n_instances,
        CASE WHEN document IS NULL THEN 'malformed_json' WHEN wrapped IS NULL THEN 'invalid_envelope'
            WHEN items IS NULL THEN 'invalid_instances' ELSE 'ok' END AS envelope
    FROM unwrapped),
items AS (
    SELECT request_id, caller, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS instance_no
    FROM envelopes)"""

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_VALIDATED_REQUESTS = f"""{_ENVELOPES},
given AS (SELECT request_id, instance_no, feature, {json_member("item", "json_name")} AS text FROM items, {FEATURE_LIST}),
cells AS (
    SELECT *, CASE WHEN text = 'true' THEN 1 WHEN text = 'false' THEN 0
        WHEN regexp_full_match(text, '{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}"') AND isfinite(try_cast(trim(text, '"') AS DOUBLE))
        THEN trim(text, '"')::DOUBLE END AS x
    FROM given),
by_feature AS (
    SELECT request_id, json_name, ordinal, count(text) = 0 AS missing,
        count(text) > 0 AND count(x) < count(*) AS invalid
    FROM (FROM envelopes, {FEATURE_LIST}) LEFT JOIN cells USING (request_id, feature)
    WHERE envelope = 'ok' GROUP BY request_id, json_name, ordinal),
faults AS (
    SELECT request_id, coalesce(list(json_name ORDER BY ordinal) FILTER (missing), []) AS missing_features,
        coalesce(list(json_name ORDER BY ordinal) FILTER (invalid), []) AS invalid_features
    FROM by_feature GROUP BY request_id),
checked AS (
    SELECT * EXCLUDE (items),
        CASE WHEN envelope <> 'ok' THEN envelope WHEN len(missing_features) > 0 THEN 'missing_feature'
            WHEN len(invalid_features) > 0 THEN 'invalid_value' END AS error_code,
        CASE WHEN error_code IS NULL THEN 200 WHEN error_code IN ('invalid_envelope', 'missing_feature') THEN 400
            ELSE 500 END AS http_status
    FROM envelopes LEFT JOIN faults USING (request_id)),
instances AS (
    SELECT request_id, instance_no, n_instances, received_at, endpoint,
        {", ".join(f"max(x) FILTER (feature = '{name}') AS {name}" for name in CHURN.names)}
    FROM cells JOIN checked USING (request_id) WHERE http_status = 200
    GROUP BY request_id, instance_no, n_instances, received_at, endpoint)"""

_SCORE_COLUMNS = f"{PREDICTION} AS prediction, {PROBABILITY} AS probability_churn"

ENVELOPE_VALIDATION = (
    f"WITH {_ENVELOPES} SELECT request_id, envelope, n_instances FROM envelopes"
)

FEATURE_ERRORS = f"""
WITH {_VALIDATED_REQUESTS}
SELECT request_id, missing_features, invalid_features,
    (SELECT count(DISTINCT instance_no) FROM cells c WHERE c.request_id = faults.request_id AND x IS NULL)::INT
        AS n_bad_instances
FROM faults WHERE len(missing_features) + len(invalid_features) > 0"""

ACCEPTED_INSTANCES = f"WITH {_VALIDATED_REQUESTS} SELECT request_id, instance_no, n_instances, {FEATURES} FROM instances"

PREDICTION_RESPONSES = f"""
WITH {_VALIDATED_REQUESTS},
answers AS (
    SELECT request_id,
        list({{'prediction': {PREDICTION}, 'probability_churn': {PROBABILITY}}} ORDER BY instance_no) AS predictions
    FROM {scored("instances")} GROUP BY request_id)
SELECT request_id, http_status, error_code, predictions FROM checked LEFT JOIN answers USING (request_id)"""

INSTANCES_AS_DEPLOYED = f"""
WITH {_VALIDATED_REQUESTS}
SELECT request_id, instance_no, model_id, {_SCORE_COLUMNS} FROM {scored_as_deployed("instances", "received_at")}"""

LOGGED_INSTANCES = f"""
WITH {_VALIDATED_REQUESTS}
SELECT request_id, instance_no, {day_of("received_at")} AS day, endpoint, [{FEATURES}] AS features, {_SCORE_COLUMNS}
FROM {scored("instances")} WHERE {is_sampled("request_id")}"""

ERRORS_BY_CALLER = f"""
WITH {_VALIDATED_REQUESTS}
SELECT caller, {day_of("received_at")} AS day, count(*) AS n_requests, count(*) FILTER (http_status = 200) AS n_200,
    count(*) FILTER (http_status = 400) AS n_400, count(*) FILTER (http_status = 500) AS n_500,
    coalesce(sum(checked.n_instances) FILTER (http_status = 200), 0)::BIGINT AS n_instances,
    (n_400 + n_500) / n_requests AS error_rate
FROM checked GROUP BY 1, 2"""

IGNORED_KEYS = f"""
WITH {_ENVELOPES},
keys AS (SELECT request_id, caller, unnest(list_distinct(json_keys(item))) AS instance_key FROM items)
SELECT instance_key, count(*) AS n_instances, count(DISTINCT request_id) AS n_requests,
    count(DISTINCT caller) AS n_callers,
    (SELECT json_name FROM {FEATURE_LIST}
        WHERE lower(replace(json_name, '_', '')) = lower(regexp_replace(instance_key, '[^A-Za-z0-9]', '', 'g')))
        AS near_feature
FROM keys WHERE NOT list_contains({CHURN.json_names}, instance_key) GROUP BY instance_key"""
