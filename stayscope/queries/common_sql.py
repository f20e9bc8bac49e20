"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance."""

from stayscope.spec import CHURN

FEATURES = ", ".join(CHURN.names)
COLUMNS = ", ".join(CHURN.columns)
CODED = f"({', '.join(map(repr, CHURN.coded_names))})"

COMPLETE = (
    "("
    + " AND ".join(f"coalesce(isfinite({name}::DOUBLE), false)" for name in CHURN.names)
    + ")"
)
USABLE = f"({COMPLETE} AND coalesce(churn IN (0, 1), false))"

NEWEST_MODEL = "(SELECT * FROM churn_models ORDER BY model_id DESC LIMIT 1)"
MARGIN = (
    "(intercept + " + " + ".join(f"w_{name} * {name}" for name in CHURN.names) + ")"
)
PREDICTION = "(z > 0)::INT"
PROBABILITY = "(1 / (1 + exp(-z)))"


def day_of(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hour_of(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 3600e6)::BIGINT"


def is_sampled(key: str) -> str:
    return f"md5('42:' || {key}) < '1999999a'"


LATE = "(epoch_us(logged_at) - epoch_us(ts) > 3600000000)"


def scored(relation: str, models: str = NEWEST_MODEL) -> str:
    """Return a subquery that adds `model_id` and the margin `z`, which is null for rows with incomplete features."""
    return f"(SELECT r.*, model_id, CASE WHEN {COMPLETE} THEN {MARGIN} END AS z FROM {relation} r, {models} m)"


def deployment_at(timestamp_col: str) -> str:
    """Return a correlated subquery for the deployment ID active at `timestamp_col`. The outer alias must be `r`."""
    return f"""(SELECT deployment_id FROM model_deployments d WHERE d.endpoint = r.endpoint AND deployed_at <= r.{timestamp_col}
        ORDER BY deployed_at DESC, deployment_id DESC LIMIT 1)"""


def scored_as_deployed(relation: str, timestamp_col: str) -> str:
    return f"""(
    SELECT s.*, d.model_id, CASE WHEN {COMPLETE} THEN {MARGIN} END AS z
    FROM (SELECT r.*, {deployment_at(timestamp_col)} AS deployment_id FROM {relation} r) s
    LEFT JOIN model_deployments d USING (deployment_id) LEFT JOIN churn_models m ON m.model_id = d.model_id)"""


def unpivot_features(relation: str, id_cols: str) -> str:
    """Return a subquery with one row per input row and feature. The value `x` is null unless it is finite."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS feature, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM {relation}"
        for name in CHURN.names
    )
    return f"({' UNION ALL '.join(selects)})"


FEATURE_LIST = f"""(
    SELECT unnest({CHURN.names}) AS feature, unnest({CHURN.json_names}) AS json_name,
        unnest(range({len(CHURN.names)})) AS ordinal)"""

WEIGHTS = f"""(
    SELECT unnest({CHURN.names}) AS feature, unnest([{", ".join(f"w_{name}" for name in CHURN.names)}]) AS weight
    FROM {NEWEST_MODEL})"""

BIN = f"""CASE WHEN x IS NULL THEN 'missing' WHEN feature IN {CODED} THEN x::BIGINT::VARCHAR
    WHEN x < lo THEN '-1' WHEN x > hi THEN '10' WHEN lo = hi THEN '0'
    ELSE least(9, floor(10 * (x - lo) / (hi - lo)))::BIGINT::VARCHAR END"""

BASELINE = f"""
stored AS (FROM {unpivot_features("customer_features", "customer_id")}),
ranges AS (
    SELECT feature, min(x) AS lo, max(x) AS hi, avg(x) AS mean
    FROM {FEATURE_LIST} LEFT JOIN stored USING (feature) GROUP BY ALL),
stored_bins AS (SELECT feature, {BIN} AS bin, count(*) AS n FROM stored JOIN ranges USING (feature) GROUP BY ALL)"""


def histogram_distances(bin_counts: str, keys: str) -> str:
    """Return a subquery for `n_rows`, `n_other` and `distance`, given two histograms' bin counts `a` and `b`."""
    return f"""(
    SELECT {keys}, feature, sum(a)::BIGINT AS n_rows, sum(b)::BIGINT AS n_other,
        CASE WHEN sum(a) = 0 OR sum(b) = 0 THEN NULL WHEN feature IN {CODED} THEN max(abs(p - q))
        ELSE sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) / 2 ELSE 0 END
            + CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) / 2 ELSE 0 END) END AS distance
    FROM (
        SELECT *, a / nullif(sum(a) OVER side, 0) AS p, b / nullif(sum(b) OVER side, 0) AS q
        FROM (SELECT {keys}, feature, bin, sum(a) AS a, sum(b) AS b FROM {bin_counts} GROUP BY ALL)
        WINDOW side AS (PARTITION BY {keys}, feature))
    GROUP BY {keys}, feature)"""


def distances_from_baseline(bins: str, keys: str, baseline: str = "stored_bins") -> str:
    bin_counts = f"""(SELECT {keys}, feature, bin, n AS a, 0 AS b FROM {bins}
        UNION ALL SELECT {keys}, feature, bin, 0, n FROM (SELECT DISTINCT {keys} FROM {bins}), {baseline})"""
    return histogram_distances(bin_counts, keys)


def strict_json(text: str) -> str:
    """Return SQL that nulls out invalid JSON, including the trailing commas, NaN and Infinity that DuckDB accepts."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    nonstandard_pattern = r"(?i),\s*[\]}]|nan|inf"
    return f"CASE WHEN json_valid({text}) AND NOT regexp_matches({outside_strings}, '{nonstandard_pattern}') THEN {text} END"


def json_member(value: str, key: str) -> str:
    """Return SQL for the raw JSON value of the last occurrence of `key` in an object, or null if it is absent."""
    last_index = f"list_max(list_transform(json_keys({value}), lambda k, i: CASE WHEN k = {key} THEN i END))"
    return f"list_transform(json_extract({value}, '$.*'), lambda v: coalesce(v::VARCHAR, 'null'))[{last_index}]"


def elements(value: str) -> str:
    """Return SQL for an array's elements as raw JSON strings, or null if `value` is not an array."""
    raw_elements = f"list_transform(json_extract({value}, '$[*]'), lambda v: coalesce(v::VARCHAR, 'null'))"
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN {raw_elements} END"
