"""Validate, score and build JSON prediction requests.

A request is `{"instances": [{<JSON name>: <value>, ...}, ...]}`. A value is *valid* if it is a finite number,
a string containing exactly such a number, or a boolean. An invalid instance fails only its own request.
Validation and scoring are row-level operations, so they run unchanged on a stream and require no shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    lower,
    map_keys,
    posexplode,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from stayscope.functions.clock import utc_day
from stayscope.functions.features import finite_or_null_sql, is_complete
from stayscope.functions.json_limits import envelope_fields, feature_fields, key_fields
from stayscope.functions.json_text import (
    DOCUMENT_COLUMN,
    coerced_number,
    read_json,
    get_top_level_field,
)
from stayscope.functions.literals import array_literal, sql_array, sql_literal, sql_name
from stayscope.functions.once import with_column_once
from stayscope.functions.scoring import (
    margin_sql,
    model_margin_sql,
    predicted_class,
    probability,
)
from stayscope.model import Model
from stayscope.operators.ordering import with_rank
from stayscope.spec import CHURN, FeatureSpec

OK = "ok"

# HTTP status and message for each error code, in validation order.
ERRORS = {
    "malformed_json": (500, "The body is not valid JSON"),
    "invalid_envelope": (400, 'The body must be an object with the key "instances"'),
    "invalid_instances": (500, '"instances" must be an array'),
    "missing_feature": (400, "Features are missing"),
    "invalid_value": (500, "Not every instance gives a number for"),
}

RESPONSE_COLUMNS = ("http_status", "error_code", "faulty_features", "predictions")

_ENVELOPE_SCHEMA = "n_instances int, envelope string"
_FEATURES_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, vectors array<array<double>>, missing_features array<string>, invalid_features array<string>, "
    "n_bad_instances int"
)


def validate_envelope(requests: DataFrame) -> DataFrame:
    """Parse each `body` and add `envelope` ("ok" or an error code) and, for valid envelopes, `n_instances`."""
    return read_json(
        requests, "body", _ENVELOPE_SCHEMA, _with_envelope, envelope_fields
    )


def _with_envelope(parsed: DataFrame) -> DataFrame:
    # Cast the elements to boolean to count them without copying their contents.
    n_instances = array_size(get_top_level_field("instances", "array<boolean>"))
    envelope = (
        when(col("n_instances").isNotNull(), OK)
        .when(col(DOCUMENT_COLUMN).isNull(), "malformed_json")
        .when(get_top_level_field("instances", "variant").isNull(), "invalid_envelope")
        .otherwise("invalid_instances")
    )
    return parsed.withColumn("n_instances", n_instances).withColumn(
        "envelope", envelope
    )


def align_features(
    requests: DataFrame, spec: FeatureSpec = CHURN, any_size: bool = True
) -> DataFrame:
    """Validate the envelope and extract each instance's features by exact name, ignoring other keys.

    `vectors` holds each instance's values in model order. `missing_features` lists the JSON names absent from
    every instance, and `invalid_features` lists the remaining ones that lack a valid value in some instance.
    `n_bad_instances` counts the instances with a missing or invalid value. Setting `any_size=False` saves a scan,
    but is only safe for bodies known to be small, such as those from `build_requests`.
    """
    oversized_parser = (
        partial(feature_fields, names=spec.json_names) if any_size else None
    )
    return read_json(
        requests,
        "body",
        _FEATURES_SCHEMA,
        lambda parsed: _with_vectors(_with_envelope(parsed), spec),
        oversized_parser,
    )


def _with_vectors(validated: DataFrame, spec: FeatureSpec) -> DataFrame:
    def parse_instances(data_type: str, condition: Column) -> Column:
        schema = f"array<struct<{', '.join(f'{sql_name(name)}: {data_type}' for name in spec.json_names)}>>"
        return when(condition, get_top_level_field("instances", schema))

    def to_feature_vectors(instances_col: str, value_template: str) -> Column:
        values_sql = ", ".join(
            value_template.format(f"instance.{sql_name(name)}")
            for name in spec.json_names
        )
        return expr(f"transform({instances_col}, instance -> array({values_sql}))")

    # Nulls and infinities sort first or last, so checking both ends lets most requests skip per-feature validation.
    sorted_values = sort_array(flatten("vectors"))
    has_invalid_value = expr(
        f"{_is_invalid_sql('get(_sorted, 0)')} OR {_is_invalid_sql('try_element_at(_sorted, -1)')}"
    )
    # A plain cast is too lenient with strings and hides why a value is null, so it is only the fast path for
    # requests with no strings or invalid values. All others are parsed from the JSON text of each value.
    has_no_string = regexp_instr("body", lit(r':\s*+"')) == 0
    vectors_from_text = transform(
        "_texts", lambda texts: transform(texts, coerced_number)
    )
    vectorized = (
        validated.withColumn("vectors", parse_instances("double", has_no_string))
        .withColumn("vectors", to_feature_vectors("vectors", "{}"))
        .withColumn("_sorted", sorted_values)
        .withColumn("_texts", parse_instances("variant", has_invalid_value))
        .withColumn("_texts", to_feature_vectors("_texts", "to_json({})"))
        .withColumn("vectors", coalesce(vectors_from_text, "vectors"))
        .withColumn(
            "_sorted",
            when(col("_texts").isNull(), col("_sorted")).otherwise(sorted_values),
        )
    )
    aligned = struct(
        "vectors", when(has_invalid_value, _feature_errors(spec)).alias("faults")
    )
    return (
        with_column_once(vectorized, "_aligned", aligned)
        .drop(DOCUMENT_COLUMN, "_texts", "vectors", "_sorted")
        .selectExpr(
            "*",
            "_aligned.vectors",
            "coalesce(_aligned.faults.missing, array()) AS missing_features",
            "coalesce(_aligned.faults.invalid, array()) AS invalid_features",
            "coalesce(_aligned.faults.n_bad, 0) AS n_bad_instances",
        )
        .drop("_aligned")
    )


def _is_invalid_sql(value: str) -> str:
    return f"{finite_or_null_sql(value)} IS NULL"


def _feature_errors(spec: FeatureSpec) -> Column:
    """Find a request's missing and invalid features. An entry in `_texts` is null only if its key is absent."""
    names_sql = sql_array(spec.json_names)
    is_present = "exists(_texts, row -> row[place] IS NOT NULL)"
    has_invalid_value = f"exists(vectors, row -> {_is_invalid_sql('row[place]')})"
    return struct(
        expr(f"filter({names_sql}, (name, place) -> NOT {is_present})").alias(
            "missing"
        ),
        expr(
            f"filter({names_sql}, (name, place) -> {is_present} AND {has_invalid_value})"
        ).alias("invalid"),
        expr(
            f"array_size(filter(vectors, row -> exists(row, value -> {_is_invalid_sql('value')})))"
        ).alias("n_bad"),
    )


def with_error_status(aligned: DataFrame) -> DataFrame:
    """Add `http_status` and, for rejected requests, `error_code` and the `faulty_features` that caused it."""
    error_code = (
        when(col("envelope") != OK, col("envelope"))
        .when(size("missing_features") > 0, "missing_feature")
        .when(col("n_bad_instances") > 0, "invalid_value")
    )
    status_cases = " ".join(
        f"WHEN '{code}' THEN {status}" for code, (status, _) in ERRORS.items()
    )
    return with_column_once(aligned, "error_code", error_code).selectExpr(
        "*",
        f"CASE error_code {status_cases} ELSE 200 END AS http_status",
        "CASE error_code WHEN 'missing_feature' THEN missing_features WHEN 'invalid_value' THEN invalid_features END"
        " AS faulty_features",
    )


def validate_requests(
    requests: DataFrame, spec: FeatureSpec = CHURN, any_size: bool = True
) -> DataFrame:
    """Run all validation checks on each row's JSON `body`, preserving the other columns."""
    return with_error_status(align_features(requests, spec, any_size))


def predict_requests(
    validated: DataFrame, model: Model | str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Add `predictions`: the class and probability of each instance in request order, or null if rejected.

    `model` may also be the name of a column holding per-request weights and intercept.
    """
    if isinstance(model, str):
        indices = range(len(spec.features) + 1)
        margin_expr = margin_sql(
            [f"{model}[{i}]" for i in indices], [f"row[{i}]" for i in indices[:-1]]
        )
    else:
        margin_expr = model_margin_sql(
            model, [f"row[{i}]" for i in range(len(model.features))]
        )
    predictions = transform(
        expr(f"transform(vectors, row -> {margin_expr})"),
        lambda z: struct(
            predicted_class(z).alias("prediction"),
            probability(z).alias("probability_churn"),
        ),
    )
    return validated.withColumn(
        "predictions", when(col("error_code").isNull(), predictions)
    )


def error_message() -> Column:
    """Return a validated request's error message, listing any offending features, or null if it was accepted."""
    message_cases = " ".join(
        f"WHEN '{code}' THEN {sql_literal(message)}"
        for code, (_, message) in ERRORS.items()
    )
    return expr(
        f"CASE error_code {message_cases} END || coalesce(': ' || array_join(faulty_features, ', '), '')"
    )


def build_responses(scored: DataFrame) -> DataFrame:
    """Add the JSON `response`: an object with either `predictions` or an `error`."""
    payload = struct("predictions", error_message().alias("error"))
    return scored.withColumn("response", to_json(payload, {"ignoreNullFields": "true"}))


def explode_instances(
    validated: DataFrame, keep_cols: Sequence[str], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Explode accepted requests into one row per instance, with `instance_no`, `n_instances` and the features."""
    accepted = validated.filter("error_code IS NULL")
    instances = accepted.select(
        *keep_cols, "n_instances", posexplode("vectors").alias("instance_no", "row")
    )
    features = [f"row[{i}] AS {name}" for i, name in enumerate(spec.names)]
    return instances.selectExpr(*keep_cols, "instance_no", "n_instances", *features)


def errors_by_caller(requests: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Count distinct requests by HTTP status for each caller and day."""
    return (
        validate_requests(requests, spec)
        .select(
            "request_id",
            "caller",
            utc_day("received_at").alias("day"),
            "http_status",
            "n_instances",
        )
        .distinct()
        .groupBy("caller", "day")
        .agg(
            count("*").alias("n_requests"),
            *(
                count_if(col("http_status") == status).alias(f"n_{status}")
                for status in (200, 400, 500)
            ),
            expr("sum(if(http_status = 200, n_instances, 0))").alias("n_instances"),
        )
        .withColumn("error_rate", expr("(n_400 + n_500) / n_requests"))
    )


def find_ignored_keys(requests: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return the instance keys that scoring ignores, with usage counts and the likely intended feature."""

    def normalize_key(key: Column) -> Column:
        return lower(regexp_replace(key, "[^A-Za-z0-9]", ""))

    feature_names = array_literal(spec.json_names)
    keys = transform(
        get_top_level_field("instances", "array<map<string, variant>>"), map_keys
    )
    schema = "instance_keys array<array<string>>"
    unknown_key = explode(array_except("keys", feature_names)).alias("instance_key")
    return (
        read_json(
            requests,
            "body",
            schema,
            lambda parsed: parsed.withColumn("instance_keys", keys),
            key_fields,
        )
        .select(
            "request_id",
            "caller",
            posexplode("instance_keys").alias("instance_no", "keys"),
        )
        .select("request_id", "caller", "instance_no", unknown_key)
        .distinct()
        .groupBy("instance_key")
        .agg(
            count("*").alias("n_instances"),
            count_distinct("request_id").alias("n_requests"),
            count_distinct("caller").alias("n_callers"),
        )
        .withColumn(
            "near_feature",
            get(
                F.filter(
                    feature_names,
                    lambda name: normalize_key(name)
                    == normalize_key(col("instance_key")),
                ),
                0,
            ),
        )
    )


def _instance_struct(spec: FeatureSpec) -> Column:
    values = (
        f"{finite_or_null_sql(field.name)} AS {sql_name(field.json_name)}"
        for field in spec.features
    )
    return expr(f"struct({', '.join(values)})")


def _request_body(instances: Column) -> Column:
    return to_json(struct(instances.alias("instances")), {"ignoreNullFields": "false"})


def build_requests(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Add a single-instance request `body` to each row. Non-finite values are serialized as null."""
    return df.withColumn("body", _request_body(array(_instance_struct(spec))))


def build_batched_requests(
    df: DataFrame,
    group_col: str = "tariff_plan",
    batch_size: int = 100,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Batch each group's complete rows, in key order, into requests of up to `batch_size` instances."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one instance, not {batch_size}")
    instances = df.filter(is_complete(spec)).select(
        group_col, spec.key, _instance_struct(spec).alias("instance")
    )
    return (
        with_rank(instances, [group_col], [spec.key])
        .groupBy(group_col, expr(f"(rank - 1) div {int(batch_size)}").alias("batch_no"))
        .agg(sort_array(collect_list(struct(spec.key, "instance"))).alias("members"))
        .select(
            group_col,
            "batch_no",
            size("members").alias("n_instances"),
            col(f"members.{spec.key}").alias(f"{spec.key}s"),
            _request_body(col("members.instance")).alias("body"),
        )
    )
