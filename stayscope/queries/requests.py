"""Queries that validate, score and build JSON prediction requests.

A request may be delivered more than once. Deduplication runs on the results to avoid shuffling request bodies.
"""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import requests
from stayscope.operators.scoring import score_as_deployed
from stayscope.plans import serving
from stayscope.queries.inputs import get_input_paths, read_input_tables
from stayscope.sources.storage import make_unique_path
from stayscope.sources.tables import (
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    MODEL_DEPLOYMENTS,
    PREDICT_REQUESTS,
    repartition_small_scan,
)
from stayscope.streaming.requests import (
    instance_log,
    log_requests,
    response_log,
    score_stream,
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(PREDICT_REQUESTS.read_from(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored request, returning a prediction per instance or a single request-level error."""
    requests_path, registry_path = get_input_paths(
        data_dir, PREDICT_REQUESTS, CHURN_MODELS
    )
    return serving.answer_requests(
        spark, requests_path, registry_path, make_unique_path(spark, "answers")
    ).drop("response")


def answer_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream and return one response per request."""
    output_path = make_unique_path(spark, "responses")
    score_stream(
        spark, *get_input_paths(data_dir, PREDICT_REQUESTS, CHURN_MODELS), output_path
    ).awaitTermination()
    return response_log(spark, output_path).read().drop("day", "error_code")


def request_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's envelope and count its instances."""
    validated_df = requests.validate_envelope(_read_requests(spark, data_dir))
    return validated_df.select("request_id", "envelope", "n_instances").distinct()


def request_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and invalid features of each request that fails feature validation."""
    rejected_df = requests.validate_requests(_read_requests(spark, data_dir)).filter(
        "faulty_features IS NOT NULL"
    )
    return rejected_df.select(
        "request_id", "missing_features", "invalid_features", "n_bad_instances"
    ).distinct()


def request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted requests to one row per instance, with the features in model order."""
    return requests.explode_instances(
        requests.validate_requests(_read_requests(spark, data_dir)), ["request_id"]
    ).distinct()


def score_request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted instance with the model deployed to its endpoint when the request was received."""
    validated_df = requests.validate_requests(_read_requests(spark, data_dir))
    instances_df = requests.explode_instances(
        validated_df, ["request_id", "endpoint", "received_at"]
    )
    scored_df = score_as_deployed(
        instances_df,
        "received_at",
        *read_input_tables(spark, data_dir, MODEL_DEPLOYMENTS, CHURN_MODELS)
    )
    return scored_df.select(
        "request_id", "instance_no", "model_id", "prediction", "probability_churn"
    ).distinct()


def caller_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per caller and day to identify broken clients."""
    return requests.errors_by_caller(_read_requests(spark, data_dir))


def request_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instance keys that scoring silently ignores, with a suggested feature name for likely misspellings."""
    return requests.find_ignored_keys(_read_requests(spark, data_dir))


def request_logging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a 10% sample of the request stream as flattened rows with features and predictions."""
    output_path = make_unique_path(spark, "request_log")
    log_requests(
        spark, *get_input_paths(data_dir, PREDICT_REQUESTS, CHURN_MODELS), output_path
    ).awaitTermination()
    return instance_log(spark, output_path).read()


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON request for each complete row of the feature table."""
    return serving.write_requests(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "requests")
    )


def build_batched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the feature table by tariff plan into requests of up to 100 instances, each with its customer IDs."""
    return requests.build_batched_requests(CUSTOMER_FEATURES.read_from(spark, data_dir))
