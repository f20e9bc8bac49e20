"""Jobs that score customers and stored requests with a saved model, and validate the service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stayscope.functions.features import is_complete
from stayscope.operators.requests import (
    RESPONSE_COLUMNS,
    build_requests,
    build_responses,
    validate_requests,
    error_message,
    predict_requests,
)
from stayscope.operators.responses import CHECKS, check_responses
from stayscope.operators.scoring import score
from stayscope.operators.service_levels import (
    DEFAULT_SLO_THRESHOLDS,
    Limits,
    evaluate_slo,
)
from stayscope.sources.models import load_model
from stayscope.sources.requests import scan_requests
from stayscope.sources.storage import cached
from stayscope.sources.tables import (
    LOAD_RESPONSES,
    read_table,
    read_parquet_like,
    overwrite_table,
    require_columns,
    repartition_small_scan,
)
from stayscope.spec import CHURN, FeatureSpec


def _read_customers(
    spark: SparkSession, source: str, spec: FeatureSpec
) -> tuple[DataFrame, list[str]]:
    """Return the rows to score and their identifying columns. No label column is required."""
    table = require_columns(read_table(spark, source, "feature table"), spec.names)
    return table, [spec.key] if spec.key in table.columns else table.columns


def score_customers(
    spark: SparkSession,
    feature_table: str,
    model: str,
    target: str,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Overwrite the score table with each customer's class and churn probability, null if a feature is missing."""
    loaded_model = load_model(spark, model, spec)
    table, id_cols = _read_customers(spark, feature_table, spec)
    model_id = lit(loaded_model.model_id).cast("bigint").alias("model_id")
    scores = score(table, loaded_model).select(
        *id_cols, model_id, "prediction", "probability_churn"
    )
    overwrite_table(scores, target)
    return read_parquet_like(spark, target, scores)


def write_requests(
    spark: SparkSession, feature_table: str, target: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Write a JSON request for each complete row, as text files with one request per line."""
    table, id_cols = _read_customers(spark, feature_table, spec)
    requests = build_requests(table.filter(is_complete(spec)), spec)
    overwrite_table(requests.select("body"), target, "text")
    return requests.select(*id_cols, "body")


def answer_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    file_format: str = "parquet",
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Write one response per stored request, deduplicating repeated deliveries.

    `requests` is a table or, with the "text" format, files that hold one request per line.
    `<output>/responses` receives the status and JSON response of every request, and `<output>/refused` the
    body and reason of each rejected request.
    """
    loaded_model = load_model(spark, model, spec)
    requests_df = scan_requests(spark, requests, file_format)
    rejected_body = when(col("error_code").isNotNull(), col("body")).alias("body")
    results = predict_requests(validate_requests(requests_df, spec), loaded_model)
    results = results.select(
        *requests_df.drop("body").columns, *RESPONSE_COLUMNS, rejected_body
    )
    # Deduplicate the results, which are far smaller than the request bodies. Text lines never count as duplicates.
    with cached(results if file_format == "text" else results.distinct()) as results:
        responses = build_responses(results).drop("body", "faulty_features")
        overwrite_table(responses, f"{output}/responses")
        rejected = results.filter("error_code IS NOT NULL").withColumn(
            "reason", error_message()
        )
        overwrite_table(rejected.drop("predictions"), f"{output}/refused")
    return read_parquet_like(spark, f"{output}/responses", responses)


def judge_load_tests(
    spark: SparkSession,
    responses: str,
    output: str,
    limits: Limits = DEFAULT_SLO_THRESHOLDS,
) -> DataFrame:
    """Validate every load test response and evaluate each run against the SLO thresholds.

    `<output>/verdicts` receives one row per run, and `<output>/failed` the responses that fail a check.
    """
    validated = (
        check_responses(repartition_small_scan(LOAD_RESPONSES.read(spark, responses)))
        .withColumn("body", when(~col("passed"), col("body")))
        .select(
            "response_id",
            "run_id",
            "http_status",
            "duration_ms",
            "body",
            *CHECKS,
            "passed",
        )
    )
    with cached(validated):
        overwrite_table(
            validated.filter("NOT passed").drop("passed"), f"{output}/failed"
        )
        slo_results = evaluate_slo(validated, ["run_id"], limits)
        overwrite_table(slo_results, f"{output}/verdicts")
    return read_parquet_like(spark, f"{output}/verdicts", slo_results)
