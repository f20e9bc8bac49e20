"""Service-level queries over load tests of the prediction service."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import service_levels
from stayscope.operators.responses import CHECKS, check_responses, count_check_results
from stayscope.plans import serving
from stayscope.sources.storage import make_unique_path
from stayscope.sources.tables import (
    LOAD_RESPONSES,
    MODEL_DEPLOYMENTS,
    repartition_small_scan,
)
from stayscope.streaming.responses import watch_service_levels, window_results_table


def _read_checked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_responses(
        repartition_small_scan(LOAD_RESPONSES.read_from(spark, data_dir))
    )


def response_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four validation checks on each load-test response."""
    return _read_checked_responses(spark, data_dir).select(
        "response_id", *CHECKS, "passed"
    )


def check_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing responses per run, for each check and for all checks combined."""
    return count_check_results(_read_checked_responses(spark, data_dir), ["run_id"])


def judge_load_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run against the SLOs for error rate, p95 latency and successful predictions."""
    return serving.judge_load_tests(
        spark, LOAD_RESPONSES.path_in(data_dir), make_unique_path(spark, "load_tests")
    )


def slo_by_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployment against the load-test SLOs, using the requests sent while it was active."""
    return service_levels.evaluate_slo_by_deployment(
        _read_checked_responses(spark, data_dir),
        MODEL_DEPLOYMENTS.read_from(spark, data_dir),
    )


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and trailing 24-hour error rates per endpoint."""
    return service_levels.hourly_error_rate(LOAD_RESPONSES.read_from(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per endpoint and overall."""
    return service_levels.latency_percentile(LOAD_RESPONSES.read_from(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per endpoint without sorting the log."""
    return service_levels.daily_latency_estimates(
        LOAD_RESPONSES.read_from(spark, data_dir)
    )


def slo_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours that breach the error-rate or latency SLO into episodes."""
    return service_levels.breach_episodes(LOAD_RESPONSES.read_from(spark, data_dir))


def slo_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses and return each endpoint's SLO metrics over sliding one-hour windows."""
    output_path = make_unique_path(spark, "service_windows")
    watch_service_levels(
        spark, LOAD_RESPONSES.path_in(data_dir), output_path
    ).awaitTermination()
    return window_results_table(spark, output_path).read()


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's error rate and p95 latency by concurrency level to determine its capacity."""
    return service_levels.evaluate_slo_by_concurrency(
        LOAD_RESPONSES.read_from(spark, data_dir)
    )
