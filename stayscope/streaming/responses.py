"""Streaming SLO monitoring for prediction service responses."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.operators.service_levels import (
    DEFAULT_SLO_THRESHOLDS,
    Limits,
    sliding_windows,
)
from stayscope.sources.tables import LOAD_RESPONSES
from stayscope.sources.versioned import VersionedTable
from stayscope.streaming.runner import AVAILABLE_NOW, Pace, start


def window_results_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "endpoint string, window_start timestamp, n_requests bigint, n_failed bigint, p95_ms double, "
        "error_rate_ok boolean, latency_ok boolean"
    )
    return VersionedTable(
        spark, f"{output}/windows", schema, ["endpoint", "window_start"]
    )


def watch_service_levels(
    spark: SparkSession,
    responses: str,
    output: str,
    limits: Limits = DEFAULT_SLO_THRESHOLDS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Check each endpoint's error-rate and latency SLOs over a one-hour window that slides every 15 minutes.

    A late response updates the earlier windows it belongs to. State grows by 96 small sketches per endpoint per day,
    regardless of response volume.
    """
    windows_df = sliding_windows(
        LOAD_RESPONSES.stream(spark, responses, pace.files_per_batch), limits=limits
    )
    return start(
        windows_df,
        window_results_table(spark, output).upsert,
        output,
        pace,
        mode="update",
    )
