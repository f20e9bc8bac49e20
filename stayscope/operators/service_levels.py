"""Error rate, latency and SLO evaluation for the prediction service."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    try_add,
    try_divide,
    unix_micros,
    window,
)

from stayscope.functions.clock import epoch_hour, hour_start, utc_day
from stayscope.operators.deployments import with_deployment
from stayscope.operators.intervals import with_overlap_count
from stayscope.operators.ordering import with_streak_id
from stayscope.operators.percentiles import exact_percentiles
from stayscope.sources.storage import create_local_df


@dataclass(frozen=True)
class Limits:
    """Pass criteria for a load test. All three are strict: a value equal to its threshold fails."""

    error_rate: float = 0.01
    p95_ms: float = 2000.0
    successes: int = 10

    def error_rate_ok(self, rate: Column) -> Column:
        return coalesce(rate < self.error_rate, lit(False))

    def latency_ok(self, p95_ms: Column) -> Column:
        return coalesce(p95_ms < self.p95_ms, lit(False))


DEFAULT_SLO_THRESHOLDS = Limits()

_MAX_TIMESTAMP = 2**63 - 1


def is_failed() -> Column:
    """Return true if the HTTP status is null (no response) or outside 200-399. The body is ignored."""
    return expr("NOT coalesce(http_status BETWEEN 200 AND 399, false)")


def error_rate(
    responses: DataFrame, group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    counts = responses.groupBy(*group_cols).agg(
        count("*").alias("n_requests"), count_if(is_failed()).alias("n_failed")
    )
    return counts.withColumn("error_rate", try_divide("n_failed", "n_requests"))


def hourly_error_rate(responses: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Compute each endpoint's error rate per clock hour and over a trailing window that includes that hour."""
    trailing_window = (
        Window.partitionBy("endpoint")
        .orderBy("hour")
        .rangeBetween(1 - trailing_hours, 0)
    )
    return error_rate(
        responses, ["endpoint", epoch_hour("sent_at").alias("hour")]
    ).select(
        "endpoint",
        hour_start(col("hour")).alias("hour_start"),
        "n_requests",
        "n_failed",
        "error_rate",
        (
            F.sum("n_failed").over(trailing_window)
            / F.sum("n_requests").over(trailing_window)
        ).alias(f"error_rate_{trailing_hours}h"),
    )


def latency_percentile(
    responses: DataFrame, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Compute exact latency statistics per endpoint, plus an overall row with a null endpoint."""
    durations = responses.select(
        explode(array("endpoint", lit(None))).alias("endpoint"), "duration_ms"
    )
    # Add a placeholder with a null duration so that the overall row exists even for empty input.
    placeholder = create_local_df(
        responses.sparkSession, [(None, None)], "endpoint string, duration_ms double"
    )
    quantiles = {f"p{percentile}_ms": percentile / 100 for percentile in percentiles}
    return exact_percentiles(
        durations.unionByName(placeholder), ["endpoint"], "duration_ms", quantiles
    ).selectExpr(
        "endpoint",
        "n_values AS n_timed",
        "least AS min_ms",
        "mean AS mean_ms",
        *quantiles,
        "greatest AS max_ms",
    )


def daily_latency_estimates(
    responses: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate latency percentiles per endpoint and day with mergeable sketches (rank error <= 1 / `accuracy`)."""
    sketch = percentile_approx(
        "duration_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        responses.groupBy("endpoint", utc_day("sent_at").alias("day"))
        .agg(count("duration_ms").alias("n_timed"), sketch.alias("estimates"))
        .selectExpr(
            "endpoint",
            "day",
            "n_timed",
            *(
                f"estimates[{i}] AS p{percentile}_ms"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _with_p95(
    responses: DataFrame, group_cols: Sequence[str], **count_conditions: Column
) -> DataFrame:
    count_conditions = {
        "n_requests": lit(True),
        "n_failed": is_failed(),
        **count_conditions,
    }
    metrics = exact_percentiles(
        responses, group_cols, "duration_ms", {"p95_ms": 0.95}, count_conditions
    )
    return metrics.selectExpr(
        *group_cols, *count_conditions, "n_failed / n_requests AS error_rate", "p95_ms"
    )


def evaluate_slo(
    checked_responses: DataFrame,
    group_cols: Sequence[str],
    limits: Limits = DEFAULT_SLO_THRESHOLDS,
) -> DataFrame:
    """Evaluate each group against the SLO thresholds. A response counts as a success if it passes all checks."""
    rules = {
        "error_rate_ok": limits.error_rate_ok(col("error_rate")),
        "latency_ok": limits.latency_ok(col("p95_ms")),
        "successes_ok": col("n_successes") > limits.successes,
    }
    return (
        _with_p95(checked_responses, group_cols, n_successes=col("passed"))
        .selectExpr(
            *group_cols,
            "n_requests",
            "n_successes",
            "n_requests - n_successes AS n_failures",
            "error_rate",
            "p95_ms",
        )
        .withColumns(rules)
        .withColumn("passed", expr(" AND ".join(rules)))
    )


def with_in_flight(responses: DataFrame) -> DataFrame:
    """Return responses that have a duration, adding `in_flight`: the endpoint's concurrent request count at send
    time, including the request itself. A request is in flight for its duration, rounded to whole microseconds.
    """
    duration_micros = floor(col("duration_ms") * 1000 + 0.5)
    intervals = (
        responses.filter("duration_ms IS NOT NULL")
        .select(
            "response_id",
            "endpoint",
            "http_status",
            "duration_ms",
            unix_micros("sent_at").alias("sent"),
        )
        .withColumn(
            "answered", coalesce(try_add("sent", duration_micros), lit(_MAX_TIMESTAMP))
        )
    )
    overlap_counts = with_overlap_count(
        intervals, ["endpoint"], "sent", "answered", "response_id"
    )
    return overlap_counts.withColumn("in_flight", col("n_open") + 1).drop(
        "sent", "answered", "n_open"
    )


def evaluate_slo_by_concurrency(
    responses: DataFrame, limits: Limits = DEFAULT_SLO_THRESHOLDS
) -> DataFrame:
    """Compute error rate and exact p95 per endpoint and concurrency level, and flag whether both meet the SLO."""
    within_limits = limits.error_rate_ok(col("error_rate")) & limits.latency_ok(
        col("p95_ms")
    )
    metrics = _with_p95(with_in_flight(responses), ["endpoint", "in_flight"])
    return metrics.drop("n_failed").withColumn("within_limits", within_limits)


def evaluate_slo_by_deployment(
    checked_responses: DataFrame,
    deployments: DataFrame,
    limits: Limits = DEFAULT_SLO_THRESHOLDS,
) -> DataFrame:
    """Evaluate each deployment on the responses sent while it was active. A deployment with no responses fails."""
    deployment_responses = with_deployment(
        checked_responses, "sent_at", deployments
    ).filter("deployment_id IS NOT NULL")
    return (
        deployments.join(
            evaluate_slo(deployment_responses, ["deployment_id"], limits),
            "deployment_id",
            "left",
        )
        .fillna({"n_requests": 0, "n_successes": 0, "passed": False})
        .selectExpr(
            "deployment_id",
            "endpoint",
            "model_id",
            "n_requests",
            "n_successes",
            "error_rate",
            "p95_ms",
            "passed",
        )
    )


def breach_episodes(
    responses: DataFrame, limits: Limits = DEFAULT_SLO_THRESHOLDS
) -> DataFrame:
    """Find runs of consecutive clock hours in which an endpoint breached the error rate or latency threshold."""
    hourly_metrics = _with_p95(
        responses.withColumn("hour", epoch_hour("sent_at")), ["endpoint", "hour"]
    )
    breaches = hourly_metrics.filter(
        (col("error_rate") >= limits.error_rate) | (col("p95_ms") >= limits.p95_ms)
    )
    return (
        with_streak_id(breaches, ["endpoint"], col("hour"))
        .groupBy("endpoint", "streak")
        .agg(
            hour_start(F.min("hour")).alias("started_at"),
            hour_start(F.max("hour") + 1).alias("ended_at"),
            count("*").cast("int").alias("n_hours"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_failed").alias("n_failed"),
            F.max("p95_ms").alias("worst_p95_ms"),
        )
        .drop("streak")
    )


def sliding_windows(
    responses: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    limits: Limits = DEFAULT_SLO_THRESHOLDS,
) -> DataFrame:
    """Compute failure counts and approximate p95 per endpoint and sliding window, in batch or streaming mode."""
    return (
        responses.groupBy(
            "endpoint", window("sent_at", window_duration, slide_duration)
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(is_failed()).alias("n_failed"),
            percentile_approx("duration_ms", 0.95, 1_000).alias("p95_ms"),
        )
        .select(
            "endpoint",
            col("window.start").alias("window_start"),
            "n_requests",
            "n_failed",
            "p95_ms",
            limits.error_rate_ok(col("n_failed") / col("n_requests")).alias(
                "error_rate_ok"
            ),
            limits.latency_ok(col("p95_ms")).alias("latency_ok"),
        )
    )
