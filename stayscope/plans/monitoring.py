"""Jobs that monitor serving traffic for drift from the model's training data."""

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct, when

from stayscope.functions.sampling import SAMPLE_RATE
from stayscope.operators.baseline import Baseline, summarize_features
from stayscope.operators.deployed_drift import (
    deployment_metrics,
    summarize_by_deployment,
)
from stayscope.operators.drift import drift_alerts, drift_metrics
from stayscope.operators.traffic import deduplicate_log, sample_log, with_day
from stayscope.sources.baselines import (
    load_baseline,
    save_histograms,
    save_profile,
    summary_table,
)
from stayscope.sources.models import load_model
from stayscope.sources.storage import column_names, exists, materialize, require_path
from stayscope.sources.tables import (
    ALERT_THRESHOLDS,
    CHURN_MODELS,
    MODEL_DEPLOYMENTS,
    TRAFFIC_LOG,
    scan_feature_table,
    read_traffic_days,
    read_parquet_like,
    overwrite_day_partitions,
    overwrite_partitions,
)
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN, FeatureSpec

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "deployment_id bigint, model_id bigint, feature string, metric string, n_rows bigint, value double, "
    "threshold double, alert boolean"
)


def build_baseline(
    spark: SparkSession,
    feature_table: str,
    model: str,
    output: str,
    spec: FeatureSpec = CHURN,
) -> None:
    """Save the feature table's profile and histograms for monitoring runs to use instead of the table."""
    loaded_model = load_model(spark, model, spec)
    baseline = Baseline.of(
        scan_feature_table(spark, feature_table, spec), spec
    ).stored()
    save_histograms(baseline, output)
    save_profile(baseline, loaded_model, output)


def sample_traffic(
    spark: SparkSession, traffic: str, target: str, rate: float = SAMPLE_RATE
) -> DataFrame:
    """Write the traffic log's monitoring sample with all columns, overwriting the day partitions it covers."""
    sample = with_day(sample_log(TRAFFIC_LOG.read(spark, traffic), rate=rate))
    overwrite_partitions(sample, target)
    return read_parquet_like(spark, target, sample)


def monitor_drift(
    spark: SparkSession,
    traffic: str,
    baseline: str,
    model: str,
    output: str,
    thresholds: str | None = None,
    day: date | None = None,
    rate: float = SAMPLE_RATE,
    min_rows: int = 0,
) -> DataFrame:
    """Compare each day's traffic sample with the baseline and with the previous day, and raise alerts.

    `baseline` is a feature table or a saved baseline. If `day` is set, only that day is evaluated, and only it and
    the previous day are read.

    `<output>/metrics` and its alerting subset, `<output>/alerts`, are partitioned by day, and only the evaluated
    days are overwritten. An incomplete day is marked `provisional` in both. `<output>/notifications` is
    append-only: it receives each alert for a completed day once, so an alert delivery service can consume it.
    """
    loaded_model = load_model(spark, model)
    loaded_baseline = load_baseline(spark, baseline).require_values().stored()
    traffic_df = (
        read_traffic_days(spark, traffic, day - timedelta(days=1), day)
        if day
        else TRAFFIC_LOG.read(spark, traffic)
    )
    sample = deduplicate_log(
        with_day(sample_log(traffic_df, rate=rate)).select(
            "log_id", "day", *CHURN.names
        )
    )
    metrics = drift_metrics(
        materialize(summarize_features(sample, ["day"], loaded_baseline.stats)),
        loaded_baseline,
        loaded_model,
    )
    metrics = metrics.filter(col("day") == day) if day else metrics
    return _evaluate_alerts(
        metrics, output, thresholds, min_rows, datetime.now(UTC).date()
    )


def judge_summaries(
    spark: SparkSession,
    summaries: str,
    baseline: str,
    model: str,
    output: str,
    thresholds: str | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Compute metrics and alerts from the daily summaries maintained by the monitoring stream.

    No traffic is read, so this is cheap to run often. `baseline` must be the one the stream uses.
    The outputs match those of `monitor_drift`. The stream may lag, so its latest day is also provisional.
    """
    loaded_baseline = load_baseline(spark, baseline).require_values().stored()
    daily_summaries = materialize(
        summary_table(spark, require_path(spark, summaries, "summaries")).read()
    )
    today = datetime.now(UTC).date()
    provisional_from = min(daily_summaries.agg(F.max("day")).first()[0] or today, today)
    return _evaluate_alerts(
        drift_metrics(daily_summaries, loaded_baseline, load_model(spark, model)),
        output,
        thresholds,
        min_rows,
        provisional_from,
    )


def monitor_deployments(
    spark: SparkSession,
    traffic: str,
    baseline: str,
    models: str,
    deployments: str,
    output: str,
    thresholds: str | None = None,
    endpoint: str | None = None,
    day: date | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Evaluate each endpoint's unsampled daily traffic with its deployed model, and raise alerts per deployment.

    `endpoint` and `day` filter the run. Metrics and alerts are overwritten only for the endpoints and days that have
    traffic, even if the new result is empty; read them with `read_deployment_results`.
    `<output>/notifications` receives each alert for a completed day once.
    """
    loaded_baseline = load_baseline(spark, baseline).require_values().stored()
    traffic_df = (
        read_traffic_days(spark, traffic, day - timedelta(days=1), day)
        if day
        else TRAFFIC_LOG.read(spark, traffic)
    )
    traffic_df = (
        traffic_df
        if endpoint is None
        else traffic_df.filter(col("endpoint") == endpoint)
    )
    deduplicated = deduplicate_log(
        traffic_df.select("log_id", "endpoint", "ts", *CHURN.names)
    )
    summaries = summarize_by_deployment(
        deduplicated, loaded_baseline, MODEL_DEPLOYMENTS.read(spark, deployments)
    )
    day_filter = col("day") == day if day else lit(True)
    metrics = deployment_metrics(
        summaries, loaded_baseline, CHURN_MODELS.read(spark, models)
    )
    evaluated = _with_alerts(metrics.filter(day_filter), thresholds, min_rows)

    upsert_rows = (
        summaries.filter(day_filter)
        .select("endpoint", "day")
        .unionByName(evaluated, allowMissingColumns=True)
    )
    for name, predicate in {
        "metrics": col("metric").isNotNull(),
        "alerts": col("alert"),
    }.items():
        results = collect_list(
            when(predicate, struct(*column_names(_RESULT_SCHEMA)))
        ).alias("verdicts")
        table = _results_table(spark, f"{output}/{name}")
        table.upsert(
            upsert_rows.groupBy("endpoint", "day").agg(results), table.next_version()
        )
    final_alerts = evaluated.filter(
        col("alert") & (col("day") < datetime.now(UTC).date())
    )
    _notify_once(
        final_alerts.drop("alert"),
        ["deployment_id", "day", "feature", "metric"],
        output,
    )
    return evaluated


def _results_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table with one row per endpoint and day, so a rerun replaces its results atomically, even with none."""
    schema = f"endpoint string, day date, verdicts array<struct<{_RESULT_SCHEMA}>>"
    return VersionedTable(spark, path, schema, ["endpoint", "day"])


def read_deployment_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `metrics` or `alerts` table maintained by `monitor_deployments`."""
    return (
        _results_table(spark, path).read().select("endpoint", "day", inline("verdicts"))
    )


def _with_alerts(
    metrics: DataFrame, thresholds: str | None, min_rows: int
) -> DataFrame:
    thresholds_df = ALERT_THRESHOLDS.read_or_empty(metrics.sparkSession, thresholds)
    return materialize(drift_alerts(metrics, thresholds_df, min_rows))


def _notify_once(alerts: DataFrame, keys: list[str], output: str) -> None:
    spark = alerts.sparkSession
    path = f"{output}/notifications"
    if exists(spark, path):
        alerts = alerts.join(read_parquet_like(spark, path, alerts), keys, "left_anti")
    alerts.hint("rebalance").write.mode("append").parquet(path)


def _evaluate_alerts(
    metrics: DataFrame,
    output: str,
    thresholds: str | None,
    min_rows: int,
    provisional_from: date,
) -> DataFrame:
    evaluated = _with_alerts(metrics, thresholds, min_rows)
    with_provisional = evaluated.withColumn(
        "provisional", col("day") >= provisional_from
    )
    overwrite_partitions(with_provisional, f"{output}/metrics")
    days = [row.day for row in evaluated.select("day").distinct().collect()]
    overwrite_day_partitions(
        with_provisional.filter("alert").drop("alert"), f"{output}/alerts", days
    )

    final_alerts = with_provisional.filter("alert AND NOT provisional").drop(
        "alert", "provisional"
    )
    _notify_once(final_alerts, ["day", "feature", "metric"], output)
    log.info("Metrics and alerts are up to date in %s", output)
    return evaluated
