"""Queries that profile the monitoring baseline and detect skew and drift in serving traffic."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import drift
from stayscope.operators.baseline import Baseline, summarize_features
from stayscope.operators.deployed_drift import skew_by_deployment
from stayscope.operators.root_cause import explain_alerts
from stayscope.operators.traffic import ks_distance, training_serving_diff, with_day
from stayscope.operators.two_sample import run_adversarial_validation
from stayscope.plans.monitoring import (
    judge_summaries,
    monitor_deployments,
    monitor_drift,
)
from stayscope.queries.inputs import (
    load_newest_model,
    get_input_paths,
    read_input_tables,
)
from stayscope.sources.baselines import save_histograms, save_profile
from stayscope.sources.storage import materialize, make_unique_path
from stayscope.sources.tables import (
    ALERT_THRESHOLDS,
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    MODEL_DEPLOYMENTS,
    TRAFFIC_LOG,
)
from stayscope.streaming.traffic import daily_summaries_table, monitor_stream


def _compute_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    return Baseline.of(CUSTOMER_FEATURES.read_from(spark, data_dir))


def _summarize_traffic(
    spark: SparkSession, data_dir: str, baseline: Baseline, *group_cols: str
) -> DataFrame:
    return summarize_features(
        with_day(TRAFFIC_LOG.read_from(spark, data_dir)),
        ["day", *group_cols],
        baseline.stats,
    )


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's counts, range, mean and importance in the feature table."""
    return save_profile(
        _compute_baseline(spark, data_dir),
        load_newest_model(spark, data_dir),
        make_unique_path(spark, "baseline"),
    )


def baseline_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each feature in the feature table."""
    histograms_df = save_histograms(
        _compute_baseline(spark, data_dir), make_unique_path(spark, "baseline")
    )
    return histograms_df.select("feature", "bin", "n_rows", "share")


def monitor_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily monitoring on a 10% traffic sample and return four metrics per feature with their alerts."""
    traffic_path, features_path, registry_path = get_input_paths(
        data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES, CHURN_MODELS
    )
    thresholds_path = ALERT_THRESHOLDS.path_in(data_dir)
    return monitor_drift(
        spark,
        traffic_path,
        features_path,
        registry_path,
        make_unique_path(spark, "monitoring"),
        thresholds_path,
    )


def monitor_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily histograms and attribution sums from a 10% sample of the traffic stream."""
    output_path = make_unique_path(spark, "traffic_summaries")
    monitor_stream(
        spark,
        *get_input_paths(data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES, CHURN_MODELS),
        output_path
    ).awaitTermination()
    return daily_summaries_table(spark, output_path).read().drop("deviation_sum")


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics and alerts from the streaming summaries instead of the raw traffic log."""
    output_path = make_unique_path(spark, "stream_monitoring")
    traffic_path, features_path, registry_path = get_input_paths(
        data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES, CHURN_MODELS
    )
    thresholds_path = ALERT_THRESHOLDS.path_in(data_dir)
    monitor_stream(
        spark, traffic_path, features_path, registry_path, output_path
    ).awaitTermination()
    return judge_summaries(
        spark,
        daily_summaries_table(spark, output_path).path,
        features_path,
        registry_path,
        output_path,
        thresholds_path,
    )


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily training-serving skew against the feature table."""
    baseline = _compute_baseline(spark, data_dir).require_values()
    return drift.feature_skew(
        materialize(_summarize_traffic(spark, data_dir, baseline)), baseline
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day drift in each feature's serving distribution."""
    return drift.feature_drift(
        materialize(
            _summarize_traffic(
                spark, data_dir, _compute_baseline(spark, data_dir).require_values()
            )
        )
    )


def attribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature attribution skew between serving traffic and the feature table."""
    baseline = _compute_baseline(spark, data_dir)
    return drift.attribution_skew(
        _summarize_traffic(spark, data_dir, baseline),
        baseline,
        load_newest_model(spark, data_dir),
    )


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day feature attribution drift in serving traffic."""
    return drift.attribution_drift(
        _summarize_traffic(spark, data_dir, _compute_baseline(spark, data_dir)),
        load_newest_model(spark, data_dir),
    )


def drift_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive daily skew alerts into episodes to distinguish transient faults from persistent shifts."""
    baseline = _compute_baseline(spark, data_dir).require_values()
    summaries_df = materialize(_summarize_traffic(spark, data_dir, baseline))
    return drift.alert_episodes(
        drift.skew_alerts(
            summaries_df, baseline, ALERT_THRESHOLDS.read_from(spark, data_dir)
        )
    )


def drift_root_cause_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the traffic slices that contribute most to each feature skew or drift alert."""
    baseline = _compute_baseline(spark, data_dir).require_values()
    return explain_alerts(
        TRAFFIC_LOG.read_from(spark, data_dir),
        baseline,
        ALERT_THRESHOLDS.read_from(spark, data_dir),
    )


def deployment_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature and attribution skew per endpoint, using the model deployed at request time."""
    traffic_df, deployments_df, registry_df = read_input_tables(
        spark, data_dir, TRAFFIC_LOG, MODEL_DEPLOYMENTS, CHURN_MODELS
    )
    return skew_by_deployment(
        traffic_df, _compute_baseline(spark, data_dir), deployments_df, registry_df
    )


def endpoint_feature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's feature distributions with those of all other endpoints on the same day."""
    baseline = _compute_baseline(spark, data_dir).require_values()
    return drift.endpoint_skew(
        materialize(_summarize_traffic(spark, data_dir, baseline, "endpoint"))
    )


def traffic_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-range values and categories unseen in training, per day and endpoint."""
    baseline = _compute_baseline(spark, data_dir)
    return drift.value_anomalies(
        _summarize_traffic(spark, data_dir, baseline, "endpoint"),
        baseline,
        ["day", "endpoint"],
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily score distribution of serving traffic with that of the feature table."""
    return drift.score_drift(
        *read_input_tables(spark, data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES),
        load_newest_model(spark, data_dir)
    )


def training_serving_value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served feature values with the same customers' values in the feature table."""
    return training_serving_diff(
        *read_input_tables(spark, data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES)
    )


def feature_ks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's daily KS distance. It uses no bins, so baseline outliers cannot mask skew."""
    return ks_distance(
        *read_input_tables(spark, data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES)
    )


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out rows with a classifier trained to distinguish serving traffic from the feature table."""
    return run_adversarial_validation(
        *read_input_tables(spark, data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES)
    )


def monitor_deployments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four drift metrics and their alerts per deployment and day, using each deployment's model."""
    *input_paths, thresholds_path = get_input_paths(
        data_dir,
        TRAFFIC_LOG,
        CUSTOMER_FEATURES,
        CHURN_MODELS,
        MODEL_DEPLOYMENTS,
        ALERT_THRESHOLDS,
    )
    return monitor_deployments(
        spark,
        *input_paths,
        make_unique_path(spark, "deployment_drift"),
        thresholds_path
    )
