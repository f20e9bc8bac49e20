"""Compare every SQL-expressible query with its DuckDB reference on generated and hand-written test data."""

import pytest

from stayscope.queries import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    service_levels,
    service_levels_sql,
    traffic,
    traffic_sql,
    training,
    training_sql,
)
from tests.helpers import assert_matches_sql

EXPECTED_SQL = {
    ingest.load_feature_table: ingest_sql.LOADED_FEATURES,
    ingest.export_header_check: ingest_sql.HEADER_REPORT,
    ingest.export_inferred_schema: ingest_sql.INFERRED_TYPES,
    ingest.export_bad_lines: ingest_sql.MALFORMED_LINES,
    ingest.export_skew_check: ingest_sql.EXPORT_SKEW,
    ingest.feature_table_upsert: ingest_sql.MERGED_FEATURES,
    ingest.export_stream_ingest: ingest_sql.FEATURE_HISTORY,
    training.feature_table_summary: training_sql.COLUMN_SUMMARY,
    training.training_input_check: training_sql.TRAINING_DATA_VALIDATION,
    training.feature_vectors: training_sql.FEATURE_VECTORS,
    evaluation.model_accuracy: evaluation_sql.ACCURACY_BY_MODEL,
    evaluation.model_auc: evaluation_sql.AUC_BY_MODEL,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION,
    evaluation.confusion_by_segment: evaluation_sql.CONFUSION_BY_SEGMENT,
    evaluation.threshold_sweep: evaluation_sql.CUTOFF_SWEEP,
    evaluation.risk_decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.model_shadow_comparison: evaluation_sql.SHADOW_COMPARISON,
    evaluation.live_accuracy_daily: evaluation_sql.LIVE_ACCURACY,
    scoring.score_customers: scoring_sql.CUSTOMER_SCORES,
    scoring.churn_risk_by_segment: scoring_sql.RISK_BY_SEGMENT,
    scoring.top_value_at_risk: scoring_sql.TOP_CUSTOMERS_BY_EXPECTED_LOSS,
    scoring.feature_attributions: scoring_sql.ATTRIBUTIONS,
    scoring.top_churn_reasons: scoring_sql.CHURN_REASONS,
    scoring.score_traffic_as_deployed: scoring_sql.TRAFFIC_AS_DEPLOYED,
    scoring.latest_score_upsert_stream: scoring_sql.LATEST_SCORES,
    scoring.churn_flip_stream: scoring_sql.CLASS_FLIPS,
    requests.answer_requests: requests_sql.PREDICTION_RESPONSES,
    requests.request_envelope_check: requests_sql.ENVELOPE_VALIDATION,
    requests.request_feature_check: requests_sql.FEATURE_ERRORS,
    requests.request_instances: requests_sql.ACCEPTED_INSTANCES,
    requests.score_request_instances: requests_sql.INSTANCES_AS_DEPLOYED,
    requests.caller_error_report: requests_sql.ERRORS_BY_CALLER,
    requests.request_key_audit: requests_sql.IGNORED_KEYS,
    requests.request_logging_stream: requests_sql.LOGGED_INSTANCES,
    service_levels.response_checks: service_levels_sql.RESPONSE_CHECKS,
    service_levels.check_pass_counts: service_levels_sql.PASS_COUNTS,
    service_levels.judge_load_tests: service_levels_sql.SLO_BY_RUN,
    service_levels.slo_by_deployment: service_levels_sql.SLO_BY_DEPLOYMENT,
    service_levels.error_rate_hourly: service_levels_sql.HOURLY_ERROR_RATE,
    service_levels.latency_percentiles: service_levels_sql.LATENCY_PERCENTILES,
    service_levels.slo_breach_episodes: service_levels_sql.BREACH_EPISODES,
    monitoring.baseline_profile: monitoring_sql.BASELINE_PROFILE,
    monitoring.baseline_histograms: monitoring_sql.BASELINE_HISTOGRAMS,
    monitoring.monitor_drift_daily: monitoring_sql.DAILY_METRICS,
    monitoring.monitor_traffic_stream: monitoring_sql.SAMPLE_SUMMARIES,
    monitoring.stream_drift_alerts: monitoring_sql.ON_TIME_METRICS,
    monitoring.feature_skew: monitoring_sql.FEATURE_SKEW,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.attribution_skew: monitoring_sql.ATTRIBUTION_SKEW,
    monitoring.attribution_drift: monitoring_sql.ATTRIBUTION_DRIFT,
    monitoring.drift_alert_episodes: monitoring_sql.ALERT_EPISODES,
    monitoring.endpoint_feature_gap: monitoring_sql.ENDPOINT_SKEW,
    monitoring.traffic_value_anomalies: monitoring_sql.VALUE_ANOMALIES,
    monitoring.prediction_drift: monitoring_sql.SCORE_DRIFT,
    monitoring.training_serving_value_gap: monitoring_sql.TRAINING_SERVING_DIFF,
    monitoring.feature_ks_distance: monitoring_sql.KS_DISTANCE,
    traffic.traffic_sample: traffic_sql.TRAFFIC_SAMPLE,
    traffic.traffic_landing_stream: traffic_sql.DELIVERY_STATS,
    traffic.late_row_backfill: traffic_sql.CORRECTED_SUMMARIES,
    traffic.frequent_instances_approx: traffic_sql.FREQUENT_INSTANCES,
    service_levels.latency_under_load: service_levels_sql.SERVICE_BY_LOAD,
    training.label_served_traffic: training_sql.LABELLED_TRAFFIC,
    monitoring.monitor_deployments_daily: monitoring_sql.DEPLOYMENT_METRICS,
    ingest.customer_feature_versions: ingest_sql.FEATURE_VERSIONS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])
