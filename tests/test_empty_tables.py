"""Check that reports handle empty input tables by returning no rows or zeros instead of failing."""

import pytest

from stayscope.queries import (
    evaluation,
    ingest,
    monitoring,
    requests,
    scoring,
    service_levels,
    traffic,
    training,
)
from stayscope.sources.tables import CHURN_MODELS
from tests.helpers import assert_matches_sql
from tests.odd_tables import make_edge_case_tables, write_edge_case_tables
from tests.test_expected_sql import EXPECTED_SQL


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def nothing_served(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nothing_served")
    return write_edge_case_tables(
        data_dir,
        traffic_log=[],
        predict_requests=[],
        load_responses=[],
        export_lines=[],
    )


@pytest.fixture(scope="module")
def no_customers(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("no_customers"), customer_features=[]
    )


@parametrize_queries(
    ingest.export_header_check,
    ingest.export_inferred_schema,
    ingest.export_stream_ingest,
    ingest.feature_table_upsert,
    requests.answer_requests,
    requests.request_logging_stream,
    scoring.churn_flip_stream,
    scoring.latest_score_upsert_stream,
    service_levels.judge_load_tests,
    service_levels.latency_percentiles,
    service_levels.slo_by_deployment,
    monitoring.monitor_drift_daily,
    monitoring.monitor_traffic_stream,
    monitoring.feature_ks_distance,
    monitoring.training_serving_value_gap,
    traffic.traffic_sample,
    traffic.traffic_landing_stream,
    traffic.late_row_backfill,
    service_levels.latency_under_load,
    training.label_served_traffic,
    monitoring.monitor_deployments_daily,
    ingest.customer_feature_versions,
)
def test_without_traffic_requests_responses_or_export_lines(
    spark, nothing_served, query
):
    assert_matches_sql(
        query(spark, nothing_served), nothing_served, EXPECTED_SQL[query]
    )


@parametrize_queries(
    ingest.feature_table_upsert,
    training.feature_table_summary,
    training.training_input_check,
    evaluation.model_accuracy,
    evaluation.model_auc,
    evaluation.confusion_by_segment,
    evaluation.threshold_sweep,
    evaluation.risk_decile_lift,
    scoring.churn_risk_by_segment,
    scoring.top_churn_reasons,
    monitoring.baseline_profile,
    monitoring.attribution_skew,
    monitoring.prediction_drift,
    monitoring.feature_ks_distance,
    monitoring.traffic_value_anomalies,
)
def test_without_customers(spark, no_customers, query):
    assert_matches_sql(query(spark, no_customers), no_customers, EXPECTED_SQL[query])


def test_root_cause_slices_are_empty_without_alerts(spark, nothing_served):
    assert monitoring.drift_root_cause_slices(spark, nothing_served).isEmpty()


def test_retraining_keeps_saved_model_without_test_rows(spark, nothing_served):
    assert sorted(
        map(tuple, training.retrain_and_compare(spark, nothing_served).collect())
    ) == [
        ("newest", 0, None, None, True),
        ("retrained", 0, None, None, False),
    ]


def test_online_model_keeps_initial_weights_without_labelled_rows(
    spark, nothing_served
):
    terms = training.online_model_update_stream(spark, nothing_served).collect()
    assert len(terms) == 14 and all(
        term.weight == term.start_weight and term.n_rows_seen == 0 for term in terms
    )


def test_shadow_comparison_is_empty_with_single_model(spark, odd_data, tmp_path):
    data_dir = write_edge_case_tables(
        tmp_path, churn_models=make_edge_case_tables()[CHURN_MODELS][:1]
    )
    result = evaluation.model_shadow_comparison(spark, data_dir)
    assert (
        result.isEmpty()
        and result.dtypes == evaluation.model_shadow_comparison(spark, odd_data).dtypes
    )


@parametrize_queries(
    evaluation.model_accuracy,
    evaluation.calibration_bins,
    scoring.score_traffic_as_deployed,
)
def test_without_models_or_deployments(spark, tmp_path, query):
    data_dir = write_edge_case_tables(tmp_path, churn_models=[], model_deployments=[])
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])
