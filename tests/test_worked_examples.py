"""Small examples with hand-computed expected values, independent of any reference implementation."""

import math
from datetime import date

import pytest

from stayscope import CHURN
from stayscope.queries import evaluation, monitoring, service_levels
from stayscope.sources import models
from tests.helpers import march_timestamp
from tests.odd_tables import DEFAULT_FEATURES, write_edge_case_tables


def model(model_id: int, age_weight: float, intercept: float = 0.0) -> dict:
    """Build a model registry row with zero weights for every feature except age."""
    weights = {f"w_{name}": 0.0 for name in CHURN.names} | {"w_age": age_weight}
    return {
        "model_id": model_id,
        "created_at": march_timestamp(1),
        "intercept": intercept,
        **weights,
    }


def table(*ages_and_labels: tuple[int, int]) -> list[dict]:
    return [
        DEFAULT_FEATURES | {"customer_id": n, "age": age, "churn": churn}
        for n, (age, churn) in enumerate(ages_and_labels)
    ]


def make_traffic_rows(*events: tuple) -> list[dict]:
    """Build traffic log rows for endpoint "a" from (timestamp, age) pairs."""
    rows = (
        {"log_id": n, "ts": ts, "logged_at": ts, "endpoint": "a", "age": age}
        for n, (ts, age) in enumerate(events)
    )
    return [DEFAULT_FEATURES | row for row in rows]


def collect_age_feature_rows(df, *columns: str) -> list[tuple]:
    sorted_df = df.filter("feature = 'age'").orderBy(*df.columns[:3])
    return [tuple(row) for row in sorted_df.select(*columns).collect()]


@pytest.fixture(scope="module")
def ages(tmp_path_factory) -> str:
    """Baseline ages have mean 30 and mean absolute deviation 10. A rollback to model 1 occurs at noon on March 4."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("ages"),
        customer_features=table((10, 0), (30, 0), (30, 1), (50, 1)),
        churn_models=[model(1, 3.0), model(2, -0.5)],
        model_deployments=[
            (1, "a", 1, march_timestamp(1)),
            (2, "a", 2, march_timestamp(4)),
            (3, "a", 1, march_timestamp(4, 12)),
        ],
        traffic_log=make_traffic_rows(
            (march_timestamp(3), 30),
            (march_timestamp(3), 34),
            (march_timestamp(3), None),
            (march_timestamp(4), 60),
            (march_timestamp(4, 13), 70),
            (march_timestamp(6), 10),
        ),
        alert_thresholds=[],
    )


def test_attribution_skew_and_drift(spark, ages):
    # The daily mean absolute deviations from 30 are 2, 35 and 20; the latest model scales them by |weight| = 0.5.
    skew = collect_age_feature_rows(
        monitoring.attribution_skew(spark, ages),
        "importance",
        "baseline_importance",
        "difference",
    )
    assert skew == [(1, 5, 4), (17.5, 5, 12.5), (10, 5, 5)]
    assert collect_age_feature_rows(
        monitoring.attribution_drift(spark, ages), "day", "difference"
    ) == [(date(2025, 3, 4), 16.5)]


def test_deployment_skew_uses_active_model_weights_across_rollback(spark, ages):
    columns = (
        "deployment_id",
        "model_id",
        "n_rows",
        "importance",
        "baseline_importance",
        "attribution_skew",
    )
    skew_df = monitoring.deployment_skew(spark, ages)
    assert collect_age_feature_rows(skew_df, *columns) == [
        (1, 1, 3, 6, 30, 24),
        (2, 2, 1, 15, 5, 10),
        (3, 1, 1, 120, 30, 90),
        (3, 1, 1, 60, 30, 30),
    ]
    assert collect_age_feature_rows(skew_df, "feature_skew")[1:3] == [(1,), (1,)]


def test_ks_distance(spark, ages):
    # The baseline empirical CDF steps to 1/4, 3/4 and 1 at 10, 30 and 50.
    assert collect_age_feature_rows(
        monitoring.feature_ks_distance(spark, ages), "ks_distance"
    ) == [(0.25,), (1,), (0.75,)]


def test_day_without_traffic_ends_alert_episode(spark, ages):
    episodes = collect_age_feature_rows(
        monitoring.drift_alert_episodes(spark, ages), "first_day", "n_days", "ongoing"
    )
    assert episodes == [(date(2025, 3, 3), 2, False), (date(2025, 3, 6), 1, True)]


def test_calibration_and_lift(spark, tmp_path):
    # Ages 0 and 1 have predicted churn odds of 1:3 and 3:1.
    rows = table(*[(1, 1)] * 3, (1, 0), *[(0, 1)] * 2, *[(0, 0)] * 14)
    data_dir = write_edge_case_tables(
        tmp_path,
        customer_features=rows,
        churn_models=[model(1, math.log(9), -math.log(3))],
    )
    bins = [
        tuple(row)
        for row in evaluation.calibration_bins(spark, data_dir).orderBy("bin").collect()
    ]
    assert bins == [
        pytest.approx((1, 2, 16, 2, 0.25, 0.125)),
        pytest.approx((1, 7, 4, 3, 0.75, 0.75)),
    ]
    deciles = evaluation.risk_decile_lift(spark, data_dir).orderBy("decile").collect()
    assert [row.lift for row in deciles] == [4, 2, 4, *[0] * 7]
    assert [row.captured_share for row in deciles] == [0.4, 0.6, *[1] * 8]


def test_consecutive_slo_breach_hours_form_one_episode(spark, tmp_path):
    status_by_hour = {0: 500, 1: 500, 2: 200, 3: 500}
    rows = [
        {
            "response_id": 100 * hour + n,
            "run_id": 1,
            "endpoint": "a",
            "sent_at": march_timestamp(3, hour),
            "http_status": status,
        }
        | {"duration_ms": 5.0}
        for hour, status in status_by_hour.items()
        for n in range(40)
    ]
    episodes_df = service_levels.slo_breach_episodes(
        spark, write_edge_case_tables(tmp_path, load_responses=rows)
    )
    assert sorted((row.n_hours, row.n_requests) for row in episodes_df.collect()) == [
        (1, 40),
        (2, 80),
    ]


@pytest.mark.parametrize(("count", "wave"), [(1001, 500), (4, 2)])
def test_all_models_are_evaluated_across_batches(
    spark, tmp_path, monkeypatch, count, wave
):
    monkeypatch.setattr(models, "MODELS_PER_WAVE", wave)
    registry = [model(n, 1.0, -20.0 if n % 2 else -40.0) for n in range(count)]
    data_dir = write_edge_case_tables(
        tmp_path, customer_features=table((10, 0), (30, 1)), churn_models=registry
    )
    actual = sorted(
        (row.model_id, row.accuracy)
        for row in evaluation.model_accuracy(spark, data_dir).collect()
    )
    assert actual == [(n, 1 if n % 2 else 0.5) for n in range(count)]
