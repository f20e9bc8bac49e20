"""Check that approximate and model-based queries stay within their error bounds and detect injected drift."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stayscope import CHURN
from stayscope.operators import two_sample
from stayscope.operators.baseline import Baseline
from stayscope.operators.root_cause import explain_alerts
from stayscope.operators.traffic import estimate_distinct_customers
from stayscope.operators.two_sample import run_adversarial_validation
from stayscope.queries import monitoring, service_levels, traffic
from stayscope.queries.common_sql import (
    CODED,
    COMPLETE,
    FEATURES,
    day_of,
    unpivot_features,
)
from stayscope.sources.tables import ALERT_THRESHOLDS, CUSTOMER_FEATURES, TRAFFIC_LOG
from tests.helpers import march_timestamp, collect_rows, fetch_sql_rows
from tests.odd_tables import (
    generate_customer,
    generate_customers,
    write_edge_case_tables,
)


def assert_near_quantile(
    estimate: float | None,
    values: list[float] | None,
    quantile: float,
    rank_error: float,
):
    if not values:
        assert estimate is None
        return
    values, count = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - rank_error) * count))
    max_rank = min(count, math.ceil((quantile + rank_error) * count) + 1)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def pair_with_expected(result, data_dir: str, sql: str, *key_cols: str):
    actual_by_key = {
        tuple(row[name] for name in key_cols): row for row in collect_rows(result)
    }
    expected = fetch_sql_rows(data_dir, sql)
    assert len(actual_by_key) == len(expected) > 0
    return [
        (actual_by_key[tuple(row[name] for name in key_cols)], row) for row in expected
    ]


def test_daily_latency_estimates(spark, data_dir):
    sql = f"""SELECT endpoint, {day_of("sent_at")} AS day, list(duration_ms) FILTER (duration_ms IS NOT NULL) AS times
        FROM load_responses GROUP BY 1, 2"""
    result = service_levels.latency_percentiles_approx(spark, data_dir)
    for row, exact in pair_with_expected(result, data_dir, sql, "endpoint", "day"):
        assert row["n_timed"] == len(exact["times"] or [])
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_ms"], exact["times"], percentile / 100, 0.002
            )


def test_sliding_window_slo_metrics(spark, data_dir):
    sql = """SELECT endpoint, to_timestamp((epoch_us(sent_at) // 900000000 - back) * 900) AS window_start,
            count(*) AS n, count(*) - count(*) FILTER (http_status BETWEEN 200 AND 399) AS failed,
            list(duration_ms) FILTER (duration_ms IS NOT NULL) AS times
        FROM load_responses, range(4) steps(back) GROUP BY 1, 2"""
    result = service_levels.slo_window_stream(spark, data_dir)
    for row, exact in pair_with_expected(
        result, data_dir, sql, "endpoint", "window_start"
    ):
        assert (row["n_requests"], row["n_failed"]) == (exact["n"], exact["failed"])
        assert_near_quantile(row["p95_ms"], exact["times"], 0.95, 0.01)
        assert row["error_rate_ok"] == (100 * exact["failed"] < exact["n"])
        assert row["latency_ok"] == (row["p95_ms"] is not None and row["p95_ms"] < 2000)


def test_feature_quantile_estimates(spark, data_dir):
    sql = f"""SELECT day, feature, list(x) FILTER (x IS NOT NULL) AS xs
        FROM {unpivot_features("traffic_log", f"{day_of('ts')} AS day")} WHERE feature NOT IN {CODED} GROUP BY 1, 2"""
    for row, exact in pair_with_expected(
        traffic.feature_quantiles_approx(spark, data_dir),
        data_dir,
        sql,
        "day",
        "feature",
    ):
        assert row["n_values"] == len(exact["xs"] or [])
        for percentile in (5, 25, 50, 75, 95):
            assert_near_quantile(
                row[f"p{percentile:02d}"], exact["xs"], percentile / 100, 0.01
            )


def test_distinct_customer_estimates(spark, data_dir):
    sql = f"""WITH rows AS (SELECT endpoint, {day_of("ts")} AS day, customer_id FROM traffic_log)
        SELECT endpoint, day, count(*) AS n, count(DISTINCT customer_id) AS customers_day,
            (SELECT count(DISTINCT customer_id) FROM rows w
                WHERE w.endpoint = r.endpoint AND w.day BETWEEN r.day - 6 AND r.day) AS customers_7d
        FROM rows r GROUP BY endpoint, day"""
    for row, exact in pair_with_expected(
        traffic.distinct_customers_approx(spark, data_dir),
        data_dir,
        sql,
        "endpoint",
        "day",
    ):
        assert row["n_rows"] == exact["n"]
        for name in ("customers_day", "customers_7d"):
            assert row[name] == pytest.approx(
                exact[name], rel=0.05, abs=2 if exact[name] else 0
            )


def test_distinct_customer_estimates_at_high_cardinality(spark):
    traffic_df = spark.range(1_000_000).selectExpr(
        "'a' AS endpoint",
        "timestamp_seconds(id % 2 * 86400) AS ts",
        "id div 4 AS customer_id",
    )
    for row in estimate_distinct_customers(traffic_df).collect():
        assert (row.customers_day, row.customers_7d) == pytest.approx(
            (250_000, 250_000), rel=0.03
        )


def pairwise_auc(scores: np.ndarray, is_traffic: np.ndarray) -> float:
    differences = scores[is_traffic][:, None] - scores[~is_traffic][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def test_drift_classifier_auc_is_competitive_with_best_single_feature(spark, data_dir):
    sql = f"""SELECT 'baseline' AS origin, customer_id AS row_id, [{FEATURES}] AS x FROM customer_features
        WHERE {COMPLETE} AND customer_id % 5 = 0
        UNION SELECT 'traffic', log_id, [{FEATURES}] FROM traffic_log WHERE {COMPLETE} AND log_id % 5 = 0"""
    pairs = pair_with_expected(
        monitoring.drift_classifier(spark, data_dir), data_dir, sql, "origin", "row_id"
    )
    scores = np.array([row["score"] for row, _ in pairs])
    x = np.array([exact["x"] for _, exact in pairs])
    is_traffic = np.array([row["origin"] == "traffic" for row, _ in pairs])
    (auc,) = {row["auc"] for row, _ in pairs}
    assert auc == pytest.approx(pairwise_auc(scores, is_traffic))
    assert (
        auc
        >= max(0.5 + abs(pairwise_auc(column, is_traffic) - 0.5) for column in x.T)
        - 0.05
    )
    assert 0 <= scores.min() and scores.max() <= 1
    assert len({(*values, score) for values, score in zip(x, scores)}) == len(
        np.unique(x, axis=0)
    )


def make_drifted_traffic(spark, output_dir, drift_fn, n_rows: int = 6000):
    """Generate one day of traffic from the feature table's distribution, then apply overrides from `drift_fn`."""
    rng = random.Random(7)
    rows = []
    for log_id in range(n_rows):
        ts = march_timestamp(3, rng.randrange(24))
        row = {
            "log_id": log_id,
            "ts": ts,
            "logged_at": ts,
            "endpoint": rng.choice("abcde"),
            **generate_customer(rng),
        }
        rows.append(row | drift_fn(row))
    data_dir = write_edge_case_tables(
        output_dir,
        traffic_log=rows,
        customer_features=generate_customers(6000),
        alert_thresholds=[],
    )
    return [
        table.read_from(spark, data_dir)
        for table in (TRAFFIC_LOG, CUSTOMER_FEATURES, ALERT_THRESHOLDS)
    ]


def test_drift_classifier_detects_correlation_drift_without_false_alarm(
    spark, tmp_path
):
    unchanged_df, features_df, _ = make_drifted_traffic(
        spark, tmp_path / "same", lambda row: {}
    )
    correlated_df, _, _ = make_drifted_traffic(
        spark, tmp_path / "tied", lambda row: {"status": row["tariff_plan"]}
    )
    assert run_adversarial_validation(
        unchanged_df, features_df
    ).first().auc == pytest.approx(0.5, abs=0.04)
    assert run_adversarial_validation(correlated_df, features_df).first().auc > 0.7


def test_drift_classifier_bounds_partition_size_without_dropping_rows(
    spark, tmp_path, monkeypatch
):
    traffic_df, features_df, _ = make_drifted_traffic(spark, tmp_path, lambda row: {})
    original_fit = two_sample.RandomForestRegressor.fit
    partition_sizes = []

    def record_sizes_and_fit(estimator, df):
        partition_sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(two_sample.RandomForestRegressor, "fit", record_sizes_and_fit)
    run_adversarial_validation(traffic_df, features_df, depth=1)
    monkeypatch.setattr(two_sample, "ROWS_PER_TASK", 200, raising=False)
    run_adversarial_validation(traffic_df, features_df, depth=1)
    assert max(partition_sizes[1]) <= 2 * 200 < max(partition_sizes[0])
    assert sum(partition_sizes[1]) == sum(partition_sizes[0])


def test_alerts_are_attributed_to_drifted_slices(spark, tmp_path):
    def inject_faults(row):
        overrides = {"age": row["age"] + 40}
        if row["endpoint"] == "b":
            overrides["frequency_of_sms"] = None
        if row["endpoint"] == "a" and row["ts"].hour < 6:
            overrides["age_group"] = 9
        if row["endpoint"] == "c" or (
            row["endpoint"] == "d" and row["tariff_plan"] == 2
        ):
            overrides["seconds_of_use"] = -1
        return overrides

    traffic_df, features_df, _ = make_drifted_traffic(spark, tmp_path, inject_faults)
    monitored_features = ("age_group", "frequency_of_sms", "seconds_of_use")
    thresholds_df = spark.createDataFrame(
        [("feature_skew", name, 0.025) for name in monitored_features],
        ALERT_THRESHOLDS.schema,
    )
    rows = (
        explain_alerts(traffic_df, Baseline.of(features_df), thresholds_df)
        .orderBy("feature", "slice_rank")
        .collect()
    )
    assert {row.day for row in rows} == {date(2025, 3, 3)}
    slices_by_feature = {
        name: [row.slice for row in rows if row.feature == name] for name in CHURN.names
    }
    assert {name: slices for name, slices in slices_by_feature.items() if slices} == {
        "age": ["all traffic"],
        "age_group": ["endpoint=a & hours=00-06"],
        "frequency_of_sms": ["endpoint=b"],
        "seconds_of_use": ["endpoint=c", "endpoint=d & tariff_plan=2"],
    }
    assert rows[-1].explained_share > 0.95 and rows[-1].distance_after < 0.025
    assert (rows[0].slice, rows[0].distance_after, rows[0].explained_share) == (
        "all traffic",
        None,
        None,
    )


def test_fault_onset_and_recovery_are_reported_as_drift(spark, tmp_path):
    def inject_fault_on_second_day(row):
        day = 3 + row["log_id"] % 3
        overrides = {"complains": 7} if (day, row["endpoint"]) == (4, "b") else {}
        return {"ts": row["ts"].replace(day=day), **overrides}

    traffic_df, features_df, thresholds_df = make_drifted_traffic(
        spark, tmp_path, inject_fault_on_second_day
    )
    rows = explain_alerts(traffic_df, Baseline.of(features_df), thresholds_df).collect()
    assert {(row.day.day, row.metric, row.feature, row.slice) for row in rows} == {
        (4, "feature_skew", "complains", "endpoint=b"),
        (4, "feature_drift", "complains", "endpoint=b"),
        (5, "feature_drift", "complains", "endpoint=b"),
    }


def test_every_alert_has_a_root_cause_slice(spark, data_dir):
    episodes = monitoring.drift_alert_episodes(spark, data_dir).collect()
    rows = monitoring.drift_root_cause_slices(spark, data_dir).collect()
    top_slice_metrics = [row.metric for row in rows if row.slice_rank == 1]
    assert (
        top_slice_metrics.count("feature_skew")
        == sum(episode.n_days for episode in episodes)
        > 0
    )
    assert "feature_drift" in top_slice_metrics and not any(
        f"{row.feature}=" in row.slice for row in rows
    )
    specific_slices = [row for row in rows if row.slice != "all traffic"]
    assert all(
        0 <= row.row_share < 1 and 0 < row.explained_share <= 1
        for row in specific_slices
    )
