"""Test daily monitoring, backfills of late-arriving rows and load test SLO evaluation."""

from datetime import date

import pytest

from stayscope.operators.baseline import Baseline, summarize_features
from stayscope.operators.drift import feature_skew
from stayscope.operators.responses import check_responses, count_check_results
from stayscope.operators.service_levels import error_rate, evaluate_slo
from stayscope.plans import backfill, monitoring, serving
from stayscope.queries import monitoring as monitoring_queries
from stayscope.queries.common_sql import is_sampled
from stayscope.queries.monitoring_sql import DAILY_METRICS
from stayscope.queries.service_levels_sql import (
    PASS_COUNTS,
    RESPONSE_CHECKS,
    SLO_BY_RUN,
)
from stayscope.queries.traffic_sql import CORRECTED_SUMMARIES
from stayscope.sources.tables import (
    ALERT_THRESHOLDS,
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    LOAD_RESPONSES,
    TRAFFIC_LOG,
)
from stayscope.streaming.traffic import monitor_stream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    march_timestamp,
    collect_rows,
    write_rows,
)
from tests.odd_tables import (
    generate_customers,
    make_edge_case_tables,
    write_edge_case_tables,
)


def read_with_day_first(spark, path: str):
    """Read a Parquet table and move `day` to the front, since Spark lists partition columns last."""
    df = spark.read.parquet(path)
    return df.select("day", *df.drop("day").columns)


@pytest.fixture
def monitor(spark, odd_data, tmp_path):
    def run(baseline: str = CUSTOMER_FEATURES.path_in(odd_data), **options):
        traffic, model, thresholds = (
            t.path_in(odd_data) for t in (TRAFFIC_LOG, CHURN_MODELS, ALERT_THRESHOLDS)
        )
        return monitoring.monitor_drift(
            spark, traffic, baseline, model, f"{tmp_path}/out", thresholds, **options
        )

    return run


def test_reruns_overwrite_metrics_without_duplicating_alerts(
    spark, odd_data, tmp_path, monitor
):
    day_df = monitor(day=date(2025, 3, 7))
    assert_matches_sql(
        day_df, odd_data, f"FROM ({DAILY_METRICS}) WHERE day = '2025-03-07'"
    )
    monitor()
    monitor(day=date(2025, 3, 4))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/metrics").select(*day_df.columns),
        odd_data,
        DAILY_METRICS,
    )
    alerts_sql = f"SELECT * EXCLUDE (alert) FROM ({DAILY_METRICS}) WHERE alert"
    assert_matches_sql(
        read_with_day_first(spark, f"{tmp_path}/out/alerts").drop("provisional"),
        odd_data,
        alerts_sql,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/notifications"), odd_data, alerts_sql
    )


def test_daily_run_clears_its_alerts_without_touching_other_partitions(
    spark, odd_data, tmp_path, monitor
):
    day, output = date(2025, 3, 7), tmp_path / "out"

    def get_other_partition_mtimes(table: str) -> dict:
        files = (output / table).glob("day=*/part-*")
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if file.parent.name != f"day={day}"
        }

    assert not monitor().filter(f"alert AND day = '{day}'").isEmpty()
    mtimes_before = get_other_partition_mtimes("alerts")
    for file in get_other_partition_mtimes("metrics"):
        file.write_text("made unreadable for the test")
    monitor(day=day, min_rows=1000)
    assert mtimes_before and get_other_partition_mtimes("alerts") == mtimes_before
    alerts_sql = f"SELECT * EXCLUDE (alert) FROM ({DAILY_METRICS}) WHERE alert AND day != '{day}'"
    assert_matches_sql(
        read_with_day_first(spark, f"{output}/alerts").drop("provisional"),
        odd_data,
        alerts_sql,
    )


def test_alerts_update_with_new_data_and_provisional_alerts_do_not_notify(
    spark, tmp_path
):
    customers = generate_customers(300)
    data_dir = write_edge_case_tables(tmp_path / "data", customer_features=customers)
    output = f"{tmp_path}/out"
    inputs = CUSTOMER_FEATURES.path_in(data_dir), CHURN_MODELS.path_in(data_dir)

    def ingest_and_evaluate(
        batch_name: str, rows_by_day: dict[int, list[dict]]
    ) -> tuple[set, list]:
        rows = [
            row
            | {
                "log_id": day * 1000 + row["customer_id"],
                "ts": march_timestamp(day),
                "logged_at": march_timestamp(day),
            }
            for day, day_rows in rows_by_day.items()
            for row in day_rows
        ]
        write_rows(tmp_path / "log" / f"{batch_name}.parquet", TRAFFIC_LOG.schema, rows)
        monitor_stream(
            spark, f"{tmp_path}/log", *inputs, output, rate=1
        ).awaitTermination()
        metrics_df = monitoring.judge_summaries(
            spark, f"{output}/summaries", *inputs, output
        )
        alerts_df, notifications_df = (
            read_with_day_first(spark, f"{output}/{name}")
            for name in ("alerts", "notifications")
        )
        assert_same_rows(
            collect_rows(alerts_df.drop("provisional")),
            collect_rows(metrics_df.filter("alert").drop("alert")),
        )
        keys = [
            (row.day.day, row.feature, row.metric) for row in notifications_df.collect()
        ]
        assert len(keys) == len(set(keys))
        return {(row.day.day, row.provisional) for row in alerts_df.collect()}, sorted(
            {day for day, _, _ in keys}
        )

    assert ingest_and_evaluate("first", {3: customers[:2]}) == ({(3, True)}, [])
    assert ingest_and_evaluate(
        "second", {3: customers[2:], 4: customers[:2], 6: customers}
    ) == ({(4, False)}, [4])
    assert ingest_and_evaluate("third", {4: customers[2:]}) == (set(), [4])


def test_saved_baseline_can_replace_feature_table(spark, odd_data, tmp_path, monitor):
    baseline_path = f"{tmp_path}/baseline"
    monitoring.build_baseline(
        spark,
        CUSTOMER_FEATURES.path_in(odd_data),
        CHURN_MODELS.path_in(odd_data),
        baseline_path,
    )
    assert_matches_sql(monitor(baseline_path), odd_data, DAILY_METRICS)
    assert spark.read.parquet(f"{baseline_path}/profile").count() == 13


def test_days_below_min_rows_do_not_alert(spark, tmp_path, monitor):
    assert monitor(min_rows=1000).filter("alert").isEmpty()
    assert read_with_day_first(spark, f"{tmp_path}/out/alerts").isEmpty()


def test_all_null_baseline_feature_fails_binning_but_not_attribution(
    spark, tmp_path, monitor
):
    data_dir = write_edge_case_tables(
        tmp_path / "data",
        customer_features=[row | {"age": None} for row in generate_customers(30)],
    )
    with pytest.raises(ValueError, match=r"no finite value for \['age'\]"):
        monitor(CUSTOMER_FEATURES.path_in(data_dir))
    skew = (
        monitoring_queries.attribution_skew(spark, data_dir)
        .filter("feature = 'age'")
        .collect()
    )
    assert {
        (row.importance, row.baseline_importance, row.difference) for row in skew
    } == {(None, None, None)}


def test_distance_is_zero_for_identical_and_one_for_disjoint_distributions(
    spark, odd_data
):
    df = (
        CUSTOMER_FEATURES.read_from(spark, odd_data)
        .dropna()
        .selectExpr("*", "'same' AS side")
    )
    shifted_df = df.selectExpr(
        *(f"{name} + 1e6 AS {name}" for name in df.columns[:-1]), "'shifted' AS side"
    )
    baseline = Baseline.of(df.filter("abs(customer_value) < 1e6"))
    combined_df = df.unionByName(shifted_df).filter("abs(customer_value) < 1e9")
    distances_df = feature_skew(
        summarize_features(combined_df, ["side"], baseline.stats), baseline, ["side"]
    )
    assert {row.distance for row in distances_df.filter("side = 'same'").collect()} == {
        0
    }
    assert distances_df.filter(
        "side = 'shifted' AND feature = 'age'"
    ).first().distance == pytest.approx(1)


def test_traffic_sample_is_complete_and_partitioned_by_day(spark, odd_data, tmp_path):
    for _ in range(2):
        monitoring.sample_traffic(spark, TRAFFIC_LOG.path_in(odd_data), str(tmp_path))
    assert (tmp_path / "day=2025-03-04").is_dir()
    sample_sql = f"FROM traffic_log WHERE {is_sampled('log_id')}"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).drop("day"), odd_data, sample_sql
    )


def test_daily_run_prunes_other_log_partitions(spark, odd_data, tmp_path):
    log_path = f"{tmp_path}/log"
    day = date(2025, 3, 7)
    monitoring.sample_traffic(spark, TRAFFIC_LOG.path_in(odd_data), log_path, rate=1)
    for file in (tmp_path / "log" / "day=2025-03-08").glob("part-*"):
        file.write_text("made unreadable for the test")
    baseline, model, thresholds = (
        t.path_in(odd_data) for t in (CUSTOMER_FEATURES, CHURN_MODELS, ALERT_THRESHOLDS)
    )
    metrics_df = monitoring.monitor_drift(
        spark, log_path, baseline, model, f"{tmp_path}/out", thresholds, day
    )
    assert_matches_sql(
        metrics_df, odd_data, f"FROM ({DAILY_METRICS}) WHERE day = '{day}'"
    )


def test_backfill_is_incremental_idempotent_and_resumable(
    spark, odd_data, tmp_path, monkeypatch
):
    output = f"{tmp_path}/out"
    rows = make_edge_case_tables()[TRAFFIC_LOG]
    backfill.store_daily_summaries(spark, TRAFFIC_LOG.path_in(odd_data), output)

    def collect_other_day_summaries():
        summaries_df = backfill.read_daily_summaries(spark, output)
        return collect_rows(
            summaries_df.filter("day != '2025-03-04'").orderBy("day", "feature")
        )

    summaries_before = collect_other_day_summaries()
    first_batch = [row for row in rows[:700] if row["ts"].day == 4]
    backfill.backfill_late_rows(
        spark,
        write_rows(tmp_path / "first.parquet", TRAFFIC_LOG.schema, first_batch),
        output,
    )
    changes_df = spark.read.parquet(f"{output}/summaries/changes-00000001")
    assert {row.day for row in changes_df.collect()} == {date(2025, 3, 4)}
    assert collect_other_day_summaries() == summaries_before

    def raise_connection_error(*_):
        raise ConnectionError

    overlapping_batch = [
        row for row in rows if row["log_id"] > 600 or row["ts"].day != 4
    ]
    batch_path = write_rows(
        tmp_path / "rest.parquet", TRAFFIC_LOG.schema, overlapping_batch
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "_set_part", raise_connection_error)
        backfill.backfill_late_rows(spark, batch_path, output)
    for _ in range(2):
        backfill.backfill_late_rows(spark, batch_path, output)
        assert_matches_sql(
            backfill.read_daily_summaries(spark, output), odd_data, CORRECTED_SUMMARIES
        )


def test_runs_exactly_at_slo_threshold_fail_and_failed_responses_are_saved(
    spark, odd_data, tmp_path
):
    slo_df = serving.judge_load_tests(
        spark, LOAD_RESPONSES.path_in(odd_data), str(tmp_path)
    )
    checks_by_run = {
        row.run_id: (row.error_rate_ok, row.latency_ok, row.successes_ok)
        for row in slo_df.collect()
    }
    assert [checks_by_run[run_id] for run_id in (1, 2, 3, 4, 5)] == [
        (False, True, True),
        (True, False, True),
        (True, True, False),
        (True, True, True),
        (True, False, True),
    ]
    failed_sql = f"""SELECT response_id, http_status, body
        FROM load_responses JOIN ({RESPONSE_CHECKS}) USING (response_id) WHERE NOT passed"""
    failed_df = spark.read.parquet(f"{tmp_path}/failed").select(
        "response_id", "http_status", "body"
    )
    assert_matches_sql(failed_df, odd_data, failed_sql)


def test_entire_log_can_be_evaluated_as_single_run(spark, odd_data):
    checked_df = check_responses(LOAD_RESPONSES.read_from(spark, odd_data))
    single_run_sql = """WITH load_responses AS (SELECT * REPLACE (0 AS run_id) FROM main.load_responses)
        SELECT * EXCLUDE (run_id)"""
    assert_matches_sql(
        evaluate_slo(checked_df, []), odd_data, f"{single_run_sql} FROM ({SLO_BY_RUN})"
    )
    assert_matches_sql(
        count_check_results(checked_df),
        odd_data,
        f"{single_run_sql} FROM ({PASS_COUNTS})",
    )
    assert (
        error_rate(checked_df).first().error_rate
        == evaluate_slo(checked_df, []).first().error_rate
    )
