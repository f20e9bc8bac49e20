"""Test batched releases: per-group splits, quality gates, the release ledger and deployment monitoring."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from stayscope import CHURN
from stayscope.operators.baseline import Baseline
from stayscope.operators.split import (
    stratified_split_by_group,
    stratified_split,
    training_quotas,
)
from stayscope.plans import gated_releases, monitoring
from stayscope.plans.gated_releases import release_each_export, release_ledger
from stayscope.queries import training
from stayscope.queries.common_sql import USABLE
from stayscope.queries.ingest_sql import EXPORT_ROWS, HEADER_REPORT
from stayscope.queries.inputs import get_input_paths
from stayscope.queries.monitoring_sql import DEPLOYMENT_METRICS
from stayscope.sources import storage, tables
from stayscope.sources.baselines import load_baseline
from stayscope.sources.models import load_model
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    march_timestamp,
    fit_reference_logistic,
    probabilities,
    collect_rows,
    fetch_sql_rows,
)
from tests.odd_tables import (
    HEADER,
    csv_line,
    generate_customers,
    write_edge_case_tables,
)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_grouped_split_matches_independent_splits(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(60_000).selectExpr(
        "id", "if(id < 2000, floor(sqrt(id)), -1) AS run", "int(id % 7 < 2) AS y"
    )
    split_rows = stratified_split_by_group(df, "run", "y", ["id"]).collect()
    counts = Counter((row.run, row.y, row.split) for row in split_rows)
    for run in range(4, 44):
        class_counts = {
            y: counts[run, y, "train"] + counts[run, y, "validation"] for y in (0, 1)
        }
        assert {y: counts[run, y, "train"] for y in (0, 1)} == training_quotas(
            class_counts
        )
    single_group_df = stratified_split(df.filter("run = -1"), "y", ["id"])
    assert sorted(row for row in split_rows if row.run == -1) == sorted(
        single_group_df.collect()
    )


def test_each_export_has_expected_outcome_and_model(spark, generated_data):
    results_by_file = defaultdict(dict)
    usable_by_file = defaultdict(list)
    for row in collect_rows(training.gated_releases(spark, generated_data)):
        results_by_file[row["file_id"]][row["line_no"]] = row
    for row in fetch_sql_rows(
        generated_data, f"WITH {EXPORT_ROWS} FROM export_rows WHERE {USABLE}"
    ):
        usable_by_file[row["file_id"]].append(row)
    (model_id,) = fetch_sql_rows(
        generated_data, "SELECT max(model_id) FROM churn_models"
    )[0].values()
    files_sql = f"SELECT file_id, valid FROM ({HEADER_REPORT}) JOIN export_files USING (file_id) ORDER BY landed_at, 1"
    for file_id, valid in (
        file.values() for file in fetch_sql_rows(generated_data, files_sql)
    ):
        lines, results = usable_by_file[file_id], results_by_file.pop(file_id)
        class_counts = {
            label: sum(line["churn"] == label for line in lines) for label in (0, 1)
        }
        if len(lines) < 6 or min(class_counts.values()) < 2:
            outcome = "too_few" if lines else "no_rows" if valid else "bad_header"
            assert [tuple(row.values()) for row in results.values()] == [
                (file_id, 0, outcome, None, None, None)
            ]
            continue
        model_id += 1
        rows = [results.pop(line["line_no"]) for line in lines]
        assert not results and {(row["outcome"], row["model_id"]) for row in rows} == {
            ("deployed", model_id)
        }
        x = np.array([[line[name] for name in CHURN.names] for line in lines], float)
        y = np.array([line["churn"] for line in lines])
        train_mask = np.array([row["split"] == "train" for row in rows])
        assert Counter(y[train_mask]) == training_quotas(class_counts)
        expected = probabilities(
            x, fit_reference_logistic(x[train_mask], y[train_mask])
        )
        assert [row["probability_churn"] for row in rows] == pytest.approx(
            expected, abs=1e-6
        )
    assert not results_by_file


def test_failed_runs_are_isolated_and_resume_is_idempotent(
    spark, tmp_path, monkeypatch
):
    valid_lines = [csv_line(row) for row in generate_customers(80)]
    contents = {
        "late": (9, valid_lines),
        "overflowing": (
            1,
            [csv_line(row, customer_value="1e200") for row in generate_customers(80)],
        ),
        "early": (2, valid_lines[:60]),
        "misanswered": (3, valid_lines),
        "short": (4, valid_lines[:5]),
        "blank": (5, ["", "x"]),
    }
    files = [
        (file_id, name, march_timestamp(day), HEADER)
        for file_id, (name, (day, _)) in enumerate(contents.items())
    ]
    lines = [
        (file_id, line_no, text)
        for file_id, (_, texts) in enumerate(contents.values())
        for line_no, text in enumerate(texts, 2)
    ]
    data_dir = write_edge_case_tables(
        tmp_path / "data",
        export_files=[*files, (9, "empty", march_timestamp(1), None)],
        export_lines=lines,
    )
    workspace = f"{tmp_path}/workspace"
    registry_paths = get_input_paths(
        data_dir, tables.CHURN_MODELS, tables.MODEL_DEPLOYMENTS
    )
    original_serve_rows = gated_releases.serve_rows

    def serve_with_missing_response(df, *args):
        return original_serve_rows(df.filter("file_id != 3 OR line_no > 2"), *args)

    def raise_connection_error(*_):
        raise ConnectionError("made-up failure")

    def run_releases():
        return release_each_export(
            spark, data_dir, workspace, "north", "csv", {"sep": ";"}, *registry_paths
        )

    monkeypatch.setattr(gated_releases, "serve_rows", serve_with_missing_response)
    monkeypatch.setattr(gated_releases, "RUNS_PER_WAVE", 4)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(gated_releases, "record_deployments", raise_connection_error)
        run_releases()
    assert_same_rows(collect_rows(run_releases()), collect_rows(run_releases()))

    ledger = {
        row.file_name: row for row in release_ledger(spark, workspace).read().collect()
    }
    assert {
        name: (row.outcome, row.model_id, row.deployment_id)
        for name, row in ledger.items()
    } == {
        "early": ("deployed", 4, 8),
        "late": ("deployed", 5, 9),
        "overflowing": ("not_converged", None, None),
        "misanswered": ("failed_check", None, None),
        "short": ("too_few", None, None),
        "blank": ("no_rows", None, None),
        "empty": ("bad_header", None, None),
    }
    assert (
        "too large" in ledger["overflowing"].reason
        and "79 of 80" in ledger["misanswered"].reason
    )
    row_counts = [
        tables.read_table(spark, f"{workspace}/{name}").count()
        for name in ("churn_models", "model_deployments")
    ]
    assert row_counts == [5, 9] and list(
        Path(workspace).glob("feature_store/file_id=0/*.csv")
    )
    latest_model, saved_model = (
        load_model(spark, f"{workspace}/{path}")
        for path in ("churn_models", "models/file_id=0")
    )
    assert latest_model.coefficients == saved_model.coefficients
    export_df = storage.create_local_df(
        spark,
        [tuple(row.values()) for row in generate_customers(60)],
        tables.CUSTOMER_FEATURES.schema,
    )
    saved_baseline = load_baseline(spark, f"{workspace}/baselines/file_id=2")
    assert_same_rows(
        collect_rows(saved_baseline.histograms()),
        collect_rows(Baseline.of(export_df).histograms()),
    )


def test_nothing_is_registered_if_no_fit_converges(spark, odd_data, tmp_path):
    outcomes = release_each_export(
        spark, odd_data, str(tmp_path), "north", max_iter=1
    ).collect()
    assert {row.file_id for row in outcomes if row.outcome == "not_converged"} == {
        1,
        2,
    } and len(outcomes) == 9
    assert not (tmp_path / "churn_models").exists()


def test_rerun_clears_only_in_scope_alerts_and_notifies_once(spark, odd_data, tmp_path):
    inputs = get_input_paths(
        odd_data, tables.TRAFFIC_LOG, tables.CUSTOMER_FEATURES, tables.CHURN_MODELS
    )
    deployments, thresholds = get_input_paths(
        odd_data, tables.MODEL_DEPLOYMENTS, tables.ALERT_THRESHOLDS
    )
    output = f"{tmp_path}/out"
    metrics_df = monitoring.monitor_deployments(
        spark, *inputs, deployments, output, thresholds
    )

    def assert_stored(name: str, condition: str) -> None:
        stored_df = monitoring.read_deployment_results(
            spark, f"{output}/{name}"
        ).select(metrics_df.columns[:8])
        expected_sql = f"SELECT * EXCLUDE (threshold, alert) FROM ({DEPLOYMENT_METRICS}) WHERE {condition}"
        assert_matches_sql(stored_df, odd_data, expected_sql)

    lenient_rows = [
        (row.metric, row.feature, 1e300)
        for row in metrics_df.select("metric", "feature").distinct().collect()
    ]
    override_dir = write_edge_case_tables(
        tmp_path / "other", alert_thresholds=lenient_rows, model_deployments=[]
    )
    no_deployments, lenient_thresholds = get_input_paths(
        override_dir, tables.MODEL_DEPLOYMENTS, tables.ALERT_THRESHOLDS
    )
    monitoring.monitor_deployments(
        spark, *inputs, deployments, output, lenient_thresholds, endpoint="north"
    )
    monitoring.monitor_deployments(
        spark, *inputs, deployments, output, thresholds, "south", date(2025, 3, 7)
    )
    monitoring.monitor_deployments(
        spark, *inputs, no_deployments, output, thresholds, day=date(2025, 3, 8)
    )
    assert_stored("metrics", "day <> '2025-03-08'")
    assert_stored("alerts", "alert AND endpoint = 'south' AND day <> '2025-03-08'")
    notifications_df = spark.read.parquet(f"{output}/notifications").select(
        metrics_df.columns[:-1]
    )
    assert_matches_sql(
        notifications_df,
        odd_data,
        f"SELECT * EXCLUDE (alert) FROM ({DEPLOYMENT_METRICS}) WHERE alert",
    )
