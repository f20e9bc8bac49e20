"""Tests for training, model storage and the end-to-end release pipeline."""

import logging
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stayscope import CHURN, Model
from stayscope.plans import release as release_plan
from stayscope.plans import ingest, serving, training
from stayscope.plans.release import release
from stayscope.queries import training as training_queries
from stayscope.queries.common_sql import USABLE
from stayscope.queries.ingest_sql import LOADED_FEATURES
from stayscope.sources.baselines import load_baseline
from stayscope.sources.models import load_model, save_model
from stayscope.sources.tables import (
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    MODEL_DEPLOYMENTS,
    read_table,
)
from tests.helpers import (
    assert_same_rows,
    fit_reference_logistic,
    probabilities,
    collect_rows,
    fetch_sql_rows,
    write_rows,
)
from tests.odd_tables import (
    DEPLOYMENTS,
    HEADER,
    WEIGHTS,
    csv_line,
    generate_customers,
    write_edge_case_tables,
)


def test_training_reports_counts_and_saves_model(spark, odd_data, tmp_path, caplog):
    with caplog.at_level(logging.INFO):
        run = training.train_churn_model(
            spark, CUSTOMER_FEATURES.path_in(odd_data), f"{tmp_path}/model"
        )
    assert (run.n_read, run.n_set_aside) == (450, 9)
    assert f"Validation accuracy: {run.validation_accuracy:.4f}" in caplog.text
    assert load_model(spark, f"{tmp_path}/model") == run.model


@pytest.mark.parametrize(("n_rows", "message"), [(0, "is empty"), (2, "Each class")])
def test_training_on_too_few_rows_fails_without_saving(
    spark, tmp_path, n_rows, message
):
    rows = [row | {"churn": row["customer_id"]} for row in generate_customers(n_rows)]
    table_path = write_rows(tmp_path / "table.parquet", CUSTOMER_FEATURES.schema, rows)
    with pytest.raises(ValueError, match=message):
        training.train_churn_model(spark, table_path, f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()


def test_training_rejects_table_with_missing_feature(spark, tmp_path):
    table_path = write_rows(
        tmp_path / "table.parquet",
        CUSTOMER_FEATURES.schema.replace(" age int,", ""),
        generate_customers(9),
    )
    with pytest.raises(ValueError, match=r"missing: \['age'\]"):
        training.train_churn_model(spark, table_path, f"{tmp_path}/model")


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [
        ([], "empty"),
        ([0, 0, 1, 5], "class_too_small"),
        ([0, 0, 0, 1, 1], "split_too_small"),
    ],
)
def test_input_validation_reports_failure_reason(spark, tmp_path, labels, verdict):
    rows = [row | {"churn": label} for row, label in zip(generate_customers(9), labels)]
    table_path = write_rows(tmp_path / "table.parquet", CUSTOMER_FEATURES.schema, rows)
    assert (
        training.check_training_input(spark, table_path, f"{tmp_path}/rejects")
        .first()
        .verdict
        == verdict
    )


def test_rejected_rows_are_saved_with_reason(spark, odd_data, tmp_path):
    training.check_training_input(
        spark, CUSTOMER_FEATURES.path_in(odd_data), str(tmp_path)
    )
    reasons = Counter(row.reason for row in spark.read.parquet(str(tmp_path)).collect())
    assert reasons == {"incomplete": 6, "bad_label": 3}


def test_each_full_fit_writes_to_unique_directory(spark, odd_data, tmp_path):
    first, second = (
        training.fit_full_model(
            spark, CUSTOMER_FEATURES.path_in(odd_data), str(tmp_path)
        )
        for _ in "ab"
    )
    assert first.folder != second.folder and Path(first.folder).parent == tmp_path
    assert (first.n_rows, first.converged) == (441, True)


def test_load_model_rejects_mismatched_feature_order(spark, tmp_path):
    save_model(spark, Model(tuple(reversed(CHURN.names)), WEIGHTS, 0.0), str(tmp_path))
    with pytest.raises(ValueError, match="The model takes"):
        load_model(spark, str(tmp_path))


def test_scoring_fails_without_model(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, churn_models=[])
    table_path = CUSTOMER_FEATURES.path_in(data_dir)
    with pytest.raises(FileNotFoundError, match="No model"):
        serving.score_customers(
            spark, table_path, f"{tmp_path}/none", f"{tmp_path}/scores"
        )
    with pytest.raises(LookupError, match="no model"):
        serving.score_customers(
            spark, table_path, CHURN_MODELS.path_in(data_dir), f"{tmp_path}/scores"
        )


def test_release_scores_match_reference_fit_for_all_usable_lines(spark, data_dir):
    rows = collect_rows(training_queries.release_from_exports(spark, data_dir))
    usable_rows = fetch_sql_rows(data_dir, f"FROM ({LOADED_FEATURES}) WHERE {USABLE}")
    assert_same_rows(
        [{name: row[name] for name in CHURN.columns} for row in rows], usable_rows
    )
    x = np.array([[row[name] for name in CHURN.names] for row in rows])
    y = np.array([row["churn"] for row in rows])
    train_mask = np.array([row["split"] == "train" for row in rows])
    assert train_mask.sum() == len(rows) * 4 // 5
    expected = probabilities(x, fit_reference_logistic(x[train_mask], y[train_mask]))
    assert [row["probability_churn"] for row in rows] == pytest.approx(
        expected, abs=1e-6
    )
    (latest_model,) = fetch_sql_rows(
        data_dir, "SELECT max(model_id) AS id FROM churn_models"
    )
    assert {row["model_id"] for row in rows} == {latest_model["id"] + 1}


def test_interrupted_release_resumes_without_registering_or_deploying_twice(
    spark, odd_data, tmp_path, monkeypatch
):
    workspace = str(tmp_path)

    def run_release(run_id: str, endpoint: str = "north"):
        registry_paths = CHURN_MODELS.path_in(odd_data), MODEL_DEPLOYMENTS.path_in(
            odd_data
        )
        return collect_rows(
            release(spark, odd_data, workspace, endpoint, *registry_paths, run_id)
        )

    def fail(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(release_plan, "record_deployment", fail)
        run_release("first")
    with monkeypatch.context() as patch:
        patch.setattr(release_plan, "load_feature_table", fail)
        patch.setattr(release_plan, "train_churn_model", fail)
        assert_same_rows(run_release("first"), run_release("first"))
    run_release("second", "new endpoint")

    models = (
        read_table(spark, f"{workspace}/churn_models").orderBy("model_id").collect()
    )
    assert [(row.model_id, row.run_id) for row in models[2:]] == [
        (3, None),
        (4, "first"),
        (5, "second"),
    ]
    deployments = (
        read_table(spark, f"{workspace}/model_deployments")
        .orderBy("deployment_id")
        .collect()
    )
    assert [row[:3] for row in deployments[len(DEPLOYMENTS) :]] == [
        (8, "north", 4),
        (9, "new endpoint", 5),
    ]
    saved_model = load_model(spark, f"{workspace}/runs/second/model")
    assert (
        load_model(spark, f"{workspace}/churn_models").coefficients
        == saved_model.coefficients
    )
    baseline = load_baseline(spark, f"{workspace}/runs/first/baseline")
    assert baseline.stats.n_rows == len(fetch_sql_rows(odd_data, LOADED_FEATURES))


def test_resumed_release_uses_its_original_data(spark, odd_data, tmp_path, monkeypatch):
    def fail(*_, **__):
        raise ConnectionError

    workspace = f"{tmp_path}/workspace"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(release_plan, "train_churn_model", fail)
        release(spark, odd_data, workspace, "north", run_id="a")
    (tmp_path / "other.csv").write_text(
        "\n".join([HEADER, *map(csv_line, generate_customers(77))])
    )
    assert (
        release(spark, f"{tmp_path}/other.csv", workspace, "north", run_id="b").count()
        == 77
    )

    resumed_df = release(spark, odd_data, workspace, "north", run_id="a")
    assert resumed_df.count() == len(
        fetch_sql_rows(odd_data, f"FROM ({LOADED_FEATURES}) WHERE {USABLE}")
    )
    assert load_baseline(spark, f"{workspace}/runs/a/baseline").stats.n_rows == len(
        fetch_sql_rows(odd_data, LOADED_FEATURES)
    )
    assert read_table(spark, f"{workspace}/feature_table").count() == 77


def test_release_splits_duplicate_lines_by_position_and_tracks_score_lineage(
    spark, tmp_path, monkeypatch, small_blocks
):
    customers = generate_customers(60) + generate_customers(1) * 40
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *map(csv_line, customers)]))
    monkeypatch.setattr(
        "stayscope.operators.split._number_copies",
        lambda _: pytest.fail("The rows were shuffled"),
    )

    def release_and_read_scores(run_id: str) -> list[dict]:
        scored_df = release(
            spark,
            f"{tmp_path}/export.csv",
            f"{tmp_path}/workspace",
            "north",
            run_id=run_id,
        )
        assert scored_df.columns == [
            *CHURN.columns,
            "split",
            "prediction",
            "probability_churn",
            "model_id",
        ]
        return collect_rows(
            spark.read.parquet(f"{tmp_path}/workspace/runs/{run_id}/scores").orderBy(
                "line_no"
            )
        )

    first_scores = release_and_read_scores("first")
    assert [row["line_no"] for row in first_scores] == list(range(2, 102))
    assert [row["seconds_of_use"] for row in first_scores] == [
        row["seconds_of_use"] for row in customers
    ]
    splits = [row["split"] for row in first_scores]
    assert splits.count("train") == 80 and set(splits[60:]) == {"train", "validation"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert [row["split"] for row in release_and_read_scores("second")] == splits


def test_release_skips_registration_on_nonconvergence_or_prediction_mismatch(
    spark, odd_data, tmp_path, monkeypatch
):
    with pytest.raises(RuntimeError, match="not converged"):
        release(spark, odd_data, str(tmp_path), "north", run_id="only", max_iter=1)
    wrong_model = Model(tuple(CHURN.names), WEIGHTS, 0.1)
    monkeypatch.setattr(
        release_plan,
        "serve_rows",
        lambda df, _, keep: training.serve_rows(df, wrong_model, keep),
    )
    with pytest.raises(RuntimeError, match="wrong answer"):
        release(spark, odd_data, str(tmp_path), "north", run_id="only")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["feature_table", "runs"]


def test_loading_and_training_support_orc_format(spark, odd_data, tmp_path):
    table_path = f"{tmp_path}/table"
    storage_options = {"file_format": "orc", "options": {"compression": "zlib"}}
    report = ingest.load_feature_table(spark, odd_data, table_path, **storage_options)
    assert list(Path(table_path).glob("*.zlib.orc"))
    run = training.train_churn_model(
        spark, table_path, f"{tmp_path}/model", **storage_options
    )
    assert run.converged and run.n_read == report.n_rows


def test_failed_stage_aborts_release(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "data", export_lines=[])
    with pytest.raises(ValueError, match="is empty"):
        release(spark, data_dir, f"{tmp_path}/workspace", "north", run_id="only")
    assert sorted(path.name for path in (tmp_path / "workspace").iterdir()) == [
        "feature_table",
        "runs",
    ]
