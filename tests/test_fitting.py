"""Test distributed model fitting against a single-machine reference solver."""

import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stayscope import CHURN, FeatureSpec, Field, Model
from stayscope.operators import fitting, newton
from stayscope.operators.fitting import (
    ModelPosterior,
    update_posterior,
    fit_logistic,
    fit_segments,
)
from stayscope.queries import training
from stayscope.queries.common_sql import COMPLETE, FEATURES, USABLE
from stayscope.queries.ingest_sql import EXPORT_ROWS
from stayscope.sources.storage import create_local_df
from stayscope.sources.tables import CUSTOMER_FEATURES
from tests.helpers import (
    fit_reference_logistic,
    losses,
    margins,
    objective,
    probabilities,
    collect_rows,
    fetch_sql_rows,
    load_training_arrays,
)
from tests.odd_tables import generate_customers


def to_feature_df(spark, rows):
    values = [[row[name] for name in CUSTOMER_FEATURES.columns] for row in rows]
    return create_local_df(spark, values, CUSTOMER_FEATURES.schema)


def to_arrays(rows):
    x = np.array([[row[name] for name in CHURN.names] for row in rows], float)
    return x, np.array([row["churn"] for row in rows])


def test_saved_coefficients_match_reference_solver(spark, data_dir):
    _, x, y = load_training_arrays(data_dir)
    terms = training.fit_logistic(spark, data_dir).orderBy("ordinal").collect()
    assert [term.term for term in terms] == [*CHURN.names, "(intercept)"]
    assert [term.weight for term in terms] == pytest.approx(
        fit_reference_logistic(x, y), rel=1e-6, abs=1e-8
    )


HARD_CASES = {
    "a constant feature": lambda row: {"status": 5},
    "a feature that is always zero": lambda row: {"complains": 0},
    "two equal features": lambda row: {"age": row["frequency_of_use"]},
    "separable classes": lambda row: {"churn": int(row["seconds_of_use"] > 4500)},
    "one churner": lambda row: {"churn": int(row["customer_id"] == 3)},
    "an outlier": lambda row: (
        {"seconds_of_use": 2**31 - 1} if row["customer_id"] == 3 else {}
    ),
    "a huge scale": lambda row: {"customer_value": row["customer_value"] * 1e9},
}


@pytest.mark.parametrize("case", HARD_CASES)
def test_edge_cases_converge_with_single_class_partitions(spark, case):
    rows = [row | HARD_CASES[case](row) for row in generate_customers(600)]
    fit = fit_logistic(
        to_feature_df(spark, rows).repartitionByRange(6, "churn", "customer_id")
    )
    assert fit.converged and fit.n_rows == 600
    assert fit.model.coefficients == pytest.approx(
        fit_reference_logistic(*to_arrays(rows)), rel=1e-5, abs=1e-7
    )


def test_multi_partition_fit_needs_few_passes(spark):
    assert (
        fit_logistic(
            to_feature_df(spark, generate_customers(16_000)).repartition(8)
        ).passes
        <= 4
    )


def test_fit_stops_at_max_iter_and_logs_warning(spark, caplog):
    with caplog.at_level(logging.WARNING):
        fit = fit_logistic(
            to_feature_df(spark, generate_customers(400)).repartition(8), max_iter=1
        )
    assert (fit.passes, fit.converged) == (1, False)
    assert "not converged" in caplog.text


def test_first_pass_uses_all_blocks_in_partition(monkeypatch):
    monkeypatch.setattr(newton, "_BLOCK_ROWS", 500)
    x, y = to_arrays(generate_customers(4000))
    columns = [np.zeros(len(y), int), 2.0 * y - 1, *x.T]
    batches = pa.table(columns, names=list("abcdefghijklmno")).to_batches(
        max_chunksize=250
    )
    problem = fitting.build_ridge_problem(CHURN, 1.0)
    (proposal,) = newton.task_proposal({0: problem}, batches)
    solver = newton.NewtonSolver(problem)
    solver.start_from(proposal["value"].to_numpy())
    assert solver.n_rows == 4000
    assert objective(x, y, solver.best) < 1.02 * objective(
        x, y, fit_reference_logistic(x, y)
    )


@pytest.mark.parametrize("condition", ["churn = 1", "false"])
def test_fit_requires_both_classes(spark, condition):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(to_feature_df(spark, generate_customers(50)).filter(condition))


def test_fit_supports_custom_feature_spec(spark):
    spec = FeatureSpec(
        (Field("dose", "Dose", "dose", "double"),),
        Field("cured", "Cured", "cured"),
        key="id",
    )
    df = spark.range(200).selectExpr(
        "id", "id / 20 AS dose", "int(id * 7 % 200 < id) AS cured"
    )
    rows = np.array(df.select("dose", "cured").collect())
    expected = fit_reference_logistic(rows[:, :1], rows[:, 1], c=0.5)
    assert fit_logistic(df, spec, c=0.5).model.coefficients == pytest.approx(expected)


def test_model_is_fitted_on_training_split_only(spark, data_dir):
    keys, x, y = load_training_arrays(data_dir)
    rows_by_customer = {
        row["customer_id"]: row
        for row in collect_rows(training.train_churn_model(spark, data_dir))
    }
    rows = [rows_by_customer[key] for key in keys]
    train_mask = np.array([row["split"] == "train" for row in rows])
    expected = probabilities(x, fit_reference_logistic(x[train_mask], y[train_mask]))
    assert len(rows_by_customer) == len(keys) and train_mask.sum() == len(keys) * 4 // 5
    assert [row["probability_churn"] for row in rows] == pytest.approx(
        expected, abs=1e-7
    )
    assert [row["prediction"] for row in rows] == (expected > 0.5).tolist()
    assert {row["validation_accuracy"] for row in rows} == {
        ((expected > 0.5) == y)[~train_mask].mean()
    }


def test_cross_validation_matches_per_fold_fits(spark, data_dir):
    keys, x, y = load_training_arrays(data_dir)
    rows = collect_rows(training.penalty_search_cv(spark, data_dir))
    assert [row["c_value"] for row in rows] == [0.0001, 0.01, 1, 100]
    for row in rows:
        z, loss = np.zeros(len(y)), np.zeros(len(y))
        for holdout in (keys % 5 == fold for fold in range(5)):
            w = fit_reference_logistic(x[~holdout], y[~holdout], row["c_value"])
            z[holdout], loss[holdout] = margins(x[holdout], w), losses(
                x[holdout], y[holdout], w
            )
        assert row["n_rows"] == len(y)
        assert (row["log_loss"], row["accuracy"]) == pytest.approx(
            (loss.mean(), ((z > 0) == y).mean())
        )
    assert [row["best"] for row in rows] == [
        row is min(rows, key=lambda r: r["log_loss"]) for row in rows
    ]


def test_each_segment_model_minimises_its_objective(spark, data_dir):
    _, x, y = load_training_arrays(data_dir)
    segments = x[:, [CHURN.names.index("tariff_plan"), CHURN.names.index("age_group")]]
    rows = collect_rows(training.segment_models(spark, data_dir))
    assert len(rows) == len(np.unique(segments, axis=0))
    for row in rows:
        segment_mask = (segments == (row["tariff_plan"], row["age_group"])).all(axis=1)
        xs, ys = x[segment_mask], y[segment_mask]
        assert (row["n_rows"], row["n_churned"]) == (len(ys), ys.sum())
        if len(set(ys)) == 1:
            assert row["objective"] is row["intercept"] is row["weights"] is None
        else:
            min_objective = objective(xs, ys, fit_reference_logistic(xs, ys))
            assert row["objective"] == pytest.approx(min_objective, rel=1e-8)
            assert objective(
                xs, ys, [*row["weights"], row["intercept"]]
            ) == pytest.approx(min_objective, rel=1e-8)


def test_segment_batch_size_does_not_change_objectives(spark, monkeypatch):
    features_df = to_feature_df(spark, generate_customers(500))

    def compute_objectives():
        return {
            (row.tariff_plan, row.age_group): row.objective
            for row in fit_segments(features_df).collect()
        }

    single_batch_objectives = compute_objectives()
    monkeypatch.setattr(fitting, "SEGMENTS_PER_WAVE", 2)
    assert compute_objectives() == pytest.approx(single_batch_objectives)


def test_retrained_and_latest_models_are_evaluated_on_unseen_customers(spark, data_dir):
    _, x, y = load_training_arrays(data_dir)
    is_unseen = (
        f"{USABLE} AND customer_id NOT IN (SELECT customer_id FROM customer_features)"
    )
    test_x, test_y = to_arrays(
        fetch_sql_rows(
            data_dir, f"WITH {EXPORT_ROWS} FROM export_rows WHERE {is_unseen}"
        )
    )
    (model_row,) = fetch_sql_rows(
        data_dir, "FROM churn_models ORDER BY model_id DESC LIMIT 1"
    )
    latest_coefficients = [
        *(model_row[f"w_{name}"] for name in CHURN.names),
        model_row["intercept"],
    ]
    models = {"newest": latest_coefficients, "retrained": fit_reference_logistic(x, y)}
    mean_losses = {name: losses(test_x, test_y, w).mean() for name, w in models.items()}
    for row in collect_rows(training.retrain_and_compare(spark, data_dir)):
        w = models.pop(row["candidate"])
        assert row["n_rows"] == len(test_y) > 0
        assert row["log_loss"] == pytest.approx(mean_losses[row["candidate"]])
        assert row["accuracy"] == pytest.approx(
            ((margins(test_x, w) > 0) == test_y).mean()
        )
        assert row["winner"] == (
            row["candidate"] == min(mean_losses, key=mean_losses.get)
        )
    assert not models


def test_reloaded_model_serves_correct_json_responses(spark, data_dir):
    _, x, y = load_training_arrays(data_dir)
    w = fit_reference_logistic(x, y)
    responses = {
        row["customer_id"]: row
        for row in collect_rows(training.training_serving_check(spark, data_dir))
    }
    rows = fetch_sql_rows(
        data_dir,
        f"SELECT customer_id, {COMPLETE} AS complete, [{FEATURES}] AS x FROM customer_features",
    )
    assert len(responses) == len(rows)
    for row in rows:
        response = list(responses[row["customer_id"]].values())[1:]
        if row["complete"]:
            p = probabilities(np.array(row["x"]), w)
            assert response == [200, int(p > 0.5), pytest.approx(p, abs=1e-7), True]
        else:
            assert response == [500, None, None, False]


def test_incremental_updates_approximate_full_fit(spark):
    rows = generate_customers(9000)
    features_df = to_feature_df(spark, rows)
    posterior = ModelPosterior(Model(tuple(CHURN.names), (0.0,) * 13, 0.0), n_rows=0)
    for batch_id in range(3):
        posterior, _ = update_posterior(
            features_df.filter(col("customer_id") % 3 == batch_id), posterior
        )
    x, y = to_arrays(rows)
    assert posterior.n_rows == 9000
    expected = probabilities(x, fit_reference_logistic(x, y))
    assert probabilities(x, posterior.model.coefficients) == pytest.approx(
        expected, abs=0.005
    )
    assert update_posterior(features_df.limit(0), posterior) == (posterior, None)
