"""Test drift-triggered retraining against a day-by-day simulation in DuckDB and NumPy."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from stayscope import CHURN
from stayscope.operators.baseline import Baseline
from stayscope.operators.split import training_quotas
from stayscope.plans import retraining
from stayscope.plans.retraining import (
    RetrainingError,
    retrain_on_drift,
    retraining_ledger,
)
from stayscope.queries import training
from stayscope.queries.common_sql import USABLE
from stayscope.queries.ingest_sql import EXPORT_ROWS
from stayscope.queries.inputs import get_input_paths
from stayscope.queries.monitoring_sql import DAILY_METRICS
from stayscope.sources import tables
from stayscope.sources.baselines import load_baseline
from tests.helpers import (
    assert_same_rows,
    march_timestamp,
    connect_duckdb,
    fit_reference_logistic,
    probabilities,
    collect_rows,
)
from tests.odd_tables import (
    HEADER,
    csv_line,
    generate_customers,
    write_edge_case_tables,
)

COLUMNS = ", ".join([CHURN.key, *CHURN.columns])


def simulate_retraining(data_dir: str):
    """Yield each day with its alerts, outcome and model id, plus the usable feature rows if the table was refreshed."""
    db = connect_duckdb(data_dir)
    db.execute(
        f"CREATE TABLE waiting AS WITH {EXPORT_ROWS} FROM export_rows WHERE customer_id IS NOT NULL"
    )
    db.execute(f"CREATE TABLE merged AS SELECT {COLUMNS} FROM customer_features")
    db.execute("CREATE OR REPLACE VIEW customer_features AS FROM merged")
    [(model_id,)] = db.sql("SELECT max(model_id) FROM churn_models").fetchall()
    skew_alerts_sql = f"SELECT day, feature FROM ({DAILY_METRICS}) WHERE alert AND metric = 'feature_skew'"
    alerts = db.sql(skew_alerts_sql).fetchall()
    for (day,) in db.sql(
        "SELECT DISTINCT ts::DATE FROM traffic_log ORDER BY 1"
    ).fetchall():
        alerted = [name for name in CHURN.names if (day, name) in alerts]
        landed_sql = f"FROM waiting WHERE landed_at::DATE <= '{day}'"
        if not alerted or not db.sql(landed_sql).fetchall():
            yield day, alerted, "no_new_data" if alerted else "no_alert", model_id, None
            continue
        dedup_window = "PARTITION BY customer_id ORDER BY landed_at DESC, file_id DESC, line_no DESC"
        db.execute(
            f"DELETE FROM merged WHERE customer_id IN (SELECT customer_id {landed_sql})"
        )
        db.execute(
            f"INSERT INTO merged SELECT {COLUMNS} {landed_sql} QUALIFY row_number() OVER ({dedup_window}) = 1"
        )
        db.execute(f"DELETE {landed_sql}")
        model_id, alerts = model_id + 1, db.sql(skew_alerts_sql).fetchall()
        yield day, alerted, "retrained", model_id, db.execute(
            f"FROM merged WHERE {USABLE}"
        ).df()


def assert_matches_simulation(result_df, data_dir: str) -> list[str]:
    rows_by_day, outcomes = defaultdict(list), []
    for row in collect_rows(result_df):
        rows_by_day[row["day"]].append(row)
    for day, alerted, outcome, model_id, usable_pdf in simulate_retraining(data_dir):
        rows = rows_by_day.pop(day)
        outcomes.append(outcome)
        assert all(
            (row["alerted"], row["outcome"], row["model_id"])
            == (alerted, outcome, model_id)
            for row in rows
        )
        if usable_pdf is None:
            assert [
                (row["customer_id"], row["split"], row["probability_churn"])
                for row in rows
            ] == [(None,) * 3]
            continue
        rows, usable_pdf = sorted(
            rows, key=lambda row: row["customer_id"]
        ), usable_pdf.sort_values("customer_id")
        assert [row["customer_id"] for row in rows] == usable_pdf.customer_id.tolist()
        x = usable_pdf[CHURN.names].to_numpy(float)
        y = usable_pdf.churn.to_numpy(int)
        train_mask = np.array([row["split"] == "train" for row in rows])
        assert Counter(y[train_mask]) == training_quotas(Counter(y.tolist()))
        expected = probabilities(
            x, fit_reference_logistic(x[train_mask], y[train_mask])
        )
        np.testing.assert_allclose(
            [row["probability_churn"] for row in rows], expected, rtol=0, atol=1e-6
        )
    assert not rows_by_day
    return outcomes


def write_drift_scenario(data_dir, exports: dict[int, tuple]) -> str:
    """Write six days of traffic in which only `status` can alert. The initial feature table and day 1 contain only
    active customers; later days contain inactive ones. `exports` maps each file id to (landing time, customers).
    """
    thresholds = [
        ("feature_skew", name, 0.2 if name == "status" else 2.0) for name in CHURN.names
    ]
    traffic_rows = [
        {
            **row,
            "log_id": 1000 * day + index,
            "ts": march_timestamp(day, 12),
            "logged_at": march_timestamp(day, 12),
            "status": min(day, 2),
        }
        for day in range(1, 7)
        for index, row in enumerate(generate_customers(100))
    ]
    lines = [
        (file_id, line_no, f"{row['customer_id']},{csv_line(row)}")
        for file_id, (_, rows) in exports.items()
        for line_no, row in enumerate(rows, 2)
    ]
    return write_edge_case_tables(
        data_dir,
        customer_features=[{**row, "status": 1} for row in generate_customers(100)],
        traffic_log=[
            {**row, "endpoint": "north"} for row in traffic_rows + traffic_rows[::3]
        ],
        export_files=[
            (file_id, f"{file_id}.csv", landed_at, f"Customer ID,{HEADER}")
            for file_id, (landed_at, _) in exports.items()
        ],
        export_lines=lines,
        alert_thresholds=thresholds,
    )


def run(spark, data_dir: str, workspace, **options):
    sources = (
        tables.TRAFFIC_LOG,
        tables.CUSTOMER_FEATURES,
        tables.CHURN_MODELS,
        tables.ALERT_THRESHOLDS,
    )
    traffic_path, features_path, models_path, thresholds_path = get_input_paths(
        data_dir, *sources
    )
    return retrain_on_drift(
        spark,
        traffic_path,
        data_dir,
        features_path,
        models_path,
        str(workspace),
        thresholds_path,
        **options,
    )


def read_ledger_outcomes(spark, workspace) -> list[tuple]:
    return [
        (row.outcome, row.model_id)
        for row in sorted(retraining_ledger(spark, str(workspace)).read().collect())
    ]


INACTIVE_CUSTOMERS = [{**row, "status": 2} for row in generate_customers(100)]
# Export 1 lands in the last microsecond of day 3, export 2 at the start of day 5; export 3 has no valid customer id.
EXPORTS = {
    1: (march_timestamp(3, 23, 59, 59, 999_999), INACTIVE_CUSTOMERS[:40]),
    2: (march_timestamp(5), INACTIVE_CUSTOMERS[30:]),
    3: (march_timestamp(2), [{**INACTIVE_CUSTOMERS[0], "customer_id": "x"}]),
}


def test_daily_outcomes_and_models_match_simulation(spark, data_dir):
    result_df = training.retrain_on_drift(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<day:date,customer_id:bigint,alerted:array<string>,outcome:string,model_id:bigint,split:string,"
        "probability_churn:double>"
    )
    assert "retrained" in assert_matches_simulation(result_df, data_dir)


def test_interrupted_run_resumes_without_registering_duplicate_models(
    spark, tmp_path, monkeypatch
):
    data_dir = write_drift_scenario(tmp_path / "data", EXPORTS)
    workspace = tmp_path / "workspace"

    def inject_failure(*_):
        raise ConnectionError("made-up failure")

    monkeypatch.setattr(retraining, "DAYS_PER_WAVE", 2)
    run(spark, data_dir, workspace, until=date(2025, 3, 2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(retraining._RetrainingLoop, "_score", inject_failure)
        run(spark, data_dir, workspace)
    assert read_ledger_outcomes(spark, workspace) == [
        ("no_alert", 3),
        ("no_new_data", 3),
    ]

    result_df = run(spark, data_dir, workspace)
    outcomes = assert_matches_simulation(result_df, data_dir)
    assert outcomes == [
        "no_alert",
        "no_new_data",
        "retrained",
        "no_new_data",
        "retrained",
        "no_alert",
    ]
    assert_same_rows(
        collect_rows(run(spark, data_dir, workspace)), collect_rows(result_df)
    )
    registry_df = tables.read_table(spark, f"{workspace}/churn_models")
    assert sorted(row.model_id for row in registry_df.collect()) == [1, 2, 3, 4, 5]

    features_df = tables.scan_feature_table(
        spark, f"{workspace}/feature_tables/day=2025-03-05"
    )
    saved_baseline = load_baseline(spark, f"{workspace}/baselines/day=2025-03-05")
    assert_same_rows(
        collect_rows(saved_baseline.histograms()),
        collect_rows(Baseline.of(features_df).histograms()),
    )
    validation_rows = (
        result_df.filter("model_id = 5 AND split = 'validation'")
        .join(features_df, "customer_id")
        .collect()
    )
    (entry,) = (
        retraining_ledger(spark, str(workspace))
        .read()
        .filter("day = '2025-03-05'")
        .collect()
    )
    assert entry.validation_accuracy == np.mean(
        [(row.probability_churn > 0.5) == row.churn for row in validation_rows]
    )


def test_late_arriving_export_is_merged(spark, tmp_path):
    run(
        spark,
        write_drift_scenario(tmp_path / "first", {1: EXPORTS[1]}),
        tmp_path / "workspace",
        until=date(2025, 3, 4),
    )
    run(
        spark,
        write_drift_scenario(
            tmp_path / "later",
            {1: EXPORTS[1], 2: (march_timestamp(1), INACTIVE_CUSTOMERS[40:])},
        ),
        tmp_path / "workspace",
    )
    assert read_ledger_outcomes(spark, tmp_path / "workspace")[3:] == [
        ("no_new_data", 4),
        ("retrained", 5),
        ("no_alert", 5),
    ]


@pytest.mark.parametrize(
    "fault, message", [({"churn": 0}, "split"), ({"customer_value": 1e200}, "fitted")]
)
def test_training_failure_raises_after_recording_earlier_days(
    spark, tmp_path, fault, message
):
    data_dir = write_drift_scenario(
        tmp_path / "data",
        {
            **EXPORTS,
            2: (march_timestamp(5), [{**row, **fault} for row in INACTIVE_CUSTOMERS]),
        },
    )
    with pytest.raises(RetrainingError, match=f"2025-03-05 cannot be {message}"):
        run(spark, data_dir, tmp_path / "workspace")
    assert read_ledger_outcomes(spark, tmp_path / "workspace")[2:] == [
        ("retrained", 4),
        ("no_new_data", 4),
    ]
    assert tables.read_table(spark, f"{tmp_path}/workspace/churn_models").count() == 4


def test_empty_traffic_returns_no_rows_and_empty_exports_skip_retraining(
    spark, tmp_path
):
    assert training.retrain_on_drift(
        spark, write_edge_case_tables(tmp_path / "idle", traffic_log=[])
    ).isEmpty()
    data_dir = write_edge_case_tables(tmp_path / "stale", export_lines=[])
    assert "retrained" not in assert_matches_simulation(
        training.retrain_on_drift(spark, data_dir), data_dir
    )
