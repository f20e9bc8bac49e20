"""End-to-end release pipeline, from raw exports to a registered, deployed and monitored model."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayscope.model import Model
from stayscope.operators.fitting import MAX_ITERATIONS
from stayscope.operators.scoring import score
from stayscope.plans.ingest import load_feature_table
from stayscope.plans.monitoring import build_baseline
from stayscope.plans.training import new_run_id, serve_rows, train_churn_model
from stayscope.sources.models import load_model
from stayscope.sources.registers import record_deployments, register_models
from stayscope.sources.storage import is_write_complete, create_local_df
from stayscope.sources.tables import overwrite_table
from stayscope.sources.versioned import next_snapshot_path

log = logging.getLogger(__name__)

_LOAD_REPORT_SCHEMA = (
    "snapshot string, schema string, n_rows bigint, n_refused_files bigint"
)
_LINE_KEYS = ("file_id", "line_no")


def release(
    spark: SparkSession,
    exports: str,
    workspace: str,
    endpoint: str,
    models: str | None = None,
    deployments: str | None = None,
    run_id: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Load the exports, train, register and deploy the model, and save the monitoring baseline.

    `workspace` holds the `feature_table`, the registries `churn_models` and `model_deployments`, which start
    as copies of `models` and `deployments`, and `runs/<run_id>` with this run's model, scores and baseline.
    Each run loads a new feature table snapshot and stays pinned to it, regardless of later runs. Its rows and the
    stored scores include `file_id` and `line_no`; the split is keyed on these, so it does not shuffle any rows.

    The run aborts if a stage fails, the fit does not converge, or the model scores its validation rows
    differently when served as JSON requests. Rerunning with the same `run_id` resumes after
    the last completed stage. Run one release at a time per workspace. Returns the scored rows.
    """
    run_id = run_id or new_run_id()
    run_dir = f"{workspace}/runs/{run_id}"
    log.info("Release %s; pass this run id to resume it", run_id)

    def run_stage(output_name: str, stage_fn: Callable[[], object]) -> None:
        if is_write_complete(spark, f"{run_dir}/{output_name}"):
            log.info("Keeping the finished %s", output_name)
        else:
            stage_fn()

    def load() -> None:
        snapshot = next_snapshot_path(spark, f"{workspace}/feature_table")
        report = load_feature_table(
            spark,
            exports,
            snapshot,
            refusals=f"{run_dir}/refused_files",
            keep=_LINE_KEYS,
        )
        row = (
            snapshot.rpartition("/")[2],
            report.schema,
            report.n_rows,
            report.n_refused_files,
        )
        overwrite_table(
            create_local_df(spark, [row], _LOAD_REPORT_SCHEMA), f"{run_dir}/load_report"
        )

    run_stage("load_report", load)
    snapshot = (
        spark.read.schema(_LOAD_REPORT_SCHEMA)
        .parquet(f"{run_dir}/load_report")
        .first()
        .snapshot
    )
    feature_table = f"{workspace}/feature_table/{snapshot}"
    get_saved_model = cache(lambda: load_model(spark, f"{run_dir}/model"))

    def train() -> None:
        training = train_churn_model(
            spark, feature_table, f"{run_dir}/model", max_iter=max_iter, key=_LINE_KEYS
        )
        if not training.converged:
            raise RuntimeError(
                f"The fit has not converged in {max_iter} iterations; nothing was registered"
            )
        _require_serving_parity(
            training.scored.filter("split = 'validation'"), get_saved_model()
        )
        overwrite_table(score(training.scored, get_saved_model()), f"{run_dir}/scores")

    run_stage("scores", train)
    # Build the baseline before deploying, so that a model never serves traffic that cannot be monitored.
    run_stage(
        "baseline/profile",
        lambda: build_baseline(
            spark, feature_table, f"{run_dir}/model", f"{run_dir}/baseline"
        ),
    )
    model_id = register_model(spark, get_saved_model(), workspace, run_id, models)
    deployment_id = record_deployment(
        spark, model_id, endpoint, workspace, run_id, deployments
    )
    log.info("Model %d serves %s as deployment %d", model_id, endpoint, deployment_id)
    return (
        spark.read.parquet(f"{run_dir}/scores")
        .drop(*_LINE_KEYS)
        .withColumn("model_id", lit(model_id).cast("bigint"))
    )


def _require_serving_parity(scored: DataFrame, model: Model) -> None:
    served = serve_rows(
        scored.withColumnRenamed("probability_churn", "expected"), model, ["expected"]
    )
    n_mismatches = served.filter(
        "(passed AND abs(probability_churn - expected) <= 1e-9) IS NOT TRUE"
    ).count()
    if n_mismatches:
        raise RuntimeError(
            f"{n_mismatches} validation rows get a wrong answer as JSON requests; nothing was registered"
        )


def register_model(
    spark: SparkSession,
    model: Model,
    workspace: str,
    run_id: str,
    source: str | None = None,
) -> int:
    """Add the model to the workspace's registry and return its `model_id`. Idempotent per `run_id`."""
    return register_models(spark, {run_id: model}, workspace, source)[run_id]


def record_deployment(
    spark: SparkSession,
    model_id: int,
    endpoint: str,
    workspace: str,
    run_id: str,
    source: str | None = None,
) -> int:
    """Record that the model serves all of the endpoint's traffic from now on. Idempotent per `run_id`."""
    return record_deployments(spark, {run_id: model_id}, endpoint, workspace, source)[
        run_id
    ]
