"""One model release per export file, deployed only if it passes every quality gate.

Runs are batched through each step, so thirty runs take as many passes over the data as one, and a large file is
distributed across all tasks. A run that fails a gate is stopped with a reason and does not block the others.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, when

from stayscope.functions.features import is_usable
from stayscope.functions.scoring import column_margin, probability
from stayscope.model import Model
from stayscope.operators.baseline import histograms_by_group
from stayscope.operators.exports import (
    validate_headers,
    parse_export_rows,
    format_header_error,
)
from stayscope.operators.fitting import MAX_ITERATIONS, fit_by_group
from stayscope.operators.joins import lookup_join
from stayscope.operators.split import stratified_split_by_group, training_quotas
from stayscope.plans.training import serve_rows
from stayscope.sources.exports import Exports, read_exports
from stayscope.sources.models import COEFFICIENTS_SCHEMA, model_from_terms, model_terms
from stayscope.sources.registers import record_deployments, register_models
from stayscope.sources.storage import exists, is_broadcastable, create_local_df
from stayscope.sources.tables import Options
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN

log = logging.getLogger(__name__)

# Limits the number of runs whose counts and models are held in memory at once.
RUNS_PER_WAVE = 500

DEPLOYED = "deployed"

_FEATURES_SCHEMA = f"line_no bigint, {CHURN.columns_ddl}"
_SCORES_SCHEMA = "line_no bigint, split string, churn int, prediction int, probability_churn double, sound boolean"
_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, outcome string, reason string, n_rows bigint, "
    "n_usable bigint, validation_accuracy double, model_id bigint, deployment_id bigint"
)


@dataclass
class _RunRecord:
    """A run's pending ledger entry. The run is active until it has an outcome."""

    file_id: int
    file_name: str
    landed_at: datetime | None
    outcome: str | None = None
    reason: str | None = None
    n_rows: int = 0
    n_usable: int = 0
    validation_accuracy: float | None = None
    model_id: int | None = None
    deployment_id: int | None = None

    def stop(self, outcome: str, reason: str) -> None:
        self.outcome, self.reason = outcome, reason
        log.warning(
            "The release of %s has stopped (%s): %s", self.file_name, outcome, reason
        )


@dataclass(frozen=True)
class _RunPartitionedTable:
    """A table partitioned by `file_id`, where each run overwrites only its own partition."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Options | None = None

    def write(self, df: DataFrame) -> None:
        writer = (
            df.write.format(self.file_format)
            .options(**(self.options or {}))
            .partitionBy("file_id")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def read(self, schema: str) -> DataFrame:
        schema = f"{schema}, file_id bigint"
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.format(self.file_format)
            .options(**(self.options or {}))
            .schema(schema)
            .load(self.path)
        )


def release_ledger(spark: SparkSession, workspace: str) -> VersionedTable:
    """Return the ledger of finished runs. `outcome` is either "deployed" or a failure with a `reason`: "bad_header",
    "no_rows", "too_few", "not_converged" or "failed_check"."""
    return VersionedTable(spark, f"{workspace}/ledger", _LEDGER_SCHEMA, ["file_id"])


def release_each_export(
    spark: SparkSession,
    exports: str,
    workspace: str,
    endpoint: str,
    file_format: str = "parquet",
    options: Options | None = None,
    models: str | None = None,
    deployments: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run a separate release on each export's rows, and deploy those that pass in landing order.

    Writes the `feature_store` (with the given format and options) and the `models`, `scores` and `baselines` tables
    to `workspace`; a run's partition in these can be passed to other jobs. Also writes the `ledger` of all runs and
    the `churn_models` and `model_deployments` registries, which start as copies of `models` and `deployments`.

    Exports already in the ledger are skipped, so the job can be rerun after an interruption or when new exports
    land. Returns the scored usable rows of the deployed runs, and one row with `line_no` 0 for each stopped run.
    """
    export_data = read_exports(spark, exports)
    ledger = release_ledger(spark, workspace)
    feature_store = _RunPartitionedTable(
        spark, f"{workspace}/feature_store", file_format, options
    )
    models_table, scores_table, baselines_table = (
        _RunPartitionedTable(spark, f"{workspace}/{name}")
        for name in ("models", "scores", "baselines")
    )

    while runs := _get_pending_runs(export_data, ledger):
        features_df = _stage_run_data(export_data, _active_runs(runs), feature_store)
        if active_runs := _active_runs(runs):
            usable_df = features_df.filter(_run_filter(active_runs) & is_usable())
            split_df = stratified_split_by_group(
                usable_df, "file_id", CHURN.label.name, ["file_id", "line_no"]
            )
            fitted_models = _fit_and_reload(
                split_df.filter("split = 'train'"), active_runs, models_table, max_iter
            )
            _validate_serving(split_df, _active_runs(runs), fitted_models, scores_table)
            if active_runs := _active_runs(runs):
                # Write the baseline before deploying, so no model serves traffic that cannot be monitored.
                baselines_table.write(
                    histograms_by_group(
                        features_df.filter(_run_filter(active_runs)), "file_id"
                    )
                )
                validated_models = {
                    f"export-{run.file_id}": fitted_models[run.file_id]
                    for run in active_runs
                }
                model_ids = register_models(spark, validated_models, workspace, models)
                deployment_ids = record_deployments(
                    spark, model_ids, endpoint, workspace, deployments
                )
                for run, name in zip(active_runs, validated_models, strict=True):
                    run.outcome, run.model_id, run.deployment_id = (
                        DEPLOYED,
                        model_ids[name],
                        deployment_ids[name],
                    )
        entries = [[getattr(run, name) for name in ledger.columns] for run in runs]
        ledger.upsert(
            create_local_df(spark, entries, _LEDGER_SCHEMA).coalesce(1),
            ledger.next_version(),
        )
    return _outcomes_by_line(
        ledger.read().select("file_id", "outcome", "model_id"),
        scores_table.read(_SCORES_SCHEMA),
    )


def _active_runs(runs: Sequence[_RunRecord]) -> list[_RunRecord]:
    return [run for run in runs if run.outcome is None]


def _run_filter(runs: Iterable[_RunRecord]) -> Column:
    return col("file_id").isin([run.file_id for run in runs])


def _get_pending_runs(exports: Exports, ledger: VersionedTable) -> list[_RunRecord]:
    pending_df = validate_headers(exports.files).join(
        ledger.read(), "file_id", "left_anti"
    )
    runs = []
    for file in (
        pending_df.orderBy("landed_at", "file_id")
        .limit(RUNS_PER_WAVE)
        .toArrow()
        .to_pylist()
    ):
        runs.append(_RunRecord(file["file_id"], file["file_name"], file["landed_at"]))
        if not file["valid"]:
            runs[-1].stop(
                "bad_header",
                f"The file {format_header_error(file['missing_headers'], file['doubled_headers'])}",
            )
    return runs


def _stage_run_data(
    exports: Exports, runs: Sequence[_RunRecord], feature_store: _RunPartitionedTable
) -> DataFrame:
    """Write the runs' rows to the feature store and read them back. Stops runs with too few rows to split."""
    run_exports = Exports(
        exports.files.filter(_run_filter(runs)), exports.lines.filter(_run_filter(runs))
    )
    feature_store.write(
        parse_export_rows(run_exports).select("file_id", "line_no", *CHURN.columns)
    )
    features_df = feature_store.read(_FEATURES_SCHEMA).filter(_run_filter(runs))
    label = when(is_usable(), col(CHURN.label.name))
    counts = {
        (file_id, value): n
        for file_id, value, n in features_df.groupBy("file_id", label).count().collect()
    }
    for run in runs:
        class_sizes = {value: counts.get((run.file_id, value), 0) for value in (0, 1)}
        run.n_usable = sum(class_sizes.values())
        run.n_rows = run.n_usable + counts.get((run.file_id, None), 0)
        try:
            training_quotas(class_sizes)
        except ValueError as error:
            run.stop("too_few" if run.n_usable else "no_rows", str(error))
    return features_df


def _fit_and_reload(
    train_df: DataFrame,
    runs: Sequence[_RunRecord],
    saved: _RunPartitionedTable,
    max_iter: int,
) -> dict[int, Model]:
    """Fit, save and reload each run's model. Stops runs that do not converge or whose saved model is invalid."""
    fit_results = fit_by_group(
        train_df, "file_id", [run.file_id for run in runs], max_iter=max_iter
    )
    for run in runs:
        if not fit_results[run.file_id].converged:
            run.stop(
                "not_converged",
                fit_results[run.file_id].failure
                or f"No minimum was reached in {max_iter} iterations",
            )
    terms = [
        (run.file_id, *term)
        for run in _active_runs(runs)
        for term in model_terms(fit_results[run.file_id].model)
    ]
    saved.write(
        create_local_df(
            saved.spark, terms, f"file_id bigint, {COEFFICIENTS_SCHEMA}"
        ).coalesce(1)
    )

    reloaded_models = {}
    terms_by_file = {run.file_id: [] for run in _active_runs(runs)}
    for term in sorted(
        saved.read(COEFFICIENTS_SCHEMA)
        .filter(_run_filter(_active_runs(runs)))
        .collect()
    ):
        terms_by_file[term.file_id].append(term)
    for run in _active_runs(runs):
        try:
            reloaded_models[run.file_id] = model_from_terms(
                terms_by_file[run.file_id], saved.path
            )
        except ValueError as error:
            run.stop("failed_check", str(error))
    return reloaded_models


def _validate_serving(
    df: DataFrame,
    runs: Sequence[_RunRecord],
    models: dict[int, Model],
    scores_table: _RunPartitionedTable,
) -> None:
    """Serve every row as a JSON request and store the responses. Stops runs with a response that is invalid or
    differs from the score computed directly from the model."""
    coefficients = [(file_id, model.coefficients) for file_id, model in models.items()]
    coefficients_df = broadcast(
        create_local_df(
            scores_table.spark,
            coefficients,
            "file_id bigint, coefficients array<double>",
        )
    )
    expected_df = df.join(coefficients_df, "file_id").withColumn(
        "own", probability(column_margin("coefficients", CHURN.names))
    )
    served_df = serve_rows(
        expected_df,
        "coefficients",
        ["file_id", "line_no", "split", "churn", "coefficients", "own"],
    )
    is_valid = expr("(passed AND abs(probability_churn - own) <= 1e-9) IS TRUE")
    scores_table.write(
        served_df.withColumn("sound", is_valid).drop(
            "coefficients", "own", "http_status", "passed"
        )
    )

    accuracy = expr("avg(if(split = 'validation', int(prediction = churn), null))")
    metrics_df = (
        scores_table.read(_SCORES_SCHEMA)
        .filter(_run_filter(runs))
        .groupBy("file_id")
        .agg(count_if("sound"), accuracy)
    )
    metrics_by_file = {file_id: metrics for file_id, *metrics in metrics_df.collect()}
    for run in runs:
        n_valid, run.validation_accuracy = metrics_by_file.get(run.file_id, (0, None))
        if n_valid != run.n_usable:
            run.stop(
                "failed_check",
                f"{n_valid} of {run.n_usable} rows get a sound answer as JSON requests",
            )


def _outcomes_by_line(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    is_deployed = col("outcome") == DEPLOYED
    deployed_df = lookup_join(
        scores_df, runs_df.filter(is_deployed), "file_id", is_broadcastable(runs_df)
    )
    stopped_df = runs_df.filter(~is_deployed).withColumn("line_no", lit(0))
    combined_df = deployed_df.unionByName(stopped_df, allowMissingColumns=True)
    return combined_df.select(
        "file_id", "line_no", "outcome", "model_id", "split", "probability_churn"
    )
