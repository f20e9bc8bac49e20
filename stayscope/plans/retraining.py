"""Drift-triggered retraining: when serving features skew, refresh the feature table from the exports and retrain.

Each day's decision sets the next day's baseline, but days do not need separate jobs. After a retraining, the table
holds all data that had landed by then, regardless of earlier decisions. So for each batch ("wave") of days, all
candidate table snapshots are profiled and compared with the traffic in shared passes, and each day's outcome is derived
from that small result set. Only the snapshots that become active are written, and their fits also share passes.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    desc,
    expr,
    lit,
    try_element_at,
)

from stayscope.functions.clock import day_start, utc_day
from stayscope.functions.features import is_usable
from stayscope.functions.scoring import column_margin, predicted_class, probability
from stayscope.operators.baseline import Baseline
from stayscope.operators.drift import drift_alerts, skew_by_baseline
from stayscope.operators.exports import parse_export_rows
from stayscope.operators.fitting import MAX_ITERATIONS, fit_by_group
from stayscope.operators.refresh import (
    count_spans,
    histograms_at,
    merge_in_steps,
    table_at,
    tables_at,
)
from stayscope.operators.split import stratified_split_by_group, training_quotas
from stayscope.operators.traffic import deduplicate_log, sample_log, with_day
from stayscope.sources.exports import read_exports
from stayscope.sources.registers import register_models
from stayscope.sources.storage import delete_staged, exists, create_local_df, stage
from stayscope.sources.tables import (
    ALERT_THRESHOLDS,
    CHURN_MODELS,
    TRAFFIC_LOG,
    scan_feature_table,
    read_table,
    read_traffic_days,
    overwrite_table,
)
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN

log = logging.getLogger(__name__)

# Bounds the snapshots and models processed together, the alerts collected to the driver, and the work lost on failure.
DAYS_PER_WAVE = 32

NO_ALERT = "no_alert"
NO_NEW_DATA = "no_new_data"
RETRAINED = "retrained"

_LEDGER_SCHEMA = (
    "day date, alerted array<string>, outcome string, model_id bigint, validation_accuracy double, "
    "merged_day date, n_merged bigint"
)
_SCORES_SCHEMA = "customer_id bigint, split string, churn int, prediction int, probability_churn double, day date"


class RetrainingError(ValueError):
    """Raised when no model can be trained on a day's refreshed table. Earlier days are already recorded."""


@dataclass(frozen=True)
class _DayRecord:
    """A ledger row. At the end of the day, the active table is the `merged_day` snapshot, with the `n_merged` updates
    that had landed by then. The defaults are the state before the first day."""

    day: date | None = None
    alerted: Sequence[str] = ()
    outcome: str | None = None
    model_id: int | None = None
    validation_accuracy: float | None = None
    merged_day: date | None = None
    n_merged: int = 0


@dataclass(frozen=True)
class _Updates:
    """Export rows with a non-null customer id, staged and counted by landing day."""

    rows: DataFrame
    counts: Mapping[date, int]

    @classmethod
    def read(cls, spark: SparkSession, exports: str) -> "_Updates":
        keyed = parse_export_rows(read_exports(spark, exports)).filter(
            col(CHURN.key).isNotNull()
        )
        rows = stage(
            keyed.withColumn("day", utc_day("landed_at")), "updates", partitions=["day"]
        )
        return cls(rows, dict(rows.groupBy("day").count().collect()))

    def n_landed_by(self, day: date) -> int:
        return sum(count for landed, count in self.counts.items() if landed <= day)

    def in_steps(
        self, state: _DayRecord, days: Sequence[date]
    ) -> tuple[DataFrame, list[date]]:
        """Return unmerged rows with their `step`, and each step's day: the first of `days` by which its rows landed."""
        # If a late-arriving export has an old landing time, merge all updates again; other rows are unaffected.
        watermark = (
            state.merged_day
            if state.merged_day and self.n_landed_by(state.merged_day) == state.n_merged
            else None
        )
        pending_days = [
            landed
            for landed in self.counts
            if (watermark or date.min) < landed <= days[-1]
        ]
        merge_days = {
            landed: min(day for day in days if day >= landed) for landed in pending_days
        }
        step_days = sorted(set(merge_days.values()))
        step_col = _map_column_values(
            "day",
            {landed: step_days.index(day) + 1 for landed, day in merge_days.items()},
        ).cast("int")
        return (
            self.rows.filter(col("day").isin(pending_days))
            .withColumn("step", step_col)
            .drop("day"),
            step_days,
        )


def retraining_ledger(spark: SparkSession, workspace: str) -> VersionedTable:
    """Return the ledger of processed days: `alerted` features, `outcome`, and the resulting active model and table."""
    return VersionedTable(spark, f"{workspace}/ledger", _LEDGER_SCHEMA, ["day"])


def retrain_on_drift(
    spark: SparkSession,
    traffic: str,
    exports: str,
    feature_table: str,
    models: str,
    workspace: str,
    thresholds: str | None = None,
    until: date | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Process the traffic log by day, retraining on each day that has both feature skew and unmerged exports.

    A day's outcome is "no_alert", "no_new_data" or "retrained". Retraining merges every update that landed before the
    day's end, fits and registers a model, and makes the merged table the baseline from the next day on.

    `workspace` holds the daily `ledger` and the registry `churn_models`, which starts as a copy of `models`. Its
    `feature_tables`, `baselines` and `scores` have one `day=<date>` partition per retraining, usable by other jobs.
    A run resumes after the ledger's last day and never registers a model twice. A recorded day is final, so on a live
    log pass the last complete day as `until`. Fails on a day whose table has fewer than two rows in a class or on
    either side of the split, or cannot be fitted.

    Returns one row per usable customer for each retrained day, and one row with a null customer for every other day.
    """
    ledger = retraining_ledger(spark, workspace)
    thresholds_df = ALERT_THRESHOLDS.read_or_empty(spark, thresholds)
    if last_entry := ledger.read().orderBy(desc("day")).first():
        state = _DayRecord(*last_entry)
    else:
        state = _DayRecord(
            model_id=CHURN_MODELS.read(spark, models).agg(F.max("model_id")).first()[0]
        )

    if days := _days_with_traffic(TRAFFIC_LOG.read(spark, traffic), state.day, until):
        updates = _Updates.read(spark, exports)
        loop = _RetrainingLoop(
            spark,
            traffic,
            updates,
            feature_table,
            models,
            thresholds_df,
            workspace,
            max_iter,
        )
        for start in range(0, len(days), DAYS_PER_WAVE):
            state = loop.run_wave(state, days[start : start + DAYS_PER_WAVE])
        delete_staged(updates.rows)
    return _outcomes_by_customer(ledger.read(), f"{workspace}/scores")


@dataclass(frozen=True)
class _RetrainingLoop:
    spark: SparkSession
    traffic: str
    updates: _Updates
    feature_table: str
    models: str
    limits: DataFrame
    workspace: str
    max_iter: int

    def run_wave(self, state: _DayRecord, days: Sequence[date]) -> _DayRecord:
        """Plan and run retraining for `days`, committing the ledger after all other writes. Returns the last record."""
        updates, step_days = self.updates.in_steps(state, days)
        spans = stage(
            merge_in_steps(self._table_in_force(state), updates, len(step_days)),
            "spans",
        )
        histograms = histograms_at(spans, range(len(step_days) + 1))
        Baseline.from_histograms(histograms.filter("step = 0")).require_values()
        records, schedule = _plan_retraining(
            state, days, step_days, self._alerts(days, histograms), self.updates
        )
        trained, error = self._retrain(spans, histograms, schedule)
        delete_staged(spans)

        failed_day = min(set(schedule.values()) - set(trained), default=date.max)
        entries = []
        ledger = retraining_ledger(self.spark, self.workspace)
        for record in (record for record in records if record.day < failed_day):
            model_id, accuracy = trained.get(record.day, (state.model_id, None))
            state = replace(record, model_id=model_id, validation_accuracy=accuracy)
            entries.append(astuple(state))
        if entries:
            ledger.upsert(
                create_local_df(self.spark, entries, _LEDGER_SCHEMA).coalesce(1),
                ledger.next_version(),
            )
        if error:
            raise RetrainingError(f"The table of {failed_day} {error}")
        return state

    def _table_in_force(self, state: _DayRecord) -> DataFrame:
        if state.merged_day is None:
            return scan_feature_table(self.spark, self.feature_table)
        return read_table(
            self.spark, f"{self.workspace}/feature_tables/day={state.merged_day}"
        )

    def _alerts(
        self, days: Sequence[date], histograms: DataFrame
    ) -> set[tuple[int, date, str]]:
        """Return each (step, day, feature) that would alert if that step's table were the baseline."""
        sample = with_day(
            sample_log(read_traffic_days(self.spark, self.traffic, days[0], days[-1]))
        )
        skew = skew_by_baseline(
            deduplicate_log(sample.select("log_id", "day", *CHURN.names)),
            histograms,
            "step",
        )
        evaluated = drift_alerts(
            skew.selectExpr("*", "'feature_skew' AS metric", "distance AS value"),
            self.limits,
        )
        return set(
            map(
                tuple,
                evaluated.filter("alert").select("step", "day", "feature").collect(),
            )
        )

    def _retrain(
        self, spans: DataFrame, histograms: DataFrame, schedule: Mapping[int, date]
    ) -> tuple[dict[date, tuple[int, float]], str | None]:
        """Retrain up to the first failure. Returns each day's model id and validation accuracy, and any error."""
        schedule, error = _steps_before_first_error(
            schedule, _find_split_errors(spans, list(schedule))
        )
        if not schedule:
            return {}, error
        tables = self._write_days(
            lambda step: table_at(spans, step), "feature_tables", schedule
        )
        split_df = stratified_split_by_group(
            tables.filter(is_usable()), "step", CHURN.label.name, [CHURN.key]
        )
        fits = fit_by_group(
            split_df.filter("split = 'train'"),
            "step",
            list(schedule),
            max_iter=self.max_iter,
        )
        convergence_error = f"No minimum was reached in {self.max_iter} iterations"
        errors = {
            step: f"cannot be fitted. {fit.failure or convergence_error}"
            for step, fit in fits.items()
            if not fit.converged
        }
        schedule, error = _steps_before_first_error(schedule, errors, error)
        if not schedule:
            return {}, error

        # Write the baselines before registering, so that every registered model can be monitored.
        self._write_days(
            _make_step_filter(histograms.coalesce(1)), "baselines", schedule
        )
        models_by_run = {
            f"drift-{day}": fits[step].model for step, day in schedule.items()
        }
        model_ids = dict(
            zip(
                schedule,
                register_models(
                    self.spark, models_by_run, self.workspace, self.models
                ).values(),
                strict=True,
            )
        )
        scores = self._write_days(
            _make_step_filter(self._score(split_df, model_ids)), "scores", schedule
        )
        validation_df = scores.filter("split = 'validation'")
        accuracies = dict(
            validation_df.groupBy("step")
            .agg(expr("avg(int(prediction = churn))"))
            .collect()
        )
        for step, model_id in model_ids.items():
            log.info(
                "Model %d of %s has validation accuracy %.4f",
                model_id,
                schedule[step],
                accuracies[step],
            )
        return {
            day: (model_ids[step], accuracies[step]) for step, day in schedule.items()
        }, error

    def _score(self, df: DataFrame, model_ids: Mapping[int, int]) -> DataFrame:
        """Score each step's rows with its model as stored in the registry. One model per step is broadcast."""
        registry = read_table(self.spark, f"{self.workspace}/{CHURN_MODELS.name}")
        models = registry.filter(col("model_id").isin(list(model_ids.values()))).select(
            _map_column_values(
                "model_id", {model_id: step for step, model_id in model_ids.items()}
            ).alias("step"),
            array(*(f"w_{name}" for name in CHURN.names), "intercept").alias(
                "coefficients"
            ),
        )
        z = column_margin("coefficients", CHURN.names)
        prediction_cols = predicted_class(z).alias("prediction"), probability(z).alias(
            "probability_churn"
        )
        return df.join(broadcast(models), "step").select(
            CHURN.key, "split", "churn", *prediction_cols, "step"
        )

    def _write_days(
        self,
        get_step_df: Callable[[int], DataFrame],
        table_name: str,
        schedule: Mapping[int, date],
    ) -> DataFrame:
        """Overwrite a table's scheduled day partitions and read them back with their `step`.

        Each partition is written separately to avoid shuffling or sorting rows by day.
        """
        path = f"{self.workspace}/{table_name}"
        for step, day in schedule.items():
            overwrite_table(get_step_df(step), f"{path}/day={day}")
        reader = self.spark.read.option("basePath", path)
        written = reader.parquet(*(f"{path}/day={day}" for day in schedule.values()))
        return written.withColumn(
            "step",
            _map_column_values("day", {day: step for step, day in schedule.items()}),
        )


def _make_step_filter(df: DataFrame) -> Callable[[int], DataFrame]:
    return lambda step: df.filter(col("step") == step).drop("step")


def _map_column_values(column_name: str, values: Mapping) -> Column:
    """Look up a column's value in a small mapping, returning null for missing keys."""
    entries = [lit(part) for entry in values.items() for part in entry]
    return (
        try_element_at(create_map(*entries), col(column_name)) if values else lit(None)
    )


def _days_with_traffic(
    traffic: DataFrame, after: date | None, until: date | None
) -> list[date]:
    if after:
        traffic = traffic.filter(col("ts") >= day_start(after + timedelta(days=1)))
    if until:
        traffic = traffic.filter(col("ts") < day_start(until + timedelta(days=1)))
    return sorted(
        day
        for (day,) in traffic.select(utc_day("ts").alias("day"))
        .distinct()
        .dropna()
        .collect()
    )


def _plan_retraining(
    state: _DayRecord,
    days: Sequence[date],
    step_days: Sequence[date],
    alerts: set[tuple[int, date, str]],
    updates: _Updates,
) -> tuple[list[_DayRecord], dict[int, date]]:
    """Return each day's alerts and outcome, and a schedule mapping each step to retrain on to its activation day."""
    records, schedule, active_step = [], {}, 0
    for day in days:
        alerted = [name for name in CHURN.names if (active_step, day, name) in alerts]
        state = replace(
            state,
            day=day,
            alerted=alerted,
            outcome=NO_NEW_DATA if alerted else NO_ALERT,
        )
        latest_step = sum(step_day <= day for step_day in step_days)
        if alerted and latest_step > active_step:
            state = replace(
                state,
                outcome=RETRAINED,
                merged_day=day,
                n_merged=updates.n_landed_by(day),
            )
            active_step, schedule[latest_step] = latest_step, day
        records.append(state)
    return records, schedule


def _find_split_errors(spans: DataFrame, steps: Sequence[int]) -> dict[int, str]:
    classes = tables_at(
        count_spans(spans.filter(is_usable()), [CHURN.label.name]), steps
    )
    counts = classes.groupBy("step", CHURN.label.name).sum("n").collect()
    class_sizes = {(step, label): size for step, label, size in counts}
    errors = {}
    for step in steps:
        try:
            training_quotas(
                {label: class_sizes.get((step, label), 0) for label in (0, 1)}
            )
        except ValueError as error:
            errors[step] = f"cannot be split. {error}"
    return errors


def _steps_before_first_error(
    schedule: Mapping[int, date],
    errors: Mapping[int, str],
    later_error: str | None = None,
) -> tuple[Mapping[int, date], str | None]:
    """Return the scheduled steps before the first failed step, and that step's error."""
    if not errors:
        return schedule, later_error
    return {step: day for step, day in schedule.items() if step < min(errors)}, errors[
        min(errors)
    ]


def _outcomes_by_customer(ledger: DataFrame, scores_path: str) -> DataFrame:
    spark = ledger.sparkSession
    is_retrained = col("outcome") == RETRAINED
    scored = (
        spark.read.schema(_SCORES_SCHEMA).parquet(scores_path)
        if exists(spark, scores_path)
        else create_local_df(spark, [], _SCORES_SCHEMA)
    )
    # The ledger has one small row per calendar day, so it is safe to broadcast.
    days = ledger.select("day", "alerted", "outcome", "model_id")
    customers = scored.join(broadcast(days.filter(is_retrained)), "day")
    outcomes = customers.unionByName(
        days.filter(~is_retrained), allowMissingColumns=True
    )
    return outcomes.select(
        "day", CHURN.key, "alerted", "outcome", "model_id", "split", "probability_churn"
    )
