"""Fit the churn model: L2-regularised logistic regression on unscaled features.

The objective is ½(‖w‖² + b²) + C · Σ ln(1 + exp(−s·(w·x + b))) with s = 2·label − 1. MLlib cannot express
it, because it never regularises the intercept and zeroes the weight of a constant column. On unscaled
features its solver also needs about 170 passes over the data. Newton's method needs about five, and any
number of models (one per fold or segment) can share those passes.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from stayscope.functions.features import is_usable
from stayscope.functions.literals import sql_array, sql_literal
from stayscope.functions.scoring import column_margin
from stayscope.model import Model
from stayscope.operators import newton
from stayscope.operators.evaluation import evaluate_predictions
from stayscope.sources.storage import cached, create_local_df, materialize
from stayscope.spec import CHURN, SEGMENT_COLUMNS, FeatureSpec

log = logging.getLogger(__name__)

# Serialise this small module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(newton)

# Default inverse regularisation strength C and iteration limit for training.
PENALTY_C = 1.0
MAX_ITERATIONS = 1000

# Grid of C values for cross-validation.
C_CANDIDATES = (0.0001, 0.01, 1.0, 100.0)

# Batch size for segment models, which limits the sums collected to the driver in one pass.
SEGMENTS_PER_WAVE = 1_000

_SEGMENT_MODEL_SCHEMA = (
    "_group bigint, objective double, intercept double, weights array<double>"
)


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model with solver diagnostics. `precision` is the objective's Hessian (inverse covariance)."""

    model: Model
    objective: float
    n_rows: int
    passes: int
    converged: bool
    precision: np.ndarray
    failure: str | None = None


def build_ridge_problem(
    spec: FeatureSpec, c: float, groups: Sequence[int] = (0,)
) -> newton.Problem:
    if not c > 0:
        raise ValueError(f"The penalty setting C must be positive, not {c}")
    n_coefficients = len(spec.features) + 1
    return newton.Problem(
        c, tuple(groups), np.zeros(n_coefficients), np.eye(n_coefficients)
    )


def build_design_matrix(
    table: DataFrame, spec: FeatureSpec, group: Column | None = None
) -> DataFrame:
    """Return the usable rows in the solver's input format: group ID, signed label and features."""
    group = lit(0) if group is None else group
    solver_cols = {
        "_group": group.cast("bigint"),
        "_sign": expr(f"double(2 * {spec.label.name} - 1)"),
    }
    return (
        table.filter(is_usable(spec))
        .withColumns(solver_cols)
        .selectExpr("_group", "_sign", *spec.names)
    )


def solve(
    design_df: DataFrame,
    problems: Sequence[newton.Problem],
    spec: FeatureSpec,
    max_iter: int = MAX_ITERATIONS,
    keep_going: bool = False,
) -> list[FitResult]:
    """Minimise all problems together, with one pass over `design_df` per iteration. Cache it beforehand.

    Every pass is full-batch and counts towards `max_iter`, including the first, which computes the warm start.
    Rows needed only by converged problems are no longer sent to Python. A numeric overflow raises an error
    unless `keep_going` is set, in which case it is recorded in that fit's `failure` and the others continue.
    """
    if max_iter < 1:
        raise ValueError(f"A fit takes at least one iteration, not {max_iter}")
    solvers = [newton.NewtonSolver(problem) for problem in problems]
    failures = {}

    def get_active_ids() -> list[int]:
        return [
            i
            for i, solver in enumerate(solvers)
            if not solver.converged and i not in failures
        ]

    def run_step(
        step: Callable[[np.ndarray], None], problem_id: int, sums: np.ndarray
    ) -> None:
        try:
            step(sums)
        except ValueError as error:
            if not keep_going:
                raise
            failures[problem_id] = str(error)

    def filter_design(problem_ids: Iterable[int]) -> DataFrame:
        groups = sorted(
            {
                group
                for problem_id in problem_ids
                for group in problems[problem_id].groups
            }
        )
        return design_df.filter(
            f"_group IN ({', '.join(map(sql_literal, groups)) or 'null'})"
        )

    warm_start_task = partial(newton.task_proposal, dict(enumerate(problems)))
    for problem_id, sums in _aggregate_partition_sums(
        filter_design(range(len(problems))), warm_start_task
    ).items():
        run_step(solvers[problem_id].start_from, problem_id, sums)
    empty_sums = newton.zero_sums(len(spec.features) + 1)
    passes = 1
    while passes < max_iter and (active := get_active_ids()):
        task = partial(
            newton.task_sums,
            {i: problems[i] for i in active},
            {i: solvers[i].weights for i in active},
        )
        totals = _aggregate_partition_sums(filter_design(active), task)
        for problem_id in active:
            run_step(
                solvers[problem_id].advance,
                problem_id,
                totals.get(problem_id, empty_sums),
            )
        passes += 1
    if get_active_ids():
        log.warning("The fit has not converged after %d iterations", passes)
    return [
        _to_fit_result(solver, spec, passes, failures.get(i))
        for i, solver in enumerate(solvers)
    ]


def _aggregate_partition_sums(
    design_df: DataFrame, task: Callable
) -> dict[int, np.ndarray]:
    """Aggregate partial sums in a shuffle, so the collected result does not grow with the partition count."""
    partial_sums = design_df.mapInArrow(
        task, "problem bigint, slot bigint, value double"
    )
    totals = (
        partial_sums.groupBy("problem", "slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    problem_ids, slots, values = (column.to_numpy() for column in totals.columns)
    order = np.lexsort((slots, problem_ids))
    unique_ids = np.unique(problem_ids).tolist()
    return (
        dict(zip(unique_ids, np.split(values[order], len(unique_ids)), strict=True))
        if unique_ids
        else {}
    )


def _to_fit_result(
    solver: newton.NewtonSolver, spec: FeatureSpec, passes: int, failure: str | None
) -> FitResult:
    *weights, intercept = solver.best.tolist()
    model = Model(tuple(spec.names), tuple(weights), intercept)
    return FitResult(
        model,
        float(solver.objective),
        solver.n_rows,
        passes,
        solver.converged,
        solver.hessian,
        failure,
    )


def fit_logistic(
    table: DataFrame,
    spec: FeatureSpec = CHURN,
    c: float = PENALTY_C,
    max_iter: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit one model to the usable rows. Raise ValueError unless both classes are present."""
    with cached(build_design_matrix(table, spec)) as design_df:
        min_sign, max_sign = design_df.agg(F.min("_sign"), F.max("_sign")).first()
        if min_sign == max_sign:
            raise ValueError("Fitting needs usable rows of both classes")
        return solve(design_df, [build_ridge_problem(spec, c)], spec, max_iter)[0]


def fit_by_group(
    table: DataFrame,
    group_col: str,
    groups: Sequence[int],
    spec: FeatureSpec = CHURN,
    max_iter: int = MAX_ITERATIONS,
) -> dict[int, FitResult]:
    """Fit one model per `group_col` value in `groups`, in shared passes. A failed fit does not stop the others."""
    problems = [build_ridge_problem(spec, PENALTY_C, [group]) for group in groups]
    with cached(build_design_matrix(table, spec, col(group_col))) as design_df:
        return dict(
            zip(
                groups,
                solve(design_df, problems, spec, max_iter, keep_going=True),
                strict=True,
            )
        )


@dataclass(frozen=True, eq=False)
class ModelPosterior:
    """An approximate posterior over a model's coefficients. `curvature` is the mean Hessian of the loss
    over the `n_rows` training rows, or None for a model loaded from a registry."""

    model: Model
    n_rows: int
    curvature: np.ndarray | None = None


def update_posterior(
    table: DataFrame, belief: ModelPosterior, spec: FeatureSpec = CHURN
) -> tuple[ModelPosterior, float | None]:
    """Update a model incrementally from new labelled rows, without rereading earlier training data.

    Earlier data is represented by a quadratic around the current weights (a Laplace approximation), so
    a series of updates approximates a single fit on all rows. Also return the model's mean loss on the
    new rows before the update, or None if there are no usable rows.
    """
    prior_mean = np.array(belief.model.require_features(spec).coefficients)
    identity = np.eye(len(prior_mean))
    with cached(build_design_matrix(table, spec)) as design_df:
        loss_task = partial(
            newton.task_sums, {0: build_ridge_problem(spec, PENALTY_C)}, {0: prior_mean}
        )
        sums = _aggregate_partition_sums(design_df, loss_task).get(0)
        if sums is None:
            return belief, None
        n_new, loss, _, hessian = newton.unpack_sums(sums)
        curvature = hessian / n_new if belief.curvature is None else belief.curvature
        problem = newton.Problem(
            PENALTY_C, (0,), prior_mean, identity + belief.n_rows * curvature
        )
        fit = solve(design_df, [problem], spec)[0]
    n_rows = belief.n_rows + n_new
    return (
        ModelPosterior(fit.model, n_rows, (fit.precision - identity) / n_rows),
        loss / n_new,
    )


def cross_validate(
    table: DataFrame,
    c_values: Sequence[float] = C_CANDIDATES,
    n_folds: int = 5,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Return held-out `log_loss` and `accuracy` for each value of C; `best` marks the lowest loss.

    A row's fold is its key modulo `n_folds`. All C values and folds are fitted in the same passes.
    """
    c_values = sorted(map(float, set(c_values)))
    folds = range(n_folds)
    problems = [
        build_ridge_problem(spec, c, set(folds) - {fold})
        for fold in folds
        for c in c_values
    ]
    with cached(build_design_matrix(table, spec, pmod(spec.key, n_folds))) as design_df:
        fits = iter(solve(design_df, problems, spec))
        fold_sql = [
            ", ".join(sql_array(next(fits).model.coefficients) for _ in c_values)
            for _ in folds
        ]
        held_out_models = expr(
            f"array({', '.join(f'array({models})' for models in fold_sql)})"
        )[col("_group")]
        scored_df = design_df.select(
            "*", posexplode(held_out_models).alias("setting", "coefficients")
        ).select(
            "setting",
            column_margin("coefficients", spec.names).alias("margin"),
            expr("int(_sign > 0) AS label"),
        )
        metrics = {
            row.setting: row
            for row in evaluate_predictions(scored_df, ["setting"], "label").collect()
        }
    best_index = min(metrics, key=lambda i: (metrics[i].log_loss, i), default=0)
    metric_values = {
        i: (row.n_rows, row.log_loss, row.accuracy) for i, row in metrics.items()
    }
    rows = [
        (c, *metric_values.get(i, (0, None, None)), i == best_index)
        for i, c in enumerate(c_values)
    ]
    schema = (
        "c_value double, n_rows bigint, log_loss double, accuracy double, best boolean"
    )
    return create_local_df(table.sparkSession, rows, schema)


def fit_segments(
    table: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    spec: FeatureSpec = CHURN,
    c: float = PENALTY_C,
) -> DataFrame:
    """Fit one model per combination of `segment_cols` values. Single-class segments get no model.

    Each segment stays distributed across all tasks, regardless of its size. Large numbers of segments
    are fitted in batches.
    """
    spark = table.sparkSession
    with cached(build_design_matrix(table, spec, xxhash64(*segment_cols))) as design_df:
        counts_df = materialize(
            design_df.groupBy("_group", *segment_cols).agg(
                count("*").alias("n_rows"),
                count_if(col("_sign") > 0).alias("n_churned"),
            )
        )
        trainable_df = counts_df.filter("n_churned BETWEEN 1 AND n_rows - 1").select(
            "_group"
        )
        n_batches = 1 + trainable_df.count() // SEGMENTS_PER_WAVE
        batch_dfs = []
        for batch_id in range(n_batches):
            groups = [
                group
                for (group,) in trainable_df.filter(
                    pmod("_group", n_batches) == batch_id
                ).collect()
            ]
            fits = solve(
                design_df,
                [build_ridge_problem(spec, c, [group]) for group in groups],
                spec,
            )
            rows = [
                (group, fit.objective, fit.model.intercept, fit.model.weights)
                for group, fit in zip(groups, fits)
            ]
            models_df = create_local_df(spark, rows, _SEGMENT_MODEL_SCHEMA)
            batch_dfs.append(models_df if n_batches == 1 else materialize(models_df))
    return counts_df.join(
        reduce(DataFrame.unionByName, batch_dfs), "_group", "left"
    ).drop("_group")
