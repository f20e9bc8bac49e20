"""Newton's method for regularised logistic regression, computed on blocks of rows in NumPy.

Each task reduces its rows to fixed-size sums (loss, gradient, Hessian), which Spark aggregates. A step on the
totals is a 14 × 14 linear solve. The last coefficient is the intercept, which is regularised like every weight.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Warm-start pass: approximate number of rows a task buffers at a time, and maximum solver steps per buffer.
_BLOCK_ROWS = 200_000
_BLOCK_STEPS = 100


@dataclass(frozen=True, eq=False)
class Problem:
    """Minimise ½ (w − centre)ᵀ precision (w − centre) + c · Σ loss over the rows in `groups`."""

    c: float
    groups: tuple[int, ...]
    centre: np.ndarray
    precision: np.ndarray


def compute_loss_sums(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, loss, gradient and Hessian in one flat array. Each row is s·(x, 1), with s = ±1."""
    margins = rows @ weights
    exp_term = np.exp(-np.abs(margins))
    error_prob = np.where(margins > 0, exp_term, 1.0) / (1 + exp_term)
    loss = np.maximum(-margins, 0).sum() + np.log1p(exp_term).sum()
    hessian = rows.T @ (rows * (exp_term / (1 + exp_term) ** 2)[:, None])
    return np.concatenate(([len(rows), loss], -(error_prob @ rows), hessian.ravel()))


def zero_sums(size: int) -> np.ndarray:
    return np.zeros(2 + size + size * size)


def unpack_sums(sums: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the row count, loss, gradient and Hessian. The last two are views into `sums`."""
    size = math.isqrt(len(sums) - 2)
    return (
        int(sums[0]),
        float(sums[1]),
        sums[2 : 2 + size],
        sums[2 + size :].reshape(size, size),
    )


class _LineSearchPoint(NamedTuple):
    """The objective and its directional derivative at a given step length."""

    length: float
    objective: float
    slope: float


class NewtonSolver:
    """Newton solver for one problem. Each pass supplies the sums evaluated at `weights`.

    The full Newton step is almost always accepted. However, a misclassified outlier creates a kink in the
    objective that the Hessian does not capture; a line search then backtracks to it if the step overshoots.
    """

    def __init__(self, problem: Problem):
        self.problem = problem
        self.weights = problem.centre
        self.hessian = problem.precision
        self.objective = math.inf
        self.n_rows = 0
        self.converged = False
        self._origin = problem.centre
        self._step: np.ndarray | None = None
        self._length = 1.0
        self._first = self._short = self._long = _LineSearchPoint(0.0, math.inf, 0.0)

    @property
    def best(self) -> np.ndarray:
        return self.weights if self.converged else self._origin

    def start_from(self, sums: np.ndarray) -> None:
        """Warm-start at the minimum of the aggregated quadratic approximations, given as sums at the centre."""
        _, gradient, hessian = self._penalised(sums)
        self.n_rows = int(sums[0])
        self.weights = self._origin = self.problem.centre - _solve(hessian, gradient)

    def advance(self, sums: np.ndarray) -> None:
        objective, gradient, hessian = self._penalised(sums)
        self.n_rows = int(sums[0])
        if self._step is None:
            # All-zero weights have a loss of ln 2 per row. Fall back to them if the warm start is worse.
            objective_at_zero = (
                math.inf
                if self.problem.centre.any()
                else self.problem.c * self.n_rows * math.log(2)
            )
            if objective > objective_at_zero and self.weights.any():
                self.weights = self._origin = self.problem.centre
                return
        elif not self._is_good_enough(
            trial := _LineSearchPoint(self._length, objective, gradient @ self._step)
        ):
            self._cut_back(trial)
            return
        self._origin, self.objective, self.hessian = self.weights, objective, hessian
        self._step = -_solve(hessian, gradient)
        decrement = -(gradient @ self._step)
        prev_decrement = -self._first.slope
        self._first = self._short = _LineSearchPoint(0.0, objective, -decrement)
        self._length, self.weights = 1.0, self._origin + self._step
        # Convergence is quadratic near the minimum, so the final step needs no check. A small but slowly
        # shrinking (squared) Newton decrement does not imply convergence: an outlier is still limiting the step.
        self.converged = bool(
            decrement
            <= max(1e-20 * objective, min(1e-9 * self.problem.c, 1e-3 * prev_decrement))
        )

    def _is_good_enough(self, trial: _LineSearchPoint) -> bool:
        """Accept a full step that is still descending, or a lower point that meets the curvature condition."""
        if trial.length == 1 and trial.slope <= 0:
            return True
        return (
            trial.objective <= self.objective * (1 + 1e-12)
            and abs(trial.slope) <= -0.9 * self._first.slope
        )

    def _cut_back(self, trial: _LineSearchPoint) -> None:
        """Backtrack to the intersection of the tangents bracketing the minimum, which locates any kink."""
        if trial.slope > 0:
            self._long = trial
        else:
            self._short = trial
        lower, upper = self._short, self._long
        width = upper.length - lower.length
        offset = (lower.objective - upper.objective + upper.slope * width) / (
            upper.slope - lower.slope
        )
        self._length = lower.length + (offset if 0 < offset < width else width / 2)
        self.weights = self._origin + self._length * self._step

    def _penalised(self, sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        _, loss, gradient, hessian = unpack_sums(sums)
        c = self.problem.c
        precision = self.problem.precision
        offset = self.weights - self.problem.centre
        return (
            offset @ precision @ offset / 2 + c * loss,
            precision @ offset + c * gradient,
            precision + c * hessian,
        )


def _solve(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    if not (np.isfinite(hessian).all() and np.isfinite(gradient).all()):
        raise ValueError("Feature values are too large to fit a model to")
    # Precondition first: features are unscaled, so the diagonal spans many orders of magnitude.
    scale = np.sqrt(np.diag(hessian))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, rcond=None)[
            0
        ]
        / scale
    )


def _iter_group_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Split each batch of (group, sign, features) into one array of signed rows per group."""
    for batch in batches:
        groups, signs, *features = (column.to_numpy() for column in batch.columns)
        rows = np.column_stack([*features, np.ones(len(signs))]) * signs[:, None]
        for group in np.unique(groups):
            yield int(group), rows[groups == group]


def _to_record_batches(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for problem_id, values in sums.items():
        yield pa.record_batch(
            {
                "problem": np.full(len(values), problem_id),
                "slot": np.arange(len(values)),
                "value": values,
            }
        )


def task_sums(
    problems: dict[int, Problem],
    weights: dict[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's sums for each problem at its trial weights."""
    problem_ids_by_group: dict[int, list[int]] = {}
    for problem_id, problem in problems.items():
        for group in problem.groups:
            problem_ids_by_group.setdefault(group, []).append(problem_id)
    sums: dict[int, np.ndarray] = {}
    for group, rows in _iter_group_blocks(batches):
        for problem_id in problem_ids_by_group.get(group, ()):
            sums[problem_id] = sums.get(problem_id, 0) + compute_loss_sums(
                rows, weights[problem_id]
            )
    yield from _to_record_batches(sums)


def task_proposal(
    problems: dict[int, Problem], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's quadratic approximation of each loss by summing per-block approximations,
    each taken around that block's own minimum.

    Aggregated across partitions, these give a warm start close enough to the optimum to save half the passes.
    """
    sums: dict[int, np.ndarray] = {}
    for buffer in _buffer_rows_by_group(batches):
        for problem_id, problem in problems.items():
            if blocks := [
                rows for group in problem.groups for rows in buffer.get(group, ())
            ]:
                sums[problem_id] = sums.get(problem_id, 0) + _quadratic_model(
                    problem, blocks
                )
    yield from _to_record_batches(sums)


def _buffer_rows_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[int, list[np.ndarray]]]:
    """Yield all rows, keyed by group, in buffers of about `_BLOCK_ROWS` rows."""
    buffer, n_buffered = {}, 0
    for group, rows in _iter_group_blocks(batches):
        buffer.setdefault(group, []).append(rows)
        n_buffered += len(rows)
        if n_buffered >= _BLOCK_ROWS:
            yield buffer
            buffer, n_buffered = {}, 0
    yield buffer


def _quadratic_model(problem: Problem, blocks: list[np.ndarray]) -> np.ndarray:
    solver = NewtonSolver(problem)
    for _ in range(_BLOCK_STEPS):
        weights = solver.weights
        sums = sum(compute_loss_sums(rows, weights) for rows in blocks)
        try:
            solver.advance(sums)
        except ValueError:
            # Return NaNs so the driver can handle the overflow while the task's other problems continue.
            return np.append(sums[0], np.full(len(sums) - 1, np.nan))
        if solver.converged:
            break
    _, _, gradient, hessian = unpack_sums(sums)
    gradient += hessian @ (problem.centre - weights)
    return sums
