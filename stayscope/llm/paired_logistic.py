"""Sparse logistic regression with a penalty on pairwise margin differences, for a sample that fits in memory."""

import numpy as np
import pyarrow as pa

from stayscope.llm.kernels.arrays import list_sizes, sizes_to_offsets
from stayscope.llm.kernels.toxicity import ToxicityModel, sigmoid

# If no margin changes by more than this, the curvature less than doubles, so a Newton step lowers the loss.
_MAX_STEP_SIZE = 0.69


def _to_sparse_columns(
    rows: pa.Table, n_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert sparse rows, given as `columns` and `values` lists, to `(row indices, values)` for each column."""
    columns = rows["columns"].combine_chunks()
    values = rows["values"].combine_chunks()
    col_indices = columns.flatten().to_numpy()
    order = np.argsort(col_indices, kind="stable")
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), list_sizes(columns))[
        order
    ]
    splits = sizes_to_offsets(np.bincount(col_indices, minlength=n_features))[1:-1]
    return list(
        zip(
            np.split(row_indices, splits),
            np.split(values.flatten().to_numpy()[order], splits),
            strict=True,
        )
    )


def fit_paired_logistic(
    examples: pa.Table,
    differences: pa.Table,
    initial_model: ToxicityModel,
    l1: float,
    l2: float,
    pair_penalty: float,
    tolerance: float,
    max_sweeps: int,
) -> ToxicityModel:
    """Fit non-negative weights and an intercept by coordinate descent from `initial_model`, minimising

        sum(weight * log loss) + pair_penalty * sum(weight) * mean((difference . w) ** 2) + l1 * sum(w) + l2 / 2 * w . w

    `examples` has a `label` and a `weight` for each sparse row; `differences` has one sparse row per pair.
    The fit converges when the relative decrease in the objective over five sweeps is below `tolerance`.
    """
    label = examples["label"].to_numpy()
    weight = examples["weight"].to_numpy()
    w = initial_model.weights.copy()
    intercept = initial_model.intercept
    n_features = len(initial_model.weights)
    feature_cols = _to_sparse_columns(examples, n_features)
    diff_cols = _to_sparse_columns(differences, n_features)
    pair_scale = 2 * pair_penalty * weight.sum() / max(len(differences), 1)
    margin = np.full(len(label), intercept)
    margin_diff = np.zeros(len(differences))
    objective = np.inf
    for j in np.flatnonzero(w):
        margin[feature_cols[j][0]] += w[j] * feature_cols[j][1]
        margin_diff[diff_cols[j][0]] += w[j] * diff_cols[j][1]
    for sweep in range(max_sweeps):
        # Most weights stay at zero, so only the active set is updated between full sweeps.
        is_full_sweep = sweep % 5 == 0
        for j in range(n_features) if is_full_sweep else np.flatnonzero(w):
            (rows, x), (pairs, x_diff) = feature_cols[j], diff_cols[j]
            if not len(rows):
                continue
            p = sigmoid(margin[rows])
            weighted_x = weight[rows] * x
            gradient = (
                weighted_x @ (p - label[rows])
                + pair_scale * (margin_diff[pairs] @ x_diff)
                + l1
                + l2 * w[j]
            )
            curvature = (
                (weighted_x * x) @ (p * (1 - p)) + pair_scale * (x_diff @ x_diff) + l2
            )
            max_step = _MAX_STEP_SIZE / x.max()
            step = max(min(-gradient / curvature, max_step), -max_step, -w[j])
            if step:
                w[j] += step
                margin[rows] += step * x
                margin_diff[pairs] += step * x_diff
        # A pseudocount of 0.5 per class keeps the intercept finite if the sample has only one class.
        p, prior = sigmoid(margin), sigmoid(intercept)
        gradient = weight @ (p - label) + prior - 0.5
        curvature = weight @ (p * (1 - p)) + prior * (1 - prior)
        step = float(np.clip(-gradient / curvature, -_MAX_STEP_SIZE, _MAX_STEP_SIZE))
        intercept += step
        margin += step
        if is_full_sweep:
            loss = weight @ np.logaddexp(0, (1 - 2 * label) * margin) + np.logaddexp(
                intercept / 2, -intercept / 2
            )
            previous = objective
            objective = (
                loss
                + pair_scale / 2 * (margin_diff @ margin_diff)
                + l1 * w.sum()
                + l2 / 2 * (w @ w)
            )
            if previous - objective < tolerance * objective:
                return ToxicityModel(initial_model.keys, w, intercept)
    return ToxicityModel(initial_model.keys, w, intercept, converged=False)
