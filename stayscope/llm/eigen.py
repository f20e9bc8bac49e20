"""Compute the leading eigenvalues and eigenvectors of a symmetric matrix without a full decomposition.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds each requested
eigenvalue, and inverse iteration finds its eigenvector (Golub and Van Loan, "Matrix Computations", sections 8.3
and 8.4).
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors need reorthogonalisation.
_CLUSTER_GAP = 1e-3
_MAX_ITERATIONS = 20


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the diagonal and off-diagonal of a similar tridiagonal matrix, and the unit Householder vectors used."""
    reduced, reflectors = matrix.astype(float), []
    for column in range(len(reduced) - 2):
        subcolumn = reduced[column + 1 :, column]
        submatrix = reduced[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        scale = np.abs(subcolumn).max()
        reflector = subcolumn / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        update = 2 * (submatrix @ reflector)
        update -= (reflector @ update) * reflector
        submatrix -= np.stack((reflector, update), axis=1) @ np.stack(
            (update, reflector)
        )
        subcolumn[0] = -signed_norm * scale
        reflectors.append(reflector)
    return np.diag(reduced).copy(), np.diag(reduced, -1).copy(), reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for entry, off_squared in zip(diagonal, np.append(0, off_diagonal**2), strict=True):
        pivots = entry - shifts - off_squared / pivots
        pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
        counts += pivots < 0
    return counts


def _bisect(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int, norm: float
) -> np.ndarray:
    n_smaller = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, -2 * norm)
    high = np.full(count, 2 * norm)
    while (high - low).max() > _EPSILON * norm:
        middle = (low + high) / 2
        is_above = count_eigenvalues_below(diagonal, off_diagonal, middle) > n_smaller
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system by Gaussian elimination with partial pivoting.

    The matrix is nearly singular by design, so pivot magnitudes are clamped to at least machine epsilon.
    """
    off, upper = [*off_diagonal.tolist(), 0.0], []
    row = (diagonal[0], off[0], 0.0, rhs[0])
    for i in range(1, len(diagonal)):
        next_row = (off[i - 1], diagonal[i], off[i], rhs[i])
        if abs(next_row[0]) > abs(row[0]):
            row, next_row = next_row, row
        factor = next_row[0] / row[0] if next_row[0] else 0.0
        upper.append(row)
        row = (
            next_row[1] - factor * row[1],
            next_row[2] - factor * row[2],
            0.0,
            next_row[3] - factor * row[3],
        )
    solution = [0.0, 0.0]
    for pivot, first, second, value in reversed([*upper, row]):
        clamped_pivot = np.copysign(max(abs(pivot), _EPSILON), pivot)
        solution.append(
            (value - first * solution[-1] - second * solution[-2]) / clamped_pivot
        )
    return np.array(solution[:1:-1])


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, cluster: np.ndarray, norm: float
) -> np.ndarray:
    """Return an approximate unit null vector of the shifted matrix, orthogonal to the rows of `cluster`."""
    vector = np.random.default_rng(len(cluster)).uniform(-1, 1, len(diagonal))
    n_converged = 0
    for _ in range(_MAX_ITERATIONS):
        vector = _solve_tridiagonal(
            diagonal, off_diagonal, vector / np.linalg.norm(vector)
        )
        # Orthogonalise twice: cancellation in the first pass can leave mostly rounding error, which the second removes.
        for _ in range(2):
            vector -= cluster.T @ (cluster @ vector)
        # The unit vector's residual is the reciprocal of its growth. Two extra iterations refine it after convergence.
        n_converged += (
            np.linalg.norm(vector) * 1000 * len(diagonal) * _EPSILON * norm >= 1
        )
        if n_converged == 3:
            return vector / np.linalg.norm(vector)
    raise ArithmeticError(
        f"Inverse iteration has not converged in {_MAX_ITERATIONS} steps"
    )


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    count = min(count, size)
    if not scale or not count:
        return np.zeros(count), np.eye(count, size)
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / scale)
    norm = np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    values = _bisect(diagonal, off_diagonal, count, norm)

    vectors = np.empty((count, size))
    cluster_start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLUSTER_GAP * norm:
            cluster_start = i
        # Shifting just above a repeated eigenvalue amplifies its whole eigenspace evenly instead of one direction.
        shifted = diagonal - (value + 10 * _EPSILON * norm)
        vectors[i] = _inverse_iteration(
            shifted, off_diagonal, vectors[cluster_start:i], norm
        )
    for reflector in reversed(reflectors):
        tail = vectors[:, -len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    signs = np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])
    return values * scale, vectors * signs[:, None]
