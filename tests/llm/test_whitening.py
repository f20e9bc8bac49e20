"""Compare whitening results with NumPy's full eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stayscope.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalise,
)
from stayscope.llm.queries import whitened_coordinates
from stayscope.llm.whitening import fit_whitening, identity_error, whiten
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_extra_columns_preserved


def make_matrix_with_spectrum(eigenvalues, seed=0) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": make_matrix_with_spectrum(np.linspace(1, 50, 64)),
    "repeated": make_matrix_with_spectrum([7.0] * 6 + [3.0] * 20 + [1.0] * 14),
    "nearly repeated": make_matrix_with_spectrum(
        [5 + step * 1e-13 for step in range(10)] + [1.0] * 10
    ),
    "steep": make_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "low rank": make_matrix_with_spectrum([4.0, 2.0] + [0.0] * 30),
    "identity": np.eye(12),
    "rotated identity": make_matrix_with_spectrum([1.0] * 30),
    "diagonal": np.diag([3.0, 1.0, 3.0, 0.0, 2.0]),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "ones": np.ones((9, 9)),
    "huge": make_matrix_with_spectrum(np.linspace(1, 2, 10)) * 1e200,
    "tiny": make_matrix_with_spectrum(np.linspace(1, 2, 10)) * 1e-200,
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("count", [8, 64])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    scale = np.abs(MATRICES[name]).max()
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:count]).max()
        < 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-12 * scale
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_each_bound():
    diagonal, off_diagonal, _ = tridiagonalise(
        make_matrix_with_spectrum([1.0, 2.0, 2.0, 5.0])
    )
    assert count_eigenvalues_below(
        diagonal, off_diagonal, np.array([0.0, 1.5, 2.5, 9.0])
    ).tolist() == [0, 1, 3, 4]


def table(spark, vectors, element_type="double"):
    df = create_local_df(
        spark, list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMNS, "vector", "place", "whitened")
        }
    )


def test_integer_vectors_with_large_offset_match_numpy(spark):
    x = (
        np.random.default_rng(1).normal(size=(400, 12)) * np.arange(20, 260, 20)
    ).astype(int) + 10**9
    x[:130] = x[0]
    rows = collect_rows(
        whitened_coordinates(table(spark, x.tolist(), "long")).orderBy(
            "vec_id", "component"
        )
    )
    actual = {
        name: np.array([row[name] for row in rows]).reshape(400, 8) for name in rows[0]
    }
    centred = (400 * x - x.sum(axis=0)) / 400
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 400)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-8
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (actual["deviation"].T == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert (actual["n"] == 400).all() and (actual["component"] == np.arange(1, 9)).all()
    assert actual["identity_error"].max() < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 1.0, 2.0],
        [1.0, -math.inf, 2.0],
        [9.0, 9.0],
        [1.0] * 10_000,
    ]
    df = table(spark, valid_vectors + invalid_vectors)
    model = fit_whitening(df, 8)
    assert (model.moments.n, model.explained.tolist()) == (4, pytest.approx([0.5, 0.5]))
    whitened = collect_rows(whiten(df, model).orderBy("vec_id"))
    assert [row["whitened"] is None for row in whitened] == [False] * 4 + [True] * len(
        invalid_vectors
    )
    assert_extra_columns_preserved(whitened)
    assert identity_error(whiten(df, model)) < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], [None], [[3, 4]] * 7], ids=["empty", "null", "constant"]
)
def test_input_without_variance_yields_no_components(spark, vectors):
    result = whitened_coordinates(table(spark, vectors, "long"))
    assert result.collect() == [] and dict(result.dtypes)["explained"] == "double"
