"""Helpers for comparing results against DuckDB and NumPy reference implementations."""

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stayscope import CHURN
from stayscope.queries.common_sql import FEATURES, USABLE


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sql_to_arrow(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    return _sql_to_arrow(data_dir, sql).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value, include_floats: bool):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return (1, [_sort_key(item, include_floats) for item in value])
    if isinstance(value, float):
        return (
            (0,)
            if not include_floats
            else (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        )
    return (0,) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order. Floats use a tolerance of 1e-9."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: (_sort_key(row, False), _sort_key(row, True))
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = _sql_to_arrow(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def load_training_arrays(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, features and labels of the customers usable for training."""
    customers_pdf = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT customer_id, churn, {FEATURES} FROM customer_features WHERE {USABLE}"
        )
        .df()
    )
    return (
        customers_pdf.customer_id.to_numpy(),
        customers_pdf[CHURN.names].to_numpy(float),
        customers_pdf.churn.to_numpy(int),
    )


def margins(x: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    return x @ np.asarray(coefficients[:-1]) + coefficients[-1]


def probabilities(x: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins(x, coefficients)))


def losses(x: np.ndarray, y: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    return np.logaddexp(0, (1 - 2 * y) * margins(x, coefficients))


def objective(
    x: np.ndarray, y: np.ndarray, coefficients: Sequence[float], c: float = 1.0
) -> float:
    return float(
        np.dot(coefficients, coefficients) / 2 + c * losses(x, y, coefficients).sum()
    )


def fit_reference_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Fit logistic regression locally with iteratively reweighted least squares, running well past convergence."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    for _ in range(80):
        p = probabilities(x, w)
        hessian = np.eye(len(w)) + c * design.T @ (design * (p * (1 - p))[:, None])
        step = np.linalg.solve(hessian, w + c * design.T @ (p - y))
        while objective(x, y, w - step, c) > objective(x, y, w, c) * (1 + 1e-13):
            step /= 2
        w = w - step
    return w


def march_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, second, microsecond, UTC)


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, schema: str, rows: Sequence[Mapping | Sequence]) -> str:
    """Write dicts or tuples to a single Parquet file. Columns missing from a dict are written as null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)
