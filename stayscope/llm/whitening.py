"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

A vector is *usable* if it is not null or empty and all its entries are finite. If dimensions differ, the most
common one is used, with ties going to the largest. Vectors are never shuffled: tasks emit partial sums whose size
depends only on the dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    size,
    when,
)

from stayscope.functions.literals import sql_name
from stayscope.functions.once import with_column_once
from stayscope.llm.eigen import leading_eigenpairs
from stayscope.llm.frames import limit_arrow_batch_size

# Caps the collected covariance matrix at 128 MB and bounds the broadcast projection matrix.
MAX_DIMENSION = 4096
# Components with less than this fraction of the largest variance contain only rounding error.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, mean and population covariance of the usable vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model. Rows of `components` are unit eigenvectors of the covariance, by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def applies_to(self, vector: Column) -> Column:
        return is_usable(vector) & (size(vector) == len(self.moments.mean))


def is_usable(vector: Column) -> Column:
    # array_contains returns null if the array has no NaN but contains a null.
    has_only_numbers = ~array_contains(vector.cast("array<double>"), np.nan)
    return coalesce(
        has_only_numbers & (array_min(vector) > -np.inf) & (array_max(vector) < np.inf),
        lit(False),
    )


def _as_double_array(column: str) -> Column:
    return col(sql_name(column)).cast("array<double>")


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of vectors. A shuffle merges the partial sums, so only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(batch[0].flatten().to_numpy().reshape(len(batch), -1))
            for batch in batches
            if len(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    sums = (
        vectors.mapInArrow(sum_partition, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value").alias("sum"))
    )
    return sums.toArrow().sort_by("slot")["sum"].to_numpy()


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all usable vectors, including duplicates.

    Vectors are mean-centred before any multiplication, so a large offset does not cause a loss of precision.
    """
    cast_df = with_column_once(
        limit_arrow_batch_size(df).select(sql_name(column)),
        "vector",
        _as_double_array(column),
    )
    vectors = cast_df.select("vector").filter(is_usable(col("vector")))
    dim_counts = vectors.groupBy(size("vector").alias("size")).count()
    dim, n = dim_counts.orderBy(desc("count"), desc("size")).first() or (0, 0)
    if not n:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if dim > MAX_DIMENSION:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSION} entries, not {dim}")
    vectors = vectors.filter(size("vector") == dim)
    mean = _sum_over_blocks(vectors, lambda block: block.sum(axis=0)) / n

    def compute_centred_sums(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return np.append(centred.sum(axis=0), centred.T @ centred)

    # The mean of the centred vectors is the rounding error of the first-pass mean.
    mean_error, products = np.split(
        _sum_over_blocks(vectors, compute_centred_sums) / n, [dim]
    )
    covariance = products.reshape(dim, dim) - np.outer(mean_error, mean_error)
    if not np.isfinite(covariance).all():
        raise ValueError("The entries are too large for their squares to be added up")
    return Moments(n, mean + mean_error, (covariance + covariance.T) / 2)


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Fit the leading principal components of all usable vectors.

    Returns fewer than `n_components` if the covariance has lower rank, and none if there are fewer than two
    distinct vectors. Components with equal variance get an arbitrary orthonormal basis.
    """
    if n_components < 1:
        raise ValueError(f"Whitening needs at least one component, not {n_components}")
    moments = compute_moments(df, column)
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    resolution = np.finfo(float).eps * np.abs(moments.mean).max(initial=0)
    above_noise = variances > max(
        _NOISE_TOLERANCE * variances.max(initial=0), resolution**2
    )
    return Whitening(moments, variances[above_noise], components[above_noise])


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace the `whitened` column, the vector's scaled projection onto the components.

    It is null if the vector is unusable or its dimension differs from the model's. All rows and columns are preserved.
    """
    dim = len(model.moments.mean)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components.T / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), dim) - mean
        ) @ projection
        offsets = np.append(0, np.cumsum(is_valid) * projection.shape[1])
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    vector = _as_double_array(column)
    return limit_arrow_batch_size(df).withColumn(
        "whitened", project(when(model.applies_to(vector), vector))
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the largest absolute difference between the `whitened` column's covariance and the identity matrix."""
    covariance = compute_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
