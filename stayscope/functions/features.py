"""Predicates and array expressions over feature columns.

A value is *finite* unless it is null, NaN or infinite. A row is *complete* if all its features are finite,
and *usable* for training if its label is also 0 or 1.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stayscope.functions.literals import Value, array_literal
from stayscope.spec import CHURN, FeatureSpec


def finite_or_null(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def finite_or_null_sql(value: str) -> str:
    return f"if({_is_finite_sql(value)}, {value}, null)"


def _is_finite_sql(value: str) -> str:
    return f"abs(double({value})) < double('inf')"


def is_complete(spec: FeatureSpec = CHURN) -> Column:
    """Return true if all features are finite, and false or null otherwise."""
    return expr(" AND ".join(map(_is_finite_sql, spec.names)))


def is_labelled(spec: FeatureSpec = CHURN) -> Column:
    return col(spec.label.name).isin(0, 1)


def is_usable(spec: FeatureSpec = CHURN) -> Column:
    return is_complete(spec) & is_labelled(spec)


def feature_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({name})' for name in names)})")


def lookup_by_ordinal(values: Iterable[Value]) -> Column:
    """Look up a per-feature constant by the row's `ordinal`, its index in the feature list."""
    return array_literal(values)[col("ordinal")]
