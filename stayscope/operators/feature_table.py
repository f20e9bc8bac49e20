"""Profiling, validation and upserts for the feature table."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, posexplode, when

from stayscope.functions.features import (
    feature_array,
    finite_or_null,
    is_complete,
    is_labelled,
    is_usable,
)
from stayscope.operators.exports import LINEAGE_COLUMNS
from stayscope.operators.split import MIN_ROWS, TEST_SIZE
from stayscope.sources.storage import create_local_df
from stayscope.spec import CHURN, FeatureSpec


def require_non_empty(table: DataFrame) -> DataFrame:
    if table.isEmpty():
        raise ValueError("The feature table is empty")
    return table


def table_summary(table: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Profile each feature and the label: data type and exact row, null, non-finite and distinct counts."""
    dtypes = dict(table.dtypes)
    schema_df = create_local_df(
        table.sparkSession,
        [(name, ordinal, dtypes[name]) for ordinal, name in enumerate(spec.columns)],
        "column_name string, ordinal int, data_type string",
    )
    value = col("value")
    is_finite = F.abs(value) < math.inf
    counts = (
        table.select(posexplode(feature_array(spec.columns)).alias("ordinal", "value"))
        .groupBy("ordinal", "value")
        .count()
        .groupBy("ordinal")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(value.isNull(), col("count"))).alias("n_null"),
            F.sum(when(~is_finite, col("count"))).alias("n_nan_or_infinite"),
            count(finite_or_null(value)).alias("n_distinct"),
        )
    )
    return (
        schema_df.join(counts, "ordinal", "left")
        .fillna(0)
        .select(*schema_df.columns, *counts.columns[1:])
    )


def assemble_features(table: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return the row key (if present), a `features` array in model order and a `label` for each usable row."""
    key_cols = [spec.key] if spec.key in table.columns else []
    label = col(spec.label.name).cast("double").alias("label")
    return table.filter(is_usable(spec)).select(
        *key_cols, feature_array(spec.names).alias("features"), label
    )


def _rejection_reason(spec: FeatureSpec) -> Column:
    return when(
        is_complete(spec), when(is_labelled(spec), None).otherwise("bad_label")
    ).otherwise("incomplete")


def find_unusable_rows(table: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return the rows excluded from training, with a `reason` of "incomplete" or "bad_label"."""
    return table.withColumn("reason", _rejection_reason(spec)).filter(
        "reason IS NOT NULL"
    )


def validate_training_data(
    table: DataFrame, spec: FeatureSpec = CHURN, test_size: float = TEST_SIZE
) -> DataFrame:
    """Return one row of rejection, class and split counts, with a `verdict` on whether training can proceed."""
    numerator, denominator = Fraction(str(test_size)).as_integer_ratio()
    return (
        table.select(
            _rejection_reason(spec).alias("fault"), col(spec.label.name).alias("label")
        )
        .selectExpr(
            "count(*) AS n_rows",
            "count_if(fault = 'incomplete') AS n_incomplete",
            "count_if(fault = 'bad_label') AS n_bad_label",
            "count_if(fault IS NULL AND label = 0) AS n_stayed",
            "count_if(fault IS NULL AND label = 1) AS n_churned",
        )
        .withColumn(
            "n_train",
            expr(
                f"(n_stayed + n_churned) * {denominator - numerator} div {denominator}"
            ),
        )
        .withColumn("n_validation", expr("n_stayed + n_churned - n_train"))
        .withColumn(
            "verdict",
            when(col("n_rows") == 0, "empty")
            .when(least("n_stayed", "n_churned") < MIN_ROWS, "class_too_small")
            .when(least("n_train", "n_validation") < MIN_ROWS, "split_too_small")
            .otherwise("ok"),
        )
    )


def merge_updates(
    table: DataFrame, updates: DataFrame, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Upsert each customer's latest export row into the table and record the change type in `change`.

    Both inputs carry lineage columns (null in `table` for rows that did not come from an export). An existing
    row is replaced only by one with newer lineage, so merges are idempotent and order-independent. `applied`
    is true if this merge took the row from `updates`.
    """
    row_struct = expr(
        f"struct(struct({', '.join(LINEAGE_COLUMNS)}) AS origin, struct({', '.join(spec.columns)}) AS values)"
    )
    latest_updates = (
        updates.filter(col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max(row_struct).alias("new"))
    )
    joined_df = table.select(spec.key, row_struct.alias("old")).join(
        latest_updates, spec.key, "full"
    )
    should_apply = "new IS NOT NULL AND (old IS NULL OR new.origin > old.origin)"
    change_type = (
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {should_apply} AND new.values != old.values THEN 'updated' "
        "ELSE 'unchanged' END"
    )
    merged_df = joined_df.selectExpr(
        spec.key,
        f"if({should_apply}, new, old) AS kept",
        f"{change_type} AS change",
        f"{should_apply} AS applied",
    )
    return merged_df.select(
        spec.key, "kept.values.*", "kept.origin.*", "change", "applied"
    )
