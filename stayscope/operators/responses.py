"""Validate responses from the prediction service."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    forall,
    lit,
    struct,
    to_json,
    transform,
)

from stayscope.functions.json_limits import prediction_fields
from stayscope.functions.json_text import (
    parse_json_number,
    read_json,
    get_top_level_field,
)
from stayscope.functions.once import with_column_once

CHECKS = ("status_ok", "has_predictions", "classes_ok", "probabilities_ok")


def parse_predictions(
    responses: DataFrame, body_col: str = "body", any_size: bool = True
) -> DataFrame:
    """Add each response's `predictions` array, or null if it has none. Non-numeric values become null.

    Setting `any_size=False` saves a scan, but is only safe for bodies known to be small.
    """
    field_names = ("prediction", "probability_churn")
    schema_template = "array<struct<prediction: {0}, probability_churn: {0}>>"

    def parse_entry(entry: Column) -> Column:
        return struct(
            *(
                parse_json_number(to_json(entry[name])).alias(name)
                for name in field_names
            )
        )

    def with_predictions(parsed: DataFrame) -> DataFrame:
        entries = parsed.withColumn(
            "predictions",
            get_top_level_field("predictions", schema_template.format("variant")),
        )
        return with_column_once(
            entries, "predictions", transform("predictions", parse_entry)
        )

    oversized_parser = (
        partial(prediction_fields, names=field_names) if any_size else None
    )
    return read_json(
        responses,
        body_col,
        f"predictions {schema_template.format('double')}",
        with_predictions,
        oversized_parser,
    )


def check_responses(
    responses: DataFrame, body_col: str = "body", any_size: bool = True
) -> DataFrame:
    """Add four non-null check columns and `passed`, which is true if all four pass.

    The checks require a 200 status, a `predictions` array in the body, numeric classes of 0 or 1, and
    numeric probabilities in [0, 1]. An empty array passes.
    """

    def all_predictions_match(predicate: Callable[[Column], Column]) -> Column:
        return coalesce(forall("predictions", predicate), lit(False))

    checks = [
        col("http_status").eqNullSafe(200),
        col("predictions").isNotNull(),
        all_predictions_match(lambda entry: entry["prediction"].isin(0, 1)),
        all_predictions_match(lambda entry: entry["probability_churn"].between(0, 1)),
    ]
    checked_responses = parse_predictions(responses, body_col, any_size).withColumns(
        dict(zip(CHECKS, checks, strict=True))
    )
    return checked_responses.withColumn("passed", expr(" AND ".join(CHECKS)))


def count_check_results(
    checked_responses: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count passing and failing responses per group and check. The "all" row reports the checks combined."""
    check_cols = {**{name: name for name in CHECKS}, "all": "passed"}
    pass_counts = [count_if(column).alias(name) for name, column in check_cols.items()]
    return (
        checked_responses.groupBy(*group_cols)
        .agg(count("*").alias("n_responses"), *pass_counts)
        .unpivot(
            [*group_cols, "n_responses"], list(check_cols), "check_name", "n_passed"
        )
        .selectExpr(
            *group_cols,
            "check_name",
            "n_passed",
            "n_responses - n_passed AS n_failed",
            "try_divide(n_passed, n_responses) AS pass_rate",
        )
    )
