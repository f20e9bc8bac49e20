"""Parse raw CSV exports into typed feature rows and report data quality issues.

A file is *valid* if its header contains each required name exactly once, in any order. A *data line* is one
that is not empty or all spaces. Its *cells* are its fields, unquoted, trimmed and mapped to header names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    posexplode,
    size,
    struct,
    when,
)

from stayscope.functions.csv_text import (
    split_csv_line,
    parse_decimal,
    parse_header,
    is_data_line,
    is_integer_text,
    parse_whole_numbers,
)
from stayscope.functions.features import lookup_by_ordinal
from stayscope.functions.literals import array_literal, sql_array, sql_literal, sql_name
from stayscope.functions.once import with_column_once
from stayscope.operators.joins import lookup_join
from stayscope.sources.exports import Exports
from stayscope.sources.storage import is_broadcastable
from stayscope.spec import CHURN, FeatureSpec

LINEAGE_COLUMNS = ("landed_at", "file_id", "line_no")
_LAYOUT_COLUMNS = ("file_id", "file_name", "landed_at", "n_expected", "places")


def validate_headers(files: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Validate each file's header, returning `valid`, `missing_headers`, `doubled_headers` and `extra_headers`.

    `places` holds the zero-based field index of each required column, followed by that of the row key. The
    index is null if the name is missing or duplicated.
    """
    required = sql_array(spec.headers)
    occurrences = "size(filter(header, field -> field = name))"
    return with_column_once(
        files, "header", parse_header(col("header_line"))
    ).selectExpr(
        "file_id",
        "file_name",
        "landed_at",
        "size(header) AS n_expected",
        f"forall({required}, name -> {occurrences} = 1) AS valid",
        f"array_except({required}, header) AS missing_headers",
        f"filter({required}, name -> {occurrences} > 1) AS doubled_headers",
        f"filter(header, field -> NOT array_contains({required}, field)) AS extra_headers",
        f"transform(array_append({required}, {sql_literal(spec.key_header)}), "
        f"name -> if({occurrences} = 1, int(array_position(header, name)) - 1, null)) AS places",
    )


def format_header_error(missing: list[str], duplicated: list[str]) -> str:
    return f"lacks the headers {missing} and repeats {duplicated}"


def header_report(exports: Exports, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return each file's header validation result and data line count."""
    line_counts = (
        exports.lines.filter(is_data_line(col("line_text")))
        .groupBy("file_id")
        .agg(count("*").alias("n_lines"))
    )
    validation_results = validate_headers(exports.files, spec).drop(
        "landed_at", "n_expected", "places"
    )
    return validation_results.join(line_counts, "file_id", "left").fillna(0, "n_lines")


def split_cells(exports: Exports, spec: FeatureSpec = CHURN) -> DataFrame:
    """Split the data lines of valid files, adding `n_fields` and `cells` (the required columns in order, then
    the row key). Missing or empty cells are null."""
    headers = (
        validate_headers(exports.files, spec).filter("valid").select(*_LAYOUT_COLUMNS)
    )
    data_lines = exports.lines.filter(is_data_line(col("line_text")))
    lines = lookup_join(data_lines, headers, "file_id", is_broadcastable(exports.files))
    cell_exprs = ", ".join(
        f"nullif(trim(get(fields, places[{i}])), '')"
        for i in range(len(spec.fields) + 1)
    )
    return (
        lines.withColumn("fields", split_csv_line(col("line_text")))
        .withColumns(
            {"n_fields": size("fields"), "cells": expr(f"array({cell_exprs})")}
        )
        .drop("fields", "places")
    )


def _with_typed_columns(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add a typed column for the row key and each required column. Unparseable cells become null."""
    cell_exprs = {
        name: f"cells[{i}]" for i, name in enumerate([*spec.columns, spec.key])
    }
    int_cols = [field.name for field in spec.fields if field.data_type == "int"]
    double_cols = [field.name for field in spec.fields if field.data_type == "double"]
    int_cells_df = lines.withColumn(
        "wholes",
        expr(f"array({', '.join(cell_exprs[name] for name in [*int_cols, spec.key])})"),
    )
    parsed_numbers = struct(
        parse_whole_numbers(col("wholes")).alias("wholes"),
        *(parse_decimal(expr(cell_exprs[name])).alias(name) for name in double_cols),
    )
    typed_exprs = [
        *(
            f"try_cast(numbers.wholes[{i}] AS int) AS {name}"
            for i, name in enumerate(int_cols)
        ),
        *(f"numbers.{name}" for name in double_cols),
        f"numbers.wholes[{len(int_cols)}] AS {spec.key}",
    ]
    return (
        with_column_once(int_cells_df, "numbers", parsed_numbers)
        .selectExpr("*", *typed_exprs)
        .drop("numbers", "wholes")
    )


def parse_export_rows(exports: Exports, spec: FeatureSpec = CHURN) -> DataFrame:
    """Parse each data line of the valid files into lineage columns, a row key and typed values."""
    return _with_typed_columns(split_cells(exports, spec), spec).selectExpr(
        *LINEAGE_COLUMNS, spec.key, *spec.columns
    )


def deduplicate_by_landing_time(
    df: DataFrame, columns: Sequence[str], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Keep the row with the highest (`file_id`, `line_no`) per customer and landing time. Null keys are dropped."""
    latest_row = F.max(struct("file_id", "line_no", *columns)).alias("last")
    keyed_df = df.filter(col(spec.key).isNotNull())
    return (
        keyed_df.groupBy(spec.key, "landed_at")
        .agg(latest_row)
        .select(spec.key, "landed_at", "last.*")
    )


def find_malformed_lines(exports: Exports, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return data lines with the wrong field count or a non-empty cell that cannot be parsed."""
    bad_column_exprs = ", ".join(
        f"if(cells[{i}] IS NOT NULL AND {name} IS NULL, '{name}', null)"
        for i, name in enumerate(spec.columns)
    )
    return (
        _with_typed_columns(split_cells(exports, spec), spec)
        .filter(f"n_fields != n_expected OR coalesce({bad_column_exprs}) IS NOT NULL")
        .withColumn("bad_columns", expr(f"array_compact(array({bad_column_exprs}))"))
        .selectExpr(
            "file_id",
            "line_no",
            "n_fields",
            "n_expected",
            "bad_columns",
            "line_text",
            "file_name",
            "concat_ws(' and ', if(n_fields != n_expected, 'wrong field count', null), "
            "if(size(bad_columns) > 0, 'unreadable cells', null)) AS reason",
        )
    )


def infer_column_types(exports: Exports, spec: FeatureSpec = CHURN) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, per valid file and required column."""
    types = ["int", "bigint", "double", "string"]
    cell = col("cell")
    integer_value = when(is_integer_text(cell), cell.try_cast("bigint"))
    type_index = (
        when(cell.isNull(), None)
        .when(integer_value.between(-(2**31), 2**31 - 1), types.index("int"))
        .when(integer_value.isNotNull(), types.index("bigint"))
        .when(parse_decimal(cell).isNotNull(), types.index("double"))
        .otherwise(types.index("string"))
    )
    column_stats = (
        split_cells(exports, spec)
        .select(
            "file_id",
            posexplode(F.slice("cells", 1, len(spec.fields))).alias("ordinal", "cell"),
        )
        .groupBy("file_id", "ordinal")
        .agg(
            F.max(type_index).alias("width"),
            count("*").alias("n_rows"),
            count_if(cell.isNull()).alias("n_empty"),
        )
        .withColumn("column_name", lookup_by_ordinal(spec.columns))
    )
    valid_files = validate_headers(exports.files, spec).filter("valid")
    expected_columns = valid_files.select(
        "file_id", explode(array_literal(spec.columns)).alias("column_name")
    )
    return (
        expected_columns.join(column_stats, ["file_id", "column_name"], "left")
        .fillna({"width": types.index("string"), "n_rows": 0, "n_empty": 0})
        .select(
            "file_id",
            "column_name",
            array_literal(types)[col("width")].alias("inferred_type"),
            "n_rows",
            "n_empty",
        )
    )


def map_headers_to_columns(
    raw_df: DataFrame, spec: FeatureSpec = CHURN, passthrough_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Rename and reorder CSV columns to match the table schema, dropping all others except `passthrough_cols`."""
    rename_exprs = [
        f"{sql_name(field.header)} AS {field.name}" for field in spec.fields
    ]
    return raw_df.selectExpr(*map(sql_name, passthrough_cols), *rename_exprs)
