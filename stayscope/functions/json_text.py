"""Strict JSON parsing with Spark's variant type, which distinguishes numbers, strings, booleans and nulls."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stayscope.functions import json_limits
from stayscope.functions.literals import sql_name
from stayscope.functions.once import with_column_once

# Pickle this small module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(json_limits)

DOCUMENT_COLUMN = "_document"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_QUOTED_NUMBER = r'\A"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"\z'


def read_json(
    df: DataFrame,
    json_col: str,
    schema_ddl: str,
    from_variant: Callable[[DataFrame], DataFrame],
    from_python: Callable[[object], dict] | None,
) -> DataFrame:
    """Parse the JSON in `json_col` and add the columns defined by `schema_ddl`.

    `from_variant` extracts them from `DOCUMENT_COLUMN`. Spark's parser also rejects valid JSON beyond its limits, so
    rejected rows that may exceed one fall back to a Python UDF, where `from_python` extracts the fields from the
    parsed document. No other rows reach Python, but both branches scan `df`. Pass None as `from_python` if the
    input is known to be within the limits.
    """
    schema = StructType.fromDDL(schema_ddl)
    other_cols = [sql_name(name) for name in df.columns if name not in schema.names]
    if from_python is None:
        return from_variant(_with_document(df, json_col)).selectExpr(
            *other_cols, *schema.names
        )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_in_python(texts: pa.Array) -> pa.Array:
        return pa.array(
            [from_python(json_limits.parse(text.as_py())) for text in texts], arrow_type
        )

    is_rejected = col(DOCUMENT_COLUMN).isNull()
    may_exceed_limits = _may_exceed_limits(col(json_col))
    native = from_variant(
        _with_document(df, json_col).where(~(is_rejected & may_exceed_limits))
    )
    rejected = _with_document(df.where(may_exceed_limits), json_col).where(is_rejected)
    fallback = with_column_once(
        rejected, DOCUMENT_COLUMN, parse_in_python(make_valid_utf8(json_col))
    )
    return native.selectExpr(*other_cols, *schema.names).union(
        fallback.selectExpr(*other_cols, f"{DOCUMENT_COLUMN}.*")
    )


def _may_exceed_limits(text: Column) -> Column:
    """Flag JSON that is large enough for an oversized key, or has a long digit sequence or very many brackets."""
    size = coalesce(octet_length(text), lit(0))
    is_suspect = text.rlike("[0-9]{300}") | (regexp_count(text, lit(r"[\[{]")) >= 990)
    return (size >= 1_000) & ((size >= 49_000) | is_suspect)


def _with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `DOCUMENT_COLUMN`, which is null unless the input is exactly one strict JSON value.

    For duplicate keys, the last value is kept. Spark only supports this through a session config, which is
    enabled here and must stay enabled until the result has been computed.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark stops reading after the first value and would accept trailing text. To detect it, wrap the input in
    # an array followed by its hash as a sentinel, which is the second element only if there is no trailing text.
    sentinel = xxhash64(json_col)
    parsed = try_parse_json(
        concat(lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = when(
        try_variant_get(DOCUMENT_COLUMN, "$[1]", "bigint") == sentinel,
        col(DOCUMENT_COLUMN),
    )
    return with_column_once(
        df.withColumn(DOCUMENT_COLUMN, parsed), DOCUMENT_COLUMN, validated
    )


def get_top_level_field(key: str, data_type: str) -> Column:
    """Return a top-level field of the parsed document as `data_type`, or null if it is missing or cannot be cast."""
    return try_variant_get(DOCUMENT_COLUMN, f"$[0].{key}", data_type)


def parse_json_number(value_text: Column) -> Column:
    """Parse a JSON value's text as a double. Return infinity on overflow and null for non-numeric values."""
    return value_text.try_cast("double")


def coerced_number(value_text: Column) -> Column:
    """Like `parse_json_number`, but also coerce booleans to 1 or 0 and parse strings that contain only a number."""
    unquoted = when(value_text.rlike(_QUOTED_NUMBER), btrim(value_text, lit('"')))
    return parse_json_number(
        # Fast path: numbers are the only JSON values that sort between these two characters.
        when(value_text.between("-", ":"), value_text)
        .when(value_text == "true", "1")
        .when(value_text == "false", "0")
        .otherwise(unquoted)
    )
