"""Expressions that split CSV lines into fields and parse numeric values.

Every export has its own column order and may have too few or too many fields, so each line is split into an
array and mapped to columns by its file's header instead of being read with a fixed schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

from stayscope.functions.features import finite_or_null

# Matches a field and its trailing comma. The group captures the quoted content, or the whole field if unquoted.
# Possessive quantifiers keep matching linear in the field length.
_FIELD = r'"?((?<=")(?:[^"]++|"")*+(?=")|(?<!")[^,]*+)"?,'
_DIGITS = r"\A[0-9]*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PARTS = r"\A[+-]?([0-9]*+)\.?([0-9]*+)[eE]?(.*)"
_ZERO = r"\A[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?\z"


def split_csv_line(line: Column) -> Column:
    """Split on commas outside double quotes and strip enclosing quotes. Spaces and doubled quotes are preserved."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def parse_header(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if the line is null or empty."""
    names = transform(
        split_csv_line(line), lambda field: replace(field, lit('""'), lit('"'))
    )
    return when(line != "", names).otherwise(array().cast("array<string>"))


def is_data_line(line: Column) -> Column:
    return trim(line) != ""


def is_integer_text(cell: Column) -> Column:
    return cell.rlike(_INTEGER)


def parse_decimal(cell: Column) -> Column:
    """Parse the cell as a finite double, or return null. A plain cast would also accept "NaN", "7d" and "0x1p3"."""
    return when(cell.rlike(_DECIMAL), finite_or_null(cell.try_cast("double")))


def whole_number(cell: Column) -> Column:
    """Parse the cell as a 64-bit integer without precision loss, or return null. "12.0" and "1.2e1" parse as 12.

    Casting to decimal rounds, so a fractional part is detected from the digits and the exponent instead.
    """
    integer_part, fraction, exponent = (
        regexp_extract(cell, _PARTS, group) for group in (1, 2, 3)
    )
    n_decimals = length(rtrim(concat(integer_part, fraction), lit("0"))) - length(
        integer_part
    )
    is_integral = n_decimals <= when(exponent == "", 0).otherwise(
        exponent.try_cast("bigint")
    )
    in_range = F.abs(parse_decimal(cell)).between(1, 1e19)
    return (
        when(is_integer_text(cell), cell.try_cast("bigint"))
        .when(cell.rlike(_ZERO), 0)
        .when(
            in_range & is_integral, cell.try_cast("decimal(38,18)").try_cast("bigint")
        )
    )


def parse_whole_numbers(cells: Column) -> Column:
    """Apply `whole_number` to each cell. Most lines contain only digits and take a fast path: a single array cast."""
    only_digits = array_join(cells, "").rlike(_DIGITS)
    return when(only_digits, cells.try_cast("array<bigint>")).otherwise(
        transform(cells, whole_number)
    )
