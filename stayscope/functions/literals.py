"""Render Python values as SQL literals, for expressions that span all features."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | float | int | bool | None


def sql_literal(value: Value) -> str:
    """Render a value as a SQL literal. Floats round-trip exactly, and None becomes a null double."""
    if value is None:
        return "double(null)"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_array(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(sql_literal, values))})"


def sql_name(name: str) -> str:
    """Quote an identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[Value]) -> Column:
    return expr(sql_array(values))
