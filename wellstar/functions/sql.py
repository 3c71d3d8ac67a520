"""Small helpers for writing Spark SQL expressions and turning them into columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[Scalar]) -> str:
    return ", ".join(map(literal, values))


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    return f"{value} IN ({literals(allowed)})"


def within(value: str, bounds: tuple[float, float]) -> str:
    """Check whether `value` is within the inclusive bounds. A null value gives null."""
    lower, upper = map(literal, bounds)
    return f"({value} >= {lower} AND {value} <= {upper})"


def lookup(key: str, mapping: Mapping[str, Scalar], default: str = "NULL") -> str:
    """Build a CASE expression that looks up `key` in a small static mapping."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {key} {cases} ELSE {default} END"


def total(value: str, where: str | None = None) -> str:
    """Build an optionally filtered sum that returns 0 instead of null for empty input."""
    return f"coalesce(sum({value}){f' FILTER (WHERE {where})' if where else ''}, 0)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` and `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for `withColumns`."""
    return {name: expr(sql) for name, sql in expressions.items()}


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return aliased_columns(**{column: f"sum({column})" for column in columns})
