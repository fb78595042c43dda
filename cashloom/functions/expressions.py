"""Helpers for building SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Scalar = str | int | float | Decimal | date | None


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Convert a Python value to a typed SQL literal. Timestamps have no time zone, matching the ledger."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case Decimal():
            return f"{value:f}BD"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[Scalar]) -> str:
    """Return comma-separated SQL literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_codes(code: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that maps ``code`` to its expression in ``mapping``; null for unmapped values."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in mapping.items()
    )
    return f"CASE {code} {when_clauses} END"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference the columns added before it.

    A name that already exists in ``df`` always resolves to the original column, even after it is replaced.
    """
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})
