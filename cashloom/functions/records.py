"""Expressions that pack a row into a single struct or JSON value."""

from collections.abc import Iterable

from cashloom.functions.expressions import quoted


def as_struct(columns: Iterable[str]) -> str:
    """Pack the columns into a struct, deduplicating names. Joins and shuffles copy it without decoding its fields."""
    return f"struct({', '.join(map(quoted, dict.fromkeys(columns)))})"


def as_json(columns: Iterable[str]) -> str:
    """Serialize the columns as a JSON object, preserving nulls, padding and microseconds."""
    options = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"to_json({as_struct(columns)}, {options})"
