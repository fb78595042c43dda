"""Expressions that format validation findings as report messages."""

from collections.abc import Mapping

from cashloom.functions.expressions import literal

SEPARATOR = " | "


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the names whose condition is true, comma-separated in the given order; ``''`` if none match."""
    name_exprs = [
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})" if name_exprs else "''"


def prefix_with_label(label: str, names: str) -> str:
    """Return ``LABEL:names``, or null if ``names`` is empty."""
    return f"if({names} <> '', concat({literal(label + ':')}, {names}), NULL)"


def format_details(**values: str) -> str:
    """Format values as comma-separated ``NAME=value`` pairs. A null is rendered as ``NAME=``."""
    pairs = (
        f"concat_ws('', '{name}=', string({value}))" for name, value in values.items()
    )
    return f"concat_ws(',', {', '.join(pairs)})"


def concat_messages(*messages: str) -> str:
    """Concatenate the non-null messages into one line; ``''`` if there are none."""
    return f"concat_ws({literal(SEPARATOR)}, {', '.join(messages)})"


def match_count_error(
    match_count: str, missing_error: str, ambiguous_error: str
) -> str:
    """Return the error for a lookup with zero or multiple matches; null for exactly one match."""
    return f"CASE WHEN {match_count} = 0 THEN {literal(missing_error)} WHEN {match_count} > 1 THEN {literal(ambiguous_error)} END"
