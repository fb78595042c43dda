"""Aggregates with constant-size buffers, so that large groups are partially aggregated before the shuffle."""

from cashloom.functions.numbers import TOTAL


def total(amount: str) -> str:
    """Return the exact sum, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})"


def first_non_null(value: str, order_by: str = "input_row") -> str:
    """Return the first non-null value when ordered by ``order_by``."""
    return f"min_by({value}, if({value} IS NULL, NULL, {order_by}))"


def has_multiple_values(value: str) -> str:
    """Check whether the group has more than one distinct non-null value."""
    return f"coalesce(min({value}) <> max({value}), false)"


def single_distinct_value(value: str) -> str:
    """Return the group's distinct non-null value if there is exactly one, otherwise null."""
    return f"if(min({value}) = max({value}), min({value}), NULL)"


def concat_distinct_codes(code: str) -> str:
    """Return the distinct values, sorted and comma-separated. Intended for low-cardinality codes, not keys."""
    return f"array_join(sort_array(collect_set({code})), ',')"
