"""Exact decimal arithmetic for monetary amounts, currency factor helpers and tolerance checks."""

from decimal import Decimal

from cashloom.functions.expressions import literal

MONEY = "decimal(28,12)"
TOTAL = "decimal(38,12)"
# Spark reduces the scale by one when adding precision-38 decimals; precision 37 keeps the result exact.
OPERAND = "decimal(37,12)"

AMOUNT_TOLERANCE = Decimal("0.05")
FACTOR_TOLERANCE = 1e-6


def exact_add(left: str, right: str) -> str:
    """Add two amounts or totals without precision loss."""
    return f"(CAST({left} AS {OPERAND}) + CAST({right} AS {OPERAND}))"


def exact_subtract(left: str, right: str) -> str:
    """Subtract one amount or total from another without precision loss."""
    return f"(CAST({left} AS {OPERAND}) - CAST({right} AS {OPERAND}))"


def zero_if_null(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def as_amount(number: str) -> str:
    """Cast a computed number to a decimal with scale 12, so that sums do not depend on row order."""
    return f"try_cast({number} AS {OPERAND})"


def as_stored_amount(amount: str) -> str:
    """Cast an amount to the ledger's ``MONEY`` type; null on overflow."""
    return f"try_cast({amount} AS {MONEY})"


def finite(factor: str) -> str:
    """Return the factor, or null if it is NaN or infinite."""
    return f"if(abs({factor}) < double('inf'), {factor}, NULL)"


def usable(factor: str) -> str:
    """Return the factor if it is a valid divisor (finite and non-zero), otherwise null. Negative factors are valid."""
    return f"if(abs({factor}) < double('inf') AND {factor} <> 0, {factor}, NULL)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the floating-point quotient; null if the divisor is zero."""
    return f"try_divide(double({dividend}), double({divisor}))"


def within(difference: str, tolerance: Decimal | float = AMOUNT_TOLERANCE) -> str:
    """Check whether the absolute difference is at most the tolerance; false if the difference is null."""
    return f"coalesce(abs({difference}) <= {literal(tolerance)}, false)"


def beyond(difference: str, tolerance: Decimal | float = AMOUNT_TOLERANCE) -> str:
    """Check whether the absolute difference exceeds the tolerance; false if the difference is null."""
    return f"coalesce(abs({difference}) > {literal(tolerance)}, false)"
