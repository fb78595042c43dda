"""Validate stored receipt lines for consistent amounts and referential integrity with headers and balances."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import (
    concat_messages,
    prefix_with_label,
    match_count_error,
    concat_matching_names,
)
from cashloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    FACTOR_TOLERANCE,
    beyond,
    exact_subtract,
    safe_divide,
)
from cashloom.ledger.keys import (
    BALANCE_KEY,
    LINE_KEY_COLUMNS,
    RECEIPT_KEY,
    get_keyed_balances,
    with_header_keys,
    with_line_keys,
)
from cashloom.operators.joins import count_by, lookup_join
from cashloom.sources.schemas import ADJUSTMENTS

STORED_AMOUNTS = (
    "amount",
    "netamount",
    "discount",
    "c_amount",
    "c_netamount",
    "c_discount",
)
# The line columns read by the checks.
LINE_INPUT = (*LINE_KEY_COLUMNS, *STORED_AMOUNTS, *ADJUSTMENTS)

# Use two comparisons instead of abs() so that predicate pushdown can skip whole row groups.
_NONZERO_ADJUSTMENT_CONDITIONS = {
    name.upper(): f"({name} > {literal(AMOUNT_TOLERANCE)} OR {name} < {literal(-AMOUNT_TOLERANCE)})"
    for name in ADJUSTMENTS
}

_VIOLATION_CONDITIONS = {
    "C_DISCOUNT_EQ_C_AMOUNT_MINUS_C_NETAMOUNT": beyond("c_discount_diff"),
    "DISCOUNT_EQ_AMOUNT_MINUS_NETAMOUNT": beyond("discount_diff"),
    "LINE_FACTOR_AMOUNT_VS_NETAMOUNT": beyond(
        "factor_from_amount - factor_from_netamount", FACTOR_TOLERANCE
    ),
}


def check_lines(lines: DataFrame, headers: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each line with its differences, match counts, ``errors``, ``warnings`` and ``status``.

    Equality checks with a null operand or zero divisor are skipped, as are adjustment columns missing from ``lines``.
    """
    adjustments = {
        name: condition
        for name, condition in _NONZERO_ADJUSTMENT_CONDITIONS.items()
        if name.lower() in lines.columns
    }
    with_diffs = with_line_keys(lines).select(
        *RECEIPT_KEY,
        "line",
        *BALANCE_KEY,
        *STORED_AMOUNTS,
        *named_columns(
            c_discount_diff=exact_subtract("c_discount", "c_amount - c_netamount"),
            discount_diff=exact_subtract("discount", "amount - netamount"),
            factor_from_amount=safe_divide("c_amount", "amount"),
            factor_from_netamount=safe_divide("c_netamount", "netamount"),
            failed_checks=concat_matching_names(_VIOLATION_CONDITIONS),
            used_adjustments=concat_matching_names(adjustments),
        ),
    )
    header_counts = count_by(with_header_keys(headers), RECEIPT_KEY, "header_count")
    balance_counts = count_by(
        get_keyed_balances(balances), BALANCE_KEY, "balance_count"
    )
    with_balance_counts = lookup_join(
        with_diffs, balance_counts, BALANCE_KEY, counts=["balance_count"]
    )
    return derive_columns(
        lookup_join(
            with_balance_counts, header_counts, RECEIPT_KEY, counts=["header_count"]
        ),
        status="if(header_count = 1 AND balance_count = 1 AND failed_checks = '', 'MATCH', 'MISMATCH')",
        errors=concat_messages(
            match_count_error(
                "header_count", "MISSING_CHECK_HDR", "CHECK_HDR_NOT_UNIQUE"
            ),
            match_count_error("balance_count", "MISSING_ARAP", "ARAP_NOT_UNIQUE"),
            prefix_with_label("LINE_AMOUNT_MISMATCH", "failed_checks"),
        ),
        warnings=concat_messages(
            prefix_with_label("HISTORICAL_NONZERO_FIELDS", "used_adjustments")
        ),
    )


def adjusted_lines(lines: DataFrame) -> DataFrame:
    """Return lines with nonzero values in the normally zero adjustment columns, and the names of those columns."""
    adjusted = lines.filter(" OR ".join(_NONZERO_ADJUSTMENT_CONDITIONS.values()))
    summary_columns = named_columns(
        fields=concat_matching_names(_NONZERO_ADJUSTMENT_CONDITIONS),
        field_count="size(split(fields, ','))",
    )
    return with_line_keys(adjusted).select(*RECEIPT_KEY, "line", *summary_columns)
