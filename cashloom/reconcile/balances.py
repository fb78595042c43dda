"""Diagnose differences between cumulative paid totals and payment history.

The source system does not document which voided, reversed or other lines it counts, so differences
are flagged for review and never fail a reconciliation.
"""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import format_details, concat_matching_names
from cashloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    beyond,
    exact_subtract,
    zero_if_null,
    exact_add,
    usable,
    within,
)
from cashloom.functions.times import seconds_after
from cashloom.ledger.keys import (
    BALANCE_KEY,
    IS_VOID,
    LINE_KEY_COLUMNS,
    get_keyed_balances,
    get_keyed_invoices,
    with_line_keys,
)
from cashloom.operators.joins import lookup_join

# Maximum number of seconds between writes from the same posting.
POSTING_SECONDS = 120

# The balance and line columns read by the diagnostics.
BALANCE_INPUT = (
    "doc_no",
    "line",
    "doc_category",
    "user_doc",
    "acctno",
    "paid_total",
    "c_paid_total",
    "curency_factor",
)
HISTORY_INPUT = (*LINE_KEY_COLUMNS, "netamount", "c_netamount")

_FAILED_CHECKS = concat_matching_names(
    {
        "PAID_TOTAL_EQ_SUM_HISTORY_LINE_NETAMOUNT": f"NOT {within('paid_diff')}",
        "C_PAID_TOTAL_EQ_SUM_HISTORY_LINE_C_NETAMOUNT": f"NOT {within('c_paid_diff')}",
    }
)

# Possible causes of a difference in priority order, with the per-line amount each subtracts from the history total.
_CAUSE_AMOUNTS = {
    "VOID_LINES": f"if({IS_VOID}, netamount, NULL)",
    "NEGATIVE_LINES": "if(netamount < 0, netamount, NULL)",
    "OTHER_CATEGORIES": "if(doc_category <> 'R2', netamount, NULL)",
    "DISCOUNT_INCLUDED": "-discount",
}


def diagnose_balances(balances: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each balance row with the differences between its paid totals and line totals, and a ``status``.

    A cent of base currency is worth more than a cent of a weak invoice currency, so a converted
    difference within the tolerance scaled by the currency factor is ``MATCH_WITHIN_ROUNDING``.
    """
    sums = named_columns(
        expected_paid=total("netamount"), expected_c_paid=total("c_netamount")
    )
    history = (
        with_line_keys(lines)
        .groupBy(*BALANCE_KEY)
        .agg(*named_columns(payment_line_count="count(line)"), *sums)
    )
    with_diffs = lookup_join(
        get_keyed_balances(balances),
        history,
        BALANCE_KEY,
        counts=["payment_line_count"],
    ).select(
        "doc_no",
        *named_columns(doc_category="pay_doc_category"),
        *"invoice_number acctno payment_line_count paid_total expected_paid c_paid_total expected_c_paid".split(),
        *named_columns(
            paid_diff=exact_subtract("paid_total", "expected_paid"),
            c_paid_diff=exact_subtract("c_paid_total", "expected_c_paid"),
            factor=f"abs(coalesce({usable('curency_factor')}, 1))",
            c_tolerance=f"{literal(AMOUNT_TOLERANCE)} * greatest(factor, 1)",
        ),
    )
    rounding_details = format_details(
        BASE_DIFF="double(paid_diff)", C_DIFF="double(c_paid_diff)", FACTOR="factor"
    )
    return derive_columns(
        with_diffs,
        status=f"""CASE WHEN expected_paid IS NULL THEN 'NOT_TESTED'
                        WHEN NOT {within("paid_diff")} THEN 'REVIEW'
                        WHEN {within("c_paid_diff")} THEN 'MATCH'
                        WHEN factor > 1 AND abs(c_paid_diff) <= c_tolerance THEN 'MATCH_WITHIN_ROUNDING'
                        ELSE 'REVIEW' END""",
        warnings=f"""CASE status WHEN 'MATCH' THEN ''
                                 WHEN 'NOT_TESTED' THEN 'NO_MATCHING_CHECK_LINE_IN_HISTORY_SCOPE'
                                 WHEN 'REVIEW' THEN concat('ARAP_CUMULATIVE_REVIEW:', {_FAILED_CHECKS})
                                 ELSE concat('ARAP_CUMULATIVE_ROUNDING_ONLY:', {rounding_details}) END""",
    )


def explain_differences(balances: DataFrame, lines: DataFrame) -> DataFrame:
    """Return invoices whose paid total differs from their payment history, with the first matching ``cause``."""
    sums = named_columns(
        paid=total("netamount"),
        **{cause: total(amount) for cause, amount in _CAUSE_AMOUNTS.items()},
    )
    history = (
        with_line_keys(lines)
        .groupBy(*BALANCE_KEY)
        .agg(*named_columns(last_added="max(added_dte)"), *sums)
    )
    invoices = lookup_join(get_keyed_invoices(balances), history, BALANCE_KEY, "inner")
    mismatches = derive_columns(
        invoices, paid_diff=exact_subtract(zero_if_null("paid_total"), "paid")
    ).filter(beyond("paid_diff"))
    when_clauses = " ".join(
        f"WHEN {within(exact_add('paid_diff', cause))} THEN '{cause}'"
        for cause in _CAUSE_AMOUNTS
    )
    cause_expr = f"""CASE WHEN {IS_VOID} THEN 'VOID_INVOICE'
                     {when_clauses}
                     WHEN {seconds_after("updated_dte", "last_added")} > {POSTING_SECONDS} THEN 'LATER_CORRECTION'
                     ELSE 'UNEXPLAINED' END"""
    return mismatches.select(
        "doc_no", "acctno", "paid_diff", *named_columns(cause=cause_expr)
    )
