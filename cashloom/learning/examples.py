"""Examples and candidate features for the currency state and review risk classifiers."""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import named_columns
from cashloom.functions.numbers import beyond, exact_subtract, zero_if_null, usable
from cashloom.functions.text import division_key, standard, standardize_currency
from cashloom.functions.times import month_start, seconds_after
from cashloom.ledger.keys import (
    BALANCE_KEY,
    IS_INVOICE_LINE,
    IS_INVOICE_ROW,
    IS_VOID,
    get_keyed_invoices,
    with_line_keys,
)
from cashloom.operators.joins import lookup_join
from cashloom.reconcile.balances import POSTING_SECONDS

# Hold out every fifth document, so that all rows of a document are in the same train/test split.
IS_HELD_OUT = "pmod(doc_no, 5) = 0"

STATE_FEATURES = {
    "companyno": "companyno",
    "term_code": standard("term_code"),
    "division": division_key("division"),
    "depart": standard("depart"),
    "doc_type": standard("doc_type"),
    "doc_status": "doc_status",
    "curency_base": standardize_currency("curency_base"),
    "curency_conv": standardize_currency("curency_conv"),
    "has_factor": f"{usable('curency_factor')} IS NOT NULL",
    "added_usr": standard("added_usr"),
    "doc_month": month_start("doc_date"),
}

# Use only codes, statuses, users, times and counts: amounts would cause label leakage.
REVIEW_FEATURES = {
    "has_void_line": "void_lines > 0",
    "has_reversal_line": "reversal_lines > 0",
    "has_other_category": "other_lines > 0",
    "instalments": "least(lines, 4)",
    "is_void": IS_VOID,
    "updated_by_supervisor": f"startswith({standard('updated_usr')}, 'SUP')",
    "updater_group": f"regexp_replace({standard('updated_usr')}, '[0-9]+$', '')",
    "updated_after_posting": f"{seconds_after('updated_dte', 'last_added')} > {POSTING_SECONDS}",
    "companyno": "companyno",
    "term_code": standard("term_code"),
    "curency_conv": standardize_currency("curency_conv"),
}


def build_state_examples(balances: DataFrame) -> DataFrame:
    """Return every invoice row with its ``curency_state`` and ``STATE_FEATURES``."""
    return balances.filter(IS_INVOICE_ROW).select(
        "doc_no", "curency_state", *named_columns(**STATE_FEATURES)
    )


def build_review_examples(balances: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every invoice row that has receipt lines, with its ``needs_review`` label and ``REVIEW_FEATURES``."""
    payment_history = (
        with_line_keys(lines.filter(IS_INVOICE_LINE))
        .groupBy(*BALANCE_KEY)
        .agg(
            *named_columns(
                paid=total("netamount"),
                lines="count(*)",
                void_lines=f"count_if({IS_VOID})",
                reversal_lines="count_if(doc_category = 'RV')",
                other_lines="count_if(doc_category NOT IN ('R2', 'RV'))",
                last_added="max(added_dte)",
            )
        )
    )
    invoices = lookup_join(
        get_keyed_invoices(balances), payment_history, BALANCE_KEY, "inner"
    )
    needs_review = beyond(exact_subtract(zero_if_null("paid_total"), "paid"))
    return invoices.select(
        "doc_no", *named_columns(needs_review=needs_review, **REVIEW_FEATURES)
    )
