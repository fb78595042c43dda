"""Validate stored receipts against every planning rule and report the reasons for exclusion.

To ensure reliable examples, this module is stricter than planning: text is only right-trimmed, to
remove fixed-width column padding, and nulls never match.
"""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import single_distinct_value
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.findings import concat_matching_names
from cashloom.functions.numbers import beyond, exact_subtract, usable, within
from cashloom.functions.records import as_struct
from cashloom.functions.text import currency_code, has_code, right_trimmed
from cashloom.ledger.keys import IS_BALANCE_ROW
from cashloom.ledger.parties import BANK_KEY, CUSTOMER_KEY, build_customer_lookup
from cashloom.operators.joins import count_by, lookup_join, get_unique_row_by_key
from cashloom.reconcile.headers import LINE_SUMS
from cashloom.reconcile.lines import STORED_AMOUNTS
from cashloom.sources.ledger import Ledger
from cashloom.sources.schemas import ADJUSTMENTS

_IS_AR = has_code("doc_type", "AR", "TRAILING")
_IS_R2 = has_code("doc_category", "R2", "TRAILING")
_IS_INVOICE = f"{IS_BALANCE_ROW} AND {has_code('doc_category', 'IV', 'TRAILING')}"

_INVOICE_KEY = ("pay_user_doc", "acctno")
_CURRENCY_COLUMNS = ("curency_base", "curency_conv", "curency_factor")
# Ignore discrepancies in the original amounts, as they do not indicate how a line was posted.
_MUST_BE_ZERO = [
    name
    for name in ADJUSTMENTS
    if not ("orig_" in name and name.endswith("_discrepancy"))
]

# Maps each reason for excluding a receipt to the SQL condition that triggers it.
EXCLUSIONS = {
    "NO_BANK_ACCOUNT": "NOT has_bank_account",
    "NON_IV_LINES": "iv_line_count < line_count",
    "INVOICE_NOT_DERIVABLE": "safe_line_count < line_count",
    "NO_CUSTOMER_NAME": "customer_line_count < line_count",
    "MIXED_INVOICES": "NOT is_uniform",
    "PAYMENT_NOT_POSITIVE": "NOT all_positive",
    "ADJUSTMENTS_USED": "any_adjusted",
    "LINE_FORMULAS": "any_miscalculated",
    "HEADER_TOTALS": " OR ".join(
        f"NOT {within(exact_subtract(column, f'expected_{column}'))}"
        for column in LINE_SUMS
    ),
}


def _get_unique_headers(ledger: Ledger) -> DataFrame:
    """Return the standard headers whose ``doc_no`` is unique, with a ``has_bank_account`` flag."""
    header_struct = named_columns(
        header=as_struct(["check_date", "note", *BANK_KEY, *LINE_SUMS])
    )
    stored_headers = (
        ledger["check_hdr"]
        .filter(f"{_IS_AR} AND {_IS_R2}")
        .select("doc_no", *header_struct)
    )
    headers = derive_columns(
        get_unique_row_by_key(stored_headers, ["doc_no"], "copies")
        .filter("copies = 1")
        .select("doc_no", "header.*"),
        bank_id=right_trimmed("bank_id"),
        account_currency=currency_code("account_currency"),
    )
    accounts = ledger["banks_accounts"].select(
        *named_columns(
            bank_id=right_trimmed("bank_id"),
            account_currency=currency_code("curency_base"),
        )
    )
    with_bank_count = lookup_join(
        headers, count_by(accounts, BANK_KEY, "bank_count"), BANK_KEY
    )
    return derive_columns(with_bank_count, has_bank_account="bank_count <=> 1")


def assess_receipt_lines(ledger: Ledger) -> DataFrame:
    """Return the lines of standard receipts with their amounts and line-level validation flags."""
    lines = ledger["check_line"].filter(_IS_R2)
    return lines.select(
        *("doc_no", "line", "pay_doc_no", "gl_code_disc", *STORED_AMOUNTS),
        *named_columns(
            pay_user_doc=right_trimmed("pay_user_doc"),
            acctno=right_trimmed("acctno"),
            is_iv=has_code("pay_doc_category", "IV", "TRAILING"),
            is_adjusted=" OR ".join(
                f"coalesce({name} <> 0, false)" for name in _MUST_BE_ZERO
            ),
        ),
    )


def _get_invoice_rows(ledger: Ledger) -> DataFrame:
    key_columns = named_columns(
        pay_user_doc=right_trimmed("user_doc"), acctno=right_trimmed("acctno")
    )
    invoice_struct = named_columns(
        invoice=as_struct(["doc_no", "subc", *_CURRENCY_COLUMNS])
    )
    return (
        ledger["account_ar_ap"]
        .filter(_IS_INVOICE)
        .select(*key_columns, *invoice_struct)
    )


def _get_derivable_invoices(ledger: Ledger) -> DataFrame:
    """Return invoices uniquely identified by number and account, with their currencies, factor and customer."""
    headers = ledger["inv_hdr"].select(
        "doc_no", *named_columns(inv_hdr=as_struct(_CURRENCY_COLUMNS))
    )
    invoices = get_unique_row_by_key(
        _get_invoice_rows(ledger), _INVOICE_KEY, "copies"
    ).filter("copies = 1")
    invoices = derive_columns(
        invoices, doc_no="invoice.doc_no", subc=right_trimmed("invoice.subc")
    )
    invoices = lookup_join(
        invoices,
        get_unique_row_by_key(headers, ["doc_no"], "inv_hdr_count"),
        ["doc_no"],
    )
    invoices = derive_columns(
        lookup_join(
            invoices,
            build_customer_lookup(ledger["custvend"], right_trimmed),
            CUSTOMER_KEY,
        ),
        base="coalesce(inv_hdr.curency_base, invoice.curency_base)",
        conv="coalesce(inv_hdr.curency_conv, invoice.curency_conv)",
    )
    stated_factor = f"coalesce({usable('inv_hdr.curency_factor')}, {usable('invoice.curency_factor')})"
    return invoices.select(
        *_INVOICE_KEY,
        "subc",
        *named_columns(
            safe_doc_no="if(inv_hdr_count = 1, doc_no, NULL)",
            has_customer="payee IS NOT NULL",
            base_currency=currency_code("base"),
            invoice_currency=currency_code("conv"),
            factor=f"if(upper({right_trimmed('base')}) = upper({right_trimmed('conv')}), 1D, {stated_factor})",
        ),
    )


def assess_receipts(ledger: Ledger, condition: str = "true") -> DataFrame:
    """Return valid line counts and ``exclusions`` for each standard receipt with one header and at least one line.

    Headers are filtered by ``condition`` before being joined to their lines.
    """
    ledger.require(
        "check_hdr",
        "check_line",
        "account_ar_ap",
        "inv_hdr",
        "custvend",
        "banks_accounts",
    )
    headers = _get_unique_headers(ledger).filter(condition)
    lines = assess_receipt_lines(ledger)
    invoices = _get_derivable_invoices(ledger)

    deviations = [
        f"{prefix}discount - ({prefix}amount - {prefix}netamount)"
        for prefix in ("", "c_")
    ]
    deviations += [f"c_{name} - {name} * factor" for name in ("amount", "netamount")]
    uniformity_checks = (
        f"{single_distinct_value(name)} IS NOT NULL"
        for name in ("subc", "base_currency", "invoice_currency")
    )
    aggregations = named_columns(
        line_count="count(*)",
        iv_line_count="count_if(is_iv)",
        safe_line_count="count_if(safe_doc_no = pay_doc_no)",
        customer_line_count="count_if(has_customer)",
        subc_count="count(DISTINCT subc)",
        is_uniform=" AND ".join(uniformity_checks),
        all_positive="every(coalesce(c_netamount > 0, false))",
        any_adjusted="some(is_adjusted)",
        any_miscalculated=f"some(factor IS NULL OR {' OR '.join(map(beyond, deviations))})",
        **{
            f"expected_{column}": f"sum({amount})"
            for column, amount in LINE_SUMS.items()
        },
    )
    receipt_stats = (
        lookup_join(lines, invoices, _INVOICE_KEY).groupBy("doc_no").agg(*aggregations)
    )
    return derive_columns(
        headers.join(receipt_stats, "doc_no"),
        exclusions=concat_matching_names(EXCLUSIONS),
    )
