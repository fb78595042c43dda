"""Predicates for ledger row types, and the join keys that link headers, lines and balances."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns
from cashloom.functions.text import has_code, invoice_number, standard

DEFAULT_CURRENCY = "USD"

RECEIPT_KEY = ("doc_no", "doc_category")
BALANCE_KEY = ("pay_doc_no", "invoice_number", "pay_doc_category", "acctno")
INVOICE_KEY = ("invoice_number", "acctno")
# Source columns used to derive a line's join keys.
LINE_KEY_COLUMNS = (
    *RECEIPT_KEY,
    "line",
    "pay_doc_no",
    "pay_user_doc",
    "pay_doc_category",
    "acctno",
)

IS_R2 = has_code("doc_category", "R2")
IS_STANDARD_HEADER = f"({has_code('doc_type', 'AR')} AND {IS_R2})"
IS_INVOICE_LINE = has_code("pay_doc_category", "IV")
IS_BALANCE_ROW = "(line IS NULL OR line = 0)"
IS_INVOICE_ROW = f"({IS_BALANCE_ROW} AND {has_code('doc_category', 'IV')})"
IS_VOID = "(doc_status <=> 9)"


def with_header_keys(headers: DataFrame) -> DataFrame:
    """Normalize the receipt key columns of receipt headers."""
    return derive_columns(headers, doc_category=standard("doc_category"))


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Normalize the receipt key and balance key columns of receipt lines."""
    return derive_columns(
        lines,
        doc_category=standard("doc_category"),
        invoice_number=invoice_number("pay_user_doc"),
        pay_doc_category=standard("pay_doc_category"),
        acctno=standard("acctno"),
    )


def get_keyed_balances(balances: DataFrame) -> DataFrame:
    """Return balance rows, excluding instalment schedules, with balance key columns named to match receipt lines."""
    return derive_columns(
        balances.filter(IS_BALANCE_ROW),
        pay_doc_no="doc_no",
        invoice_number=invoice_number("user_doc"),
        pay_doc_category=standard("doc_category"),
        acctno=standard("acctno"),
    )


def get_keyed_invoices(balances: DataFrame) -> DataFrame:
    """Return invoice balance rows with the balance key columns added."""
    return get_keyed_balances(balances.filter(IS_INVOICE_ROW))
