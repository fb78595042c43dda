"""Normalize payment lines and match them to invoices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import (
    filled,
    filled_currency,
    invoice_number,
    standard,
    trimmed,
)
from cashloom.ledger.invoices import with_invoice, with_invoice_header
from cashloom.ledger.keys import INVOICE_KEY, get_keyed_invoices
from cashloom.operators.joins import semi_join
from cashloom.operators.ordered import concat_in_order
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import save

GROUP = "input_hdr_group_id"
IS_PAYMENT = (
    f"({GROUP} IS NOT NULL AND pay_user_doc IS NOT NULL AND acctno IS NOT NULL)"
)

# Columns that identify an invoice's business unit.
_OWNER_COLUMNS = ("subc", "companyno", "division", "depart", "curency_base")


def standard_payments(input_df: DataFrame) -> DataFrame:
    """Drop input rows with null keys and normalize the rest, converting blank header fields to null.

    ``paid_currency`` is a normalized currency code, while ``typed_currency`` keeps the input spelling.
    """
    return input_df.filter(IS_PAYMENT).select(
        "input_row",
        "upload_file",
        "uploaded_at",
        "c_paid_amount",
        "check_date",
        *named_columns(
            input_hdr_group_id=standard(GROUP),
            invoice_number=invoice_number("pay_user_doc"),
            acctno=standard("acctno"),
            bank_id=filled("bank_id"),
            typed_currency=filled("account_currency"),
            paid_currency=filled_currency("account_currency"),
            gl_code_disc=filled("gl_code_disc"),
            note=filled("note"),
        ),
    )


def match_payments(ledger: Ledger, invoice_columns: Sequence[str] = ()) -> DataFrame:
    """Join pending payments to their ``invoice`` and ``inv_hdr``, setting ``match_problem`` when matching fails."""
    payments_df = with_invoice(
        standard_payments(ledger["payments"]), ledger["account_ar_ap"], invoice_columns
    )
    return with_invoice_header(save(payments_df), ledger["inv_hdr"])


def payments_with_invoices(
    ledger: Ledger, invoice_columns: Sequence[str] = ()
) -> DataFrame:
    """Join pending payments to their ``invoice`` and extract the invoice fields used to build receipts."""
    payments_df = standard_payments(ledger["payments"]).drop(
        "upload_file", "uploaded_at"
    )
    return derive_columns(
        with_invoice(
            payments_df, ledger["account_ar_ap"], [*_OWNER_COLUMNS, *invoice_columns]
        ),
        invoice_subc=trimmed("invoice.subc"),
        invoice_division=trimmed("invoice.division"),
        invoice_depart=trimmed("invoice.depart"),
        invoice_base=filled_currency("invoice.curency_base"),
    )


def get_paying_customers(ledger: Ledger) -> DataFrame:
    """Filter the customer table to accounts referenced by at least one payment."""
    parties_df = derive_columns(ledger["custvend"], account=standard("acctno"))
    accounts_df = ledger["payments"].select(*named_columns(account=standard("acctno")))
    return semi_join(parties_df, accounts_df, ["account"]).drop("account")


def ambiguous_invoices(matched_df: DataFrame) -> DataFrame:
    """Return the payments' invoice keys that match multiple balance rows or invoice headers."""
    problem_columns = named_columns(
        problem="match_problem", row_count="greatest(match_count, inv_hdr_count)"
    )
    return (
        matched_df.filter("match_count > 1 OR inv_hdr_count > 1")
        .groupBy(*INVOICE_KEY, "pay_doc_no", *problem_columns)
        .agg(
            *named_columns(
                payment_count="count(*)", receipt_count=f"count(DISTINCT {GROUP})"
            )
        )
    )


def with_document_list(invoice_keys_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Add ``doc_nos``, a comma-separated list of each invoice key's distinct document numbers in ascending order."""
    keys_df = save(invoice_keys_df)
    documents_df = (
        semi_join(get_keyed_invoices(balances_df), keys_df, INVOICE_KEY)
        .select(*INVOICE_KEY, "doc_no")
        .distinct()
    )
    doc_lists_df = concat_in_order(
        derive_columns(documents_df, doc_nos="string(doc_no)"),
        INVOICE_KEY,
        "doc_no",
        "doc_nos",
        ",",
    )
    return keys_df.join(doc_lists_df, list(INVOICE_KEY))
