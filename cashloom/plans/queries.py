"""Queries that plan the pending payments in a data directory, end to end or by stage.

Jobs that write data accept an ``output`` directory, which defaults to the session's scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import concat_messages
from cashloom.functions.records import as_json
from cashloom.ledger.counters import (
    COUNTER_KEY,
    resolve_scope_counters,
    get_live_counters,
)
from cashloom.ledger.invoices import with_invoice_header
from cashloom.ledger.keys import INVOICE_KEY
from cashloom.ledger.rates import current_rates
from cashloom.operators.joins import row_counts, union_by_name
from cashloom.plans.extracts import write_invoice_sheet, write_reference_extracts
from cashloom.plans.lines import (
    balance_fields,
    line_details,
    line_fields,
    payment_traces,
    priced_payments,
    rejected_rows,
    save_pricing_input,
)
from cashloom.plans.payments import (
    GROUP,
    ambiguous_invoices,
    payments_with_invoices,
    match_payments,
    get_paying_customers,
    standard_payments,
    with_document_list,
)
from cashloom.plans.receipts import (
    INPUT_AGGREGATES,
    INVOICE_AGGREGATES,
    select_invoice_aggregates,
    group_receipts,
    with_account_rate,
    with_bank_account,
    with_payee,
)
from cashloom.plans.screening import (
    find_overpayments,
    find_already_posted,
    find_missing_customer_names,
)
from cashloom.sources import layouts
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_table
from cashloom.sources.scratch import materialize, save, scratch_folder

# Receipt columns required to resolve the counter scope.
_SCOPE_VALUES = ("bank_id", "account_currency", "companyno", "invoice_division")


def _build_receipts(ledger: Ledger) -> DataFrame:
    return group_receipts(payments_with_invoices(ledger), INVOICE_AGGREGATES)


def _proposed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_payments(Ledger.from_folder(spark, data_dir)).filter("accepted")


def _cast_to_double(*columns: str) -> dict[str, str]:
    return {column: f"double({column})" for column in columns}


def extract_reference_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reference rows required by the payments and return the row count per table."""
    output = output or scratch_folder(spark, "extracts")
    return row_counts(
        write_reference_extracts(Ledger.from_folder(spark, data_dir), output)
    )


def match_payments_to_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's matching invoice, or the reason matching failed."""
    matched_df = match_payments(Ledger.from_folder(spark, data_dir))
    status_columns = named_columns(status="coalesce(match_problem, 'MATCHED')")
    return matched_df.select(
        "input_row", GROUP, *INVOICE_KEY, "match_count", "pay_doc_no", *status_columns
    )


def ambiguous_invoice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate invoice keys that must be resolved before the payments can be planned safely."""
    ledger = Ledger.from_folder(spark, data_dir)
    keys_df = with_document_list(
        ambiguous_invoices(match_payments(ledger)), ledger["account_ar_ap"]
    )
    return keys_df.select(
        *INVOICE_KEY,
        "problem",
        "row_count",
        "doc_nos",
        "payment_count",
        "receipt_count",
    )


def receipt_input_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new receipt's input header values, flagging any that are missing or inconsistent across lines."""
    receipts_df = group_receipts(
        standard_payments(Ledger.from_folder(spark, data_dir)["payments"]),
        INPUT_AGGREGATES,
    )
    return derive_columns(receipts_df, errors=concat_messages("input_problems")).drop(
        "input_problems"
    )


def receipt_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receiving bank account and business unit for each new receipt."""
    ledger = Ledger.from_folder(spark, data_dir)
    return with_bank_account(_build_receipts(ledger), ledger["banks_accounts"]).select(
        GROUP,
        *named_columns(match_count="bank_count"),
        "account_no",
        "gl_code",
        "company",
        "division",
        "depart",
    )


def receipt_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new receipt's customer name, or the reason it could not be resolved."""
    ledger = Ledger.from_folder(spark, data_dir)
    return with_payee(_build_receipts(ledger), get_paying_customers(ledger)).select(
        GROUP,
        *named_columns(
            acctno="acctno_key", subc="subc_key", match_count="customer_count"
        ),
        "name_count",
        "payee",
        *named_columns(status="customer_status"),
    )


def customer_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to fix in the customer table, with the cause and number of affected receipts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return find_missing_customer_names(
        _build_receipts(ledger), get_paying_customers(ledger)
    )


def receipt_account_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate from each new receipt's home currency to its payment currency."""
    ledger = Ledger.from_folder(spark, data_dir)
    return with_account_rate(
        _build_receipts(ledger), current_rates(ledger["tblconv"])
    ).select(
        GROUP,
        "home_currency",
        *named_columns(account_currency="coalesce(account_currency, '')"),
        "account_factor",
        "account_factor_date",
        *named_columns(rate_status="account_factor_status"),
    )


def payment_invoice_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice conversion factor for each matched payment, with its source and date."""
    return (
        priced_payments(Ledger.from_folder(spark, data_dir))
        .filter("match_problem IS NULL")
        .select(
            "input_row",
            "base_currency",
            "invoice_currency",
            "factor",
            "factor_source",
            "factor_date",
        )
    )


def rejected_payment_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected input rows and return each with its first rejection reason."""
    ledger = Ledger.from_folder(spark, data_dir)
    rejected_df = rejected_rows(ledger["payments"], priced_payments(ledger))
    quarantine_df = write_table(
        rejected_df,
        f"{output or scratch_folder(spark, 'quarantine')}/rejected_payments",
    )
    return quarantine_df.select("input_row", "upload_file", "pay_doc_no", "reason")


def plan_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed line's amounts in the invoice, base and payment currencies."""
    amount_columns = named_columns(
        **_cast_to_double("amount", "netamount", "discount", "account_amount")
    )
    lines_df = _proposed_lines(spark, data_dir)
    return lines_df.select(
        "input_row",
        GROUP,
        "pay_doc_no",
        "c_amount",
        "c_netamount",
        "c_discount",
        *amount_columns,
    )


def plan_payment_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one readable trace per new receipt, listing the invoices it pays and their conversion details."""
    return payment_traces(priced_payments(Ledger.from_folder(spark, data_dir)))


def plan_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full calculation breakdown as one row per proposed line, which scales to receipts of any size."""
    return line_details(priced_payments(Ledger.from_folder(spark, data_dir)))


def already_posted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending payments that appear to have been posted to the ledger already."""
    ledger = Ledger.from_folder(spark, data_dir)
    return find_already_posted(
        standard_payments(ledger["payments"]), ledger["check_line"]
    )


def payments_over_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending payments that would overpay their invoice."""
    return find_overpayments(Ledger.from_folder(spark, data_dir))
