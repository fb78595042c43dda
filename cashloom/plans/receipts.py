"""Aggregate each payment group into a new receipt and enrich it from the reference tables.

Every aggregate here uses a small, fixed-size buffer, so receipts of any size can be partially
aggregated map-side. Spark prunes the aggregates that a query does not use.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import first_non_null, has_multiple_values
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import division_key
from cashloom.ledger.keys import DEFAULT_CURRENCY
from cashloom.ledger.parties import (
    CUSTOMER_KEY,
    build_bank_lookup,
    get_customer_names,
    build_customer_lookup,
)
from cashloom.ledger.rates import with_rate
from cashloom.operators.joins import count_by, semi_join, lookup_join
from cashloom.plans.payments import GROUP

# Header fields entered on every payment line, keyed by the name used in error messages.
ENTERED_FIELDS = {
    "BANK_ID": "bank_id",
    "ACCOUNT_CURRENCY": "typed_currency",
    "CHECK_DATE": "check_date",
    "ACCTNO_INPUT": "nullif(acctno, '')",
    "NOTE": "note",
}


def _input_error_expr(field_name: str, expr: str) -> str:
    missing_error = "NULL" if field_name == "NOTE" else f"'MISSING_{field_name}'"
    return f"CASE WHEN {has_multiple_values(expr)} THEN 'INCONSISTENT_{field_name}' WHEN min({expr}) IS NULL THEN {missing_error} END"


# Aggregates over the output of ``standard_payments``.
INPUT_AGGREGATES = {
    "first_row": "min(input_row)",
    "payment_count": "count(*)",
    "bank_id": first_non_null("bank_id"),
    "account_currency": first_non_null("paid_currency"),
    "check_date": first_non_null("check_date"),
    "acctno": first_non_null(ENTERED_FIELDS["ACCTNO_INPUT"]),
    "note": first_non_null("note"),
    "input_problems": f"array({', '.join(_input_error_expr(name, expr) for name, expr in ENTERED_FIELDS.items())})",
}

# Aggregates over the output of ``payments_with_invoices``.
INVOICE_AGGREGATES = INPUT_AGGREGATES | {
    "matched_count": "count(pay_doc_no)",
    "home_currency": f"coalesce(min(invoice_base), '{DEFAULT_CURRENCY}')",
    "subc": first_non_null("invoice_subc"),
    "companyno": first_non_null("invoice.companyno"),
    "invoice_division": first_non_null("invoice_division"),
    "invoice_depart": first_non_null("invoice_depart"),
    "mixed_subc": has_multiple_values("invoice_subc"),
    "mixed_companyno": has_multiple_values("invoice.companyno"),
}


def select_invoice_aggregates(*names: str) -> dict[str, str]:
    """Return a subset of ``INVOICE_AGGREGATES``, for payments saved without the columns the other aggregates need."""
    return {name: INVOICE_AGGREGATES[name] for name in names}


def group_receipts(payments_df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Group payments into one row per new receipt using the given aggregates."""
    return payments_df.groupBy(GROUP).agg(*named_columns(**aggregates))


def with_account_rate(receipts_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add ``account_factor``, the current exchange rate from the home currency to the payment currency."""
    return with_rate(
        receipts_df, rates_df, "home_currency", "account_currency", "account_factor"
    )


def with_bank_account(receipts_df: DataFrame, bank_accounts_df: DataFrame) -> DataFrame:
    """Add the receiving bank account and its company, division and department, falling back to the invoice values.

    The department is omitted for receipts aggregated without ``invoice_depart``.
    """
    org_unit_columns = [
        name
        for name in ("division", "depart")
        if f"invoice_{name}" in receipts_df.columns
    ]
    bank_lookup_df = build_bank_lookup(bank_accounts_df).withColumnsRenamed(
        {"bank_id": "bank_key", "account_currency": "currency_key"}
    )
    keyed_df = derive_columns(
        receipts_df,
        bank_key="coalesce(bank_id, '')",
        currency_key="coalesce(account_currency, '')",
    )
    return derive_columns(
        lookup_join(keyed_df, bank_lookup_df, ["bank_key", "currency_key"]),
        bank_count="coalesce(bank_count, 0)",
        account_no="bank.account_no",
        gl_code="bank.gl_code",
        company="coalesce(nullif(bank.company, ''), string(companyno))",
        **{
            name: f"coalesce(nullif(bank.{name}, ''), invoice_{name}, bank.{name})"
            for name in org_unit_columns
        },
        scope_division=division_key(
            "if(bank.division <> '', bank.division, invoice_division)"
        ),
    ).drop("bank", "bank_key", "currency_key", "invoice_division", "invoice_depart")


def find_conflicting_payee_names(
    receipts_df: DataFrame, parties_df: DataFrame
) -> DataFrame:
    """Return one row per candidate name for each account and sub-account whose receipts have an ambiguous payee."""
    ambiguous_keys_df = receipts_df.filter("name_count > 1").select(
        *named_columns(acctno="acctno_key", subc="subc_key")
    )
    names_df = semi_join(
        get_customer_names(parties_df).filter("name IS NOT NULL"),
        ambiguous_keys_df,
        CUSTOMER_KEY,
    )
    return count_by(names_df, [*CUSTOMER_KEY, "name"], "row_count")


def with_payee(receipts_df: DataFrame, parties_df: DataFrame) -> DataFrame:
    """Add the customer name as ``payee`` and the lookup outcome as ``customer_status``."""
    customer_lookup_df = build_customer_lookup(parties_df).withColumnsRenamed(
        {"acctno": "acctno_key", "subc": "subc_key"}
    )
    keyed_df = derive_columns(
        receipts_df, acctno_key="coalesce(acctno, '')", subc_key="coalesce(subc, '')"
    )
    return derive_columns(
        lookup_join(
            keyed_df,
            customer_lookup_df,
            ["acctno_key", "subc_key"],
            counts=["customer_count", "name_count"],
        ),
        customer_status="""CASE WHEN customer_count = 0 THEN 'NO_MATCH'
                                WHEN payee IS NULL THEN 'MULTIPLE_NAMES'
                                WHEN customer_count = 1 THEN 'UNIQUE_ROW'
                                ELSE 'DUPLICATE_ROWS_SAME_NAME' END""",
    )
