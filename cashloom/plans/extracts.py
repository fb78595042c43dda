"""Extract the subset of each reference table needed by one batch of payments."""

from pyspark.sql import DataFrame

from cashloom.errors import ReadBackMismatchError
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import filled, filled_currency, invoice_number
from cashloom.ledger.counters import IS_LIVE, ROLE_EXPR
from cashloom.ledger.invoices import with_invoice
from cashloom.ledger.keys import DEFAULT_CURRENCY, IS_INVOICE_ROW
from cashloom.ledger.parties import IS_CUSTOMER
from cashloom.operators.joins import semi_join, lookup_join, union_by_name
from cashloom.operators.merging import find_checksum_mismatches
from cashloom.operators.ordered import running_totals
from cashloom.plans.payments import GROUP, standard_payments
from cashloom.plans.receipts import INPUT_AGGREGATES, group_receipts
from cashloom.sources.ledger import Ledger, table_path
from cashloom.sources.outputs import write_table, write_tables
from cashloom.sources.schemas import REFERENCE_TABLES
from cashloom.sources.scratch import materialize
from cashloom.sources.sheets import ROW_NUMBER, read_sheet, row_number_at, write_sheet


def _filter_by_values(
    df: DataFrame, value_expr: str, *value_dfs: DataFrame
) -> DataFrame:
    """Return the unmodified rows whose ``value_expr`` occurs in any of the single-column ``value_dfs``."""
    values = union_by_name(value_df.toDF("_value") for value_df in value_dfs)
    return semi_join(derive_columns(df, _value=value_expr), values, ["_value"]).drop(
        "_value"
    )


def write_reference_extracts(ledger: Ledger, output_path: str) -> dict[str, DataFrame]:
    """Write the rows of the six reference tables that the ledger's payments need.

    ``output_path`` becomes a standalone folder of tables, so a small batch can be checked against it
    repeatedly without rescanning the full ledger.
    """
    ledger.require("payments", *REFERENCE_TABLES)
    payments = standard_payments(ledger["payments"])
    source_tables = {name: ledger.stored(name) for name in REFERENCE_TABLES}
    invoice_rows = source_tables["account_ar_ap"].filter(IS_INVOICE_ROW)
    invoices = write_table(
        _filter_by_values(
            invoice_rows,
            invoice_number("user_doc"),
            payments.selectExpr("nullif(invoice_number, '')"),
        ),
        table_path(output_path, "account_ar_ap"),
    )

    base_currencies = invoices.select(
        *named_columns(code=filled_currency("curency_base"))
    )
    fallback_currency = base_currencies.selectExpr(
        f"if(count(code) = 0, '{DEFAULT_CURRENCY}', NULL)"
    )
    base_rates = _filter_by_values(
        source_tables["tblconv"],
        filled_currency("fr_code"),
        base_currencies,
        fallback_currency,
    )
    target_currencies = payments.select("paid_currency"), invoices.selectExpr(
        filled_currency("curency_conv")
    )

    other_extracts = {
        "inv_hdr": _filter_by_values(
            source_tables["inv_hdr"], "doc_no", invoices.select("doc_no")
        ),
        "banks_accounts": _filter_by_values(
            source_tables["banks_accounts"],
            filled("bank_id"),
            payments.select("bank_id"),
        ),
        "custvend": _filter_by_values(
            source_tables["custvend"].filter(IS_CUSTOMER),
            filled("acctno"),
            payments.select("acctno"),
        ),
        "tblconv": _filter_by_values(
            base_rates, filled_currency("to_code"), *target_currencies
        ),
        "counterstbl": source_tables["counterstbl"].filter(
            f"{IS_LIVE} AND {ROLE_EXPR} IS NOT NULL"
        ),
    }
    return {"account_ar_ap": invoices} | write_tables(
        other_extracts, output_path, suffix=".parquet"
    )


def write_invoice_sheet(ledger: Ledger, output_path: str) -> None:
    """Export each payment's invoice row as delimited text, in plan order, and verify the round trip by checksum."""
    payments = standard_payments(ledger["payments"])
    balances = ledger.stored("account_ar_ap")
    receipts = group_receipts(payments, INPUT_AGGREGATES).select(GROUP, "first_row")
    matched_payments = lookup_join(
        with_invoice(payments, balances, balances.columns).filter("match_count = 1"),
        receipts,
        [GROUP],
    )
    plan_order = ["first_row", "input_row"]
    ordered = running_totals(
        matched_payments.select(*plan_order, "invoice"), [], plan_order, "place"
    )
    sheet = materialize(ordered).selectExpr(
        f"{row_number_at('place')} AS {ROW_NUMBER}", "invoice.*"
    )
    write_sheet(sheet, output_path)
    if find_checksum_mismatches(
        {"sheet": (sheet, read_sheet(ledger.spark, output_path, sheet.schema))}
    ):
        raise ReadBackMismatchError(
            f"the sheet in {output_path} does not read back as it was written"
        )
