"""Reconciliation jobs for a ledger stored as a folder of tables.

Jobs that write results take an ``output`` folder, which defaults to the session's scratch space.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import named_columns
from cashloom.functions.text import has_code
from cashloom.ledger.keys import RECEIPT_KEY
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.operators.ordered import top_per_group
from cashloom.reconcile import scopes
from cashloom.reconcile.balances import diagnose_balances, explain_differences
from cashloom.reconcile.headers import (
    LINE_SUMS,
    check_headers,
    explain_non_invoice_lines,
)
from cashloom.reconcile.incremental import LOOK_BACK, RESULTS_TABLE, revalidate
from cashloom.reconcile.invoices import compare_invoice_tables
from cashloom.reconcile.lines import adjusted_lines, check_lines
from cashloom.reconcile.report import (
    overview,
    reconcile,
    reconcile_exports,
    status_counts,
)
from cashloom.reconcile.scopes import RecentReceiptFilter
from cashloom.sources.ledger import Ledger, table_path
from cashloom.sources.scratch import scratch_folder
from cashloom.sources.store import TableStore

DEFAULT_RECENT_FILTER = RecentReceiptFilter()
FIRST_HALF_OF_2026 = RecentReceiptFilter(
    first_day=date(2026, 1, 1), last_day=date(2026, 6, 30)
)
LAST_RUN = datetime(2026, 8, 1)


def validate_ledger_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the whole ledger, write the reports, and return row counts by area and status."""
    exports = (
        table_path(data_dir, table)
        for table in ("check_hdr", "check_line", "account_ar_ap")
    )
    return reconcile_exports(
        spark, *exports, output or scratch_folder(spark, "reconciliation")
    )["summary"]


def reconciliation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a read-only health check of the whole ledger, returning one row per area with a count per status."""
    ledger = Ledger.from_folder(spark, data_dir)
    return overview(
        status_counts(
            reconcile(
                ledger["check_hdr"], ledger["check_line"], ledger["account_ar_ap"]
            )
        )
    )


def validate_recent_receipts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recent: RecentReceiptFilter = DEFAULT_RECENT_FILTER,
) -> DataFrame:
    """Reconcile the most recent receipts, write the reports, and return each header's validation result."""
    ledger = Ledger.from_folder(spark, data_dir)
    selection = scopes.select_receipts(ledger, scopes.recent_scope(ledger, recent))
    reports = scopes.reconcile_selection(
        selection, output or scratch_folder(spark, "reconciliation")
    )
    invoice_counts = selection.per_receipt(
        selection.invoices.select(*named_columns(pay_doc_no="doc_no")), "invoice_count"
    )
    headers = lookup_join(
        reports["headers"], invoice_counts, ["doc_no"], counts=["invoice_count"]
    )
    return headers.select(
        "doc_no", "check_date", "iv_line_count", "invoice_count", "status"
    )


def validate_listed_receipts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    doc_nos: str | None = None,
) -> DataFrame:
    """Reconcile the receipts in the comma-separated ``doc_nos``, defaulting to those in saved plans.

    Writes the reports and returns the ledger row counts for each listed receipt.
    """
    ledger = Ledger.from_folder(spark, data_dir)
    if doc_nos is None:
        scope = (
            ledger["plan_rows"]
            .filter(f"{has_code('sheet', 'CHECK_HDR')} AND doc_no IS NOT NULL")
            .select("doc_no")
        )
    else:
        scope = scopes.listed_scope(spark, doc_nos)
    selection = scopes.select_receipts(ledger, scope, allow_empty=True)
    reports = scopes.reconcile_selection(
        selection, output or scratch_folder(spark, "reconciliation")
    )
    partial_counts = union_by_name(
        [
            selection.scope,
            selection.headers.select("doc_no", *named_columns(header_count="1")),
            selection.lines.select("doc_no", *named_columns(line_count="1")),
            reports["lines"].select("doc_no", *named_columns(iv_line_count="1")),
            reports["lines"]
            .filter("status = 'MISMATCH'")
            .select("doc_no", *named_columns(mismatch_line_count="1")),
            selection.per_receipt(selection.history, "history_line_count"),
        ]
    )
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in partial_counts.columns
        if name != "doc_no"
    }
    return partial_counts.groupBy("doc_no").agg(*named_columns(**count_exprs))


def select_validation_scopes(
    spark: SparkSession, data_dir: str, recent: RecentReceiptFilter = FIRST_HALF_OF_2026
) -> DataFrame:
    """Return the most recent same-currency and cross-currency receipts in a period, ranked within each mode."""
    ledger = Ledger.from_folder(spark, data_dir)
    candidates = scopes.candidate_headers(ledger, recent).filter(
        "currency_mode IS NOT NULL"
    )
    ranked = top_per_group(
        candidates, ["currency_mode"], scopes.newest_first(), recent.count, "place"
    )
    return ranked.select("currency_mode", "place", "doc_no", "check_date")


def revalidate_changed_receipts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = LAST_RUN,
    run_time: datetime | None = None,
    look_back_days: int = LOOK_BACK.days,
) -> DataFrame:
    """Revalidate receipts changed since the last run, and return the results table stored at ``output``."""
    store = TableStore(spark, output or scratch_folder(spark, "verdicts"))
    ledger = Ledger.from_folder(spark, data_dir)
    revalidate(
        ledger, store, since, run_time or datetime.now(), timedelta(days=look_back_days)
    )
    return store.read(RESULTS_TABLE)


def validate_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each stored line."""
    ledger = Ledger.from_folder(spark, data_dir)
    return check_lines(
        ledger["check_line"], ledger["check_hdr"], ledger["account_ar_ap"]
    ).select(
        *RECEIPT_KEY,
        "line",
        "header_count",
        "balance_count",
        "c_discount_diff",
        "discount_diff",
        "status",
        "errors",
    )


def nonzero_line_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored lines with a nonzero discrepancy or original-amount field."""
    return adjusted_lines(Ledger.from_folder(spark, data_dir)["check_line"])


def receipt_header_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored header's differences from its line totals, and the factors implied by its amounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return check_headers(ledger["check_hdr"], ledger["check_line"]).select(
        *RECEIPT_KEY,
        "line_count",
        "pay_doc_categories",
        *(f"{column}_diff" for column in LINE_SUMS),
        "expected_account_factor",
        "expected_curency_factor",
    )


def classify_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failed checks for each stored header."""
    ledger = Ledger.from_folder(spark, data_dir)
    headers = check_headers(ledger["check_hdr"], ledger["check_line"])
    return headers.select(*RECEIPT_KEY, "has_lines", "failed_checks", "status")


def explain_out_of_scope_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt with advances or miscellaneous lines, report whether its header total includes them."""
    ledger = Ledger.from_folder(spark, data_dir)
    return explain_non_invoice_lines(ledger["check_hdr"], ledger["check_line"])


def diagnose_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each balance row's paid totals with its full payment history."""
    ledger = Ledger.from_folder(spark, data_dir)
    return diagnose_balances(ledger["account_ar_ap"], ledger["check_line"]).select(
        "doc_no",
        "doc_category",
        "acctno",
        "payment_line_count",
        "paid_diff",
        "c_paid_diff",
        "status",
    )


def reconcile_invoice_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each invoice's balance row and invoice header match on number, totals and currency."""
    ledger = Ledger.from_folder(spark, data_dir)
    return compare_invoice_tables(ledger["account_ar_ap"], ledger["inv_hdr"])


def explain_review_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause of each mismatch between an invoice and its payment history."""
    ledger = Ledger.from_folder(spark, data_dir)
    return explain_differences(ledger["account_ar_ap"], ledger["check_line"])
