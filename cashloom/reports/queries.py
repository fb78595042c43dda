"""Entry points for running reports on a ledger stored as a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.ledger.rates import current_rates
from cashloom.reports.estimates import (
    audit_sample,
    monthly_activity,
    residual_quantiles,
)
from cashloom.reports.families import (
    adjustment_rollup,
    invoice_clusters,
    reversal_roots,
)
from cashloom.reports.receivables import (
    ageing,
    cash_by_scenario,
    payment_history,
    revaluation,
)
from cashloom.sources.ledger import Ledger

PERIOD_END = date(2026, 8, 31)


def open_invoice_ageing(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """What each customer still owes, by how long it is overdue."""
    return ageing(Ledger.from_folder(spark, data_dir)["account_ar_ap"], as_of)


def revalue_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the foreign exchange exposure of open invoices by valuing them at booked and current rates."""
    ledger = Ledger.from_folder(spark, data_dir)
    return revaluation(ledger["account_ar_ap"], current_rates(ledger["tblconv"]))


def invoice_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's running payment totals by day."""
    return payment_history(Ledger.from_folder(spark, data_dir)["check_line"])


def currency_scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash received by month, bank, currency and conversion scenario."""
    return cash_by_scenario(Ledger.from_folder(spark, data_dir)["check_hdr"])


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of invoices and receipts, each of which can be reconciled independently."""
    return invoice_clusters(Ledger.from_folder(spark, data_dir)["check_line"])


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal and re-entry back to its original receipt."""
    return reversal_roots(Ledger.from_folder(spark, data_dir)["check_hdr"])


def invoice_adjustment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjusted invoice's net total after its credit memos, including nested memos."""
    return adjustment_rollup(Ledger.from_folder(spark, data_dir)["account_ar_ap"])


def approx_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying customers and paid invoices per company and month."""
    return monthly_activity(Ledger.from_folder(spark, data_dir)["check_line"])


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of header-versus-line differences to help choose reconciliation tolerances."""
    ledger = Ledger.from_folder(spark, data_dir)
    return residual_quantiles(ledger["check_hdr"], ledger["check_line"])


def sample_receipts_for_audit(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible stratified sample of receipts for manual audit."""
    return audit_sample(Ledger.from_folder(spark, data_dir)["check_hdr"], size, seed)
