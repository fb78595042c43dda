"""Queries that validate the planning rules against the historical data in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.history.backtests import (
    compute_header_match_rates,
    compute_line_match_rates,
    recompute_lines,
    replay_receipts,
)
from cashloom.history.clean import (
    DEFAULT_COUNT,
    get_clean_receipts,
    write_clean_payments,
)
from cashloom.history.soundness import assess_receipts
from cashloom.sources.ledger import Ledger
from cashloom.sources.schemas import PAYMENT_FIELDS
from cashloom.sources.scratch import scratch_folder


def extract_clean_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = DEFAULT_COUNT,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the lines of the latest clean receipts to the payments table in ``output`` and return them."""
    ledger = Ledger.from_folder(spark, data_dir)
    output = output or scratch_folder(spark, "history")
    return write_clean_payments(ledger, output, count, first_day, last_day).select(
        *PAYMENT_FIELDS.names
    )


def replay_clean_history(
    spark: SparkSession, data_dir: str, count: int | None = None
) -> DataFrame:
    """Replan every clean receipt (or the latest ``count``) as a regression check and return all messages."""
    ledger = Ledger.from_folder(spark, data_dir)
    return replay_receipts(get_clean_receipts(ledger, count), ledger)


def clean_history_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each stored standard receipt that resolve reliably to an invoice and a customer."""
    count_columns = (
        "line_count",
        "iv_line_count",
        "safe_line_count",
        "customer_line_count",
        "subc_count",
    )
    return assess_receipts(Ledger.from_folder(spark, data_dir)).select(
        "doc_no", *count_columns, "has_bank_account"
    )


def clean_history_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored standard receipts that planning could not have produced, with all exclusion reasons."""
    assessed = assess_receipts(Ledger.from_folder(spark, data_dir))
    return assessed.filter("exclusions <> ''").select(
        "doc_no", "check_date", "line_count", "exclusions"
    )


def recompute_posted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the line formulas reproduce each posted invoice line."""
    lines = recompute_lines(Ledger.from_folder(spark, data_dir))
    return lines.select(
        "doc_no", "line", "expected_amount", "expected_netamount", "status"
    )


def mapping_rule_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical match rate for each candidate source of a line's fields."""
    return compute_line_match_rates(Ledger.from_folder(spark, data_dir))


def header_rule_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical match rates of the header rules for payee, accounts, currency state and factor."""
    return compute_header_match_rates(Ledger.from_folder(spark, data_dir))
