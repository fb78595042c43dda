"""Exchange rate and counter reports over a directory of ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.ledger.counters import COUNTER_KEY, get_live_counters
from cashloom.ledger.number_audits import (
    check_counters_against_ledger,
    reconcile_issued_numbers,
    find_sequence_anomalies,
)
from cashloom.ledger.rates import current_rates
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_table
from cashloom.sources.scratch import scratch_folder


def current_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate that new receipts would use for each currency pair."""
    return current_rates(Ledger.from_folder(spark, data_dir)["tblconv"])


def live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per counter, flagging counters whose stored rows conflict."""
    return get_live_counters(Ledger.from_folder(spark, data_dir)["counterstbl"]).drop(
        "counter_source"
    )


def counters_behind_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counters that would issue numbers already used by stored documents."""
    return check_counters_against_ledger(Ledger.from_folder(spark, data_dir))


def audit_snapshot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the numbers issued between the BEFORE and AFTER snapshots against stored documents."""
    return reconcile_issued_numbers(
        Ledger.from_folder(spark, data_dir), "BEFORE", "AFTER"
    )


def check_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped and reused check numbers, which need an explanation in audits."""
    return find_sequence_anomalies(Ledger.from_folder(spark, data_dir)["check_hdr"])
