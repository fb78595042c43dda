"""Discovery queries over the ledger and catalog tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cashloom.discovery.catalog import (
    find_audited_tables,
    column_inventory,
    compute_write_levels,
)
from cashloom.discovery.changes import TimeWindow, changed_tables, export_changes
from cashloom.discovery.links import (
    estimate_key_overlaps,
    check_referential_integrity,
    summarize_write_order,
)
from cashloom.discovery.profiles import profile_columns
from cashloom.functions.expressions import derive_columns
from cashloom.functions.text import division_key, has_code, standard
from cashloom.operators.merging import diff_snapshots
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_table
from cashloom.sources.scratch import materialize, scratch_folder
from cashloom.sources.store import TableStore

# The window in which a test receipt was entered manually in the source system, between the BEFORE and AFTER snapshots.
TRIAL_WINDOW = TimeWindow(datetime(2026, 7, 22, 13, 15), datetime(2026, 7, 22, 13, 30))
WATCHED_TABLES = (
    "check_hdr",
    "check_line",
    "account_ar_ap",
    "inv_hdr",
    "custvend",
    "tblconv",
)
DOCUMENT_NUMBER_COLUMNS = {
    "account_ar_ap": ("doc_no", "parent_doc_no"),
    "check_hdr": ("doc_no", "crdt_doc_no"),
    "check_line": ("doc_no", "pay_doc_no"),
    "inv_hdr": ("doc_no",),
}


def _tables(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...]
) -> dict[str, DataFrame]:
    ledger = Ledger.from_folder(spark, data_dir)
    ledger.require(*table_names)
    return {name: ledger.stored(name) for name in table_names}


def discover_changed_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: TimeWindow = TRIAL_WINDOW,
) -> DataFrame:
    """Write and return the list of tables that had rows inserted or updated in the window."""
    change_summary = changed_tables(_tables(spark, data_dir, WATCHED_TABLES), window)
    return write_table(
        change_summary, f"{output or scratch_folder(spark, 'changes')}/changed_tables"
    )


def changes_by_user(
    spark: SparkSession, data_dir: str, window: TimeWindow = TRIAL_WINDOW
) -> DataFrame:
    """Summarize the window's changes by user and table, to separate the test transaction from other users' writes."""
    return changed_tables(
        _tables(spark, data_dir, WATCHED_TABLES), window, by_user=True
    )


def export_changed_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: TimeWindow = TRIAL_WINDOW,
) -> DataFrame:
    """Export and return the full rows that were inserted or updated in the window."""
    store = TableStore(spark, output or scratch_folder(spark, "changes"))
    return export_changes(_tables(spark, data_dir, WATCHED_TABLES), window, store)


def diff_counter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters, across all categories, that differ between the BEFORE and AFTER snapshots."""
    counters = derive_columns(
        Ledger.from_folder(spark, data_dir)["counterstbl"],
        doc_category=standard("doc_category"),
        doc_type=standard("doc_type"),
        division_key=division_key("division"),
    )
    before, after = (
        counters.filter(has_code("snapshot_label", label))
        for label in ("BEFORE", "AFTER")
    )
    changes = diff_snapshots(
        before,
        after,
        ["doc_category", "doc_type", "companyno", "division_key"],
        ["counter"],
    )
    return derive_columns(changes, counter_delta="counter_after - counter_before")


def build_column_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the source database's columns, ordered by schema, object and position."""
    inventory = materialize(
        column_inventory(Ledger.from_folder(spark, data_dir)["catalog_entries"])
    )
    sorted_inventory = inventory.orderBy(
        "schema_name", "object_name", "column_position"
    )
    return write_table(
        sorted_inventory,
        f"{output or scratch_folder(spark, 'catalog')}/column_inventory",
    )


def list_audited_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables that support change detection, with their audit columns."""
    return find_audited_tables(Ledger.from_folder(spark, data_dir)["catalog_entries"])


def table_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which the source tables must be written to satisfy their foreign keys."""
    return compute_write_levels(Ledger.from_folder(spark, data_dir)["catalog_entries"])


def infer_table_write_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the write order of headers, lines and balances from their audit timestamps."""
    return summarize_write_order(Ledger.from_folder(spark, data_dir))


def ledger_link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity statistics for each relationship between the ledger's tables."""
    return check_referential_integrity(Ledger.from_folder(spark, data_dir))


def approx_key_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap between document number columns, which can indicate undeclared relationships."""
    return estimate_key_overlaps(
        Ledger.from_folder(spark, data_dir), DOCUMENT_NUMBER_COLUMNS
    )


def profile_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three tables written during posting."""
    return profile_columns(
        _tables(spark, data_dir, ("check_hdr", "check_line", "account_ar_ap"))
    )
