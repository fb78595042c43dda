"""A writable copy of the ledger's tables for posting. The source tables are never modified."""

from pyspark.sql import DataFrame

from cashloom.sources.ledger import Ledger
from cashloom.sources.store import TableStore

POSTED_TABLES = ("check_hdr", "check_line", "account_ar_ap", "counterstbl")


def open_working_copy(
    ledger: Ledger, root: str, tables: tuple[str, ...] = POSTED_TABLES
) -> TableStore:
    """Open the store at ``root``, initializing missing tables from the ledger, by reference where possible."""
    store = TableStore(ledger.spark, root)
    missing_tables = [table for table in tables if table not in store]
    ledger.require(*missing_tables)
    for table in missing_tables:
        if path := ledger.plain_path(table):
            store.link(table, path, ledger.stored(table).schema)
        else:
            store.replace(table, ledger.stored(table))
    return store


def as_ledger(store: TableStore, ledger: Ledger) -> Ledger:
    """Return the ledger with the working copy's changes applied, for planning the next batch or for validation."""
    overrides: dict[str, DataFrame] = {
        table: store.read(table) for table in POSTED_TABLES if table in store
    }
    return ledger.with_tables(**overrides)
