"""Detect the rows the source system wrote during a test transaction, using audit timestamps."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cashloom.errors import InvalidScopeError
from cashloom.functions.expressions import literal, named_columns, quoted
from cashloom.functions.records import as_json
from cashloom.functions.text import standard
from cashloom.operators.joins import union_by_name
from cashloom.sources.exports import normalise_column_names
from cashloom.sources.store import TableStore

# Maps each audit timestamp column to the column that records who made the change.
AUDIT_COLUMNS = {"added_dte": "added_usr", "updated_dte": "updated_usr"}
SYSTEM_PREFIX = "sys"


@dataclass(frozen=True)
class TimeWindow:
    """A time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.end < self.start:
            raise InvalidScopeError("the window ends before it starts")

    def holds(self, timestamp: str) -> str:
        """Return a SQL predicate that checks whether ``timestamp`` is within the window."""
        return f"({timestamp} >= {literal(self.start)} AND {timestamp} <= {literal(self.end)})"

    @property
    def name(self) -> str:
        """The window formatted as a directory name."""
        return f"{self.start.isoformat()}_{self.end.isoformat()}".replace(":", "")


def load_base_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Load every table of a database in the Spark catalog. Views are excluded because they store no data."""
    table_names = (
        table.name
        for table in spark.catalog.listTables(database)
        if table.tableType in ("MANAGED", "EXTERNAL")
    )
    return {name: spark.table(f"{database}.{quoted(name)}") for name in table_names}


def find_changed_rows(tables: Mapping[str, DataFrame], window: TimeWindow) -> DataFrame:
    """Return one row per source row and audit timestamp in the window, with the full row as ``row_json``.

    The tables may have any schema. System tables and tables without an audit column are skipped.
    Each table is scanned once, with the window filter pushed down to the scan.
    """
    change_dfs = []
    for name, df in tables.items():
        df = normalise_column_names(df)
        audit_columns = [column for column in AUDIT_COLUMNS if column in df.columns]
        if audit_columns and not name.lower().startswith(SYSTEM_PREFIX):
            change_dfs.append(
                _find_table_changes(name.lower(), df, audit_columns, window)
            )
    if not change_dfs:
        raise InvalidScopeError("none of the tables has an audit column")
    return union_by_name(change_dfs)


def _find_table_changes(
    table_name: str, df: DataFrame, audit_columns: list[str], window: TimeWindow
) -> DataFrame:
    def build_change_struct(column: str) -> str:
        changed_by = (
            standard(AUDIT_COLUMNS[column])
            if AUDIT_COLUMNS[column] in df.columns
            else "''"
        )
        changed_at = f"CAST({column} AS timestamp_ntz)"
        return f"struct('{column}' AS audit_column, {changed_at} AS changed_at, {changed_by} AS changed_by)"

    changed_rows = df.filter(" OR ".join(map(window.holds, audit_columns))).select(
        *named_columns(
            table_name=literal(table_name),
            record_id=standard(f"string({quoted(df.columns[0])})"),
            row_json=as_json(df.columns),
            changes=f"array({', '.join(map(build_change_struct, audit_columns))})",
        )
    )
    changes = changed_rows.selectExpr("*", "inline(changes)").filter(
        window.holds("changed_at")
    )
    return changes.select(
        "table_name",
        "audit_column",
        "record_id",
        "changed_at",
        "changed_by",
        "row_json",
    )


def changed_tables(
    tables: Mapping[str, DataFrame], window: TimeWindow, *, by_user: bool = False
) -> DataFrame:
    """Return the window's change count and first and last change time per table, audit column and optionally user."""
    group_keys = (
        ["changed_by", "table_name", "audit_column"]
        if by_user
        else ["table_name", "audit_column"]
    )
    return (
        find_changed_rows(tables, window)
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                row_count="count(*)",
                first_change="min(changed_at)",
                last_change="max(changed_at)",
            )
        )
    )


def export_changes(
    tables: Mapping[str, DataFrame], window: TimeWindow, store: TableStore
) -> DataFrame:
    """Write the changed rows to the store as table ``window.name``, partitioned by table name and audit column.

    Overwrites any previous export of the same window. Exports of other windows are unaffected.
    """
    store.replace(
        window.name,
        find_changed_rows(tables, window),
        partition_by=["table_name", "audit_column"],
    )
    store.commit()
    return store.read(window.name)
