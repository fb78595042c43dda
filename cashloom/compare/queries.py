"""Queries that compare the saved plans in a data directory with its ledger."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.compare.cells import Tolerances, compare_ledger_cells
from cashloom.compare.counters import compare_counters
from cashloom.compare.preflight import (
    check_saved_headers,
    validate_cell_types,
    summarize_type_checks,
)
from cashloom.compare.saved_plans import COUNTER_SHEET
from cashloom.compare.summaries import (
    COUNTER_REPORT_COLUMNS,
    summarize_columns,
    summarize_rows,
    write_comparison,
)
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_tables
from cashloom.sources.scratch import scratch_folder

DEFAULT_TOLERANCES = Tolerances()


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = Ledger.from_folder(spark, data_dir)
    return compare_ledger_cells(ledger["plan_rows"], ledger, DEFAULT_TOLERANCES)


def compare_plan_to_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Write the full comparison to ``output`` and return the totals for each ledger sheet."""
    ledger = Ledger.from_folder(spark, data_dir)
    reports = write_comparison(
        ledger["plan_rows"],
        ledger,
        output or scratch_folder(spark, "comparison"),
        tolerances,
    )
    return reports["tables"].filter(f"sheet <> '{COUNTER_SHEET}'")


def validate_saved_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved header has its required fields, and that its totals and factors agree with its lines."""
    return check_saved_headers(Ledger.from_folder(spark, data_dir)["plan_rows"])


def check_plan_against_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check planned columns against their declared type and length, writing invalid cells to ``output/misfits``."""
    ledger = Ledger.from_folder(spark, data_dir)
    cells_df = validate_cell_types(ledger["plan_rows"], ledger["catalog_entries"])
    reports = {
        "misfits": cells_df.filter("reason IS NOT NULL"),
        "columns": summarize_type_checks(cells_df),
    }
    return write_tables(reports, output or scratch_folder(spark, "preflight"))[
        "columns"
    ]


def compare_plan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison status of each planned cell."""
    cells_df = _cells(spark, data_dir).filter("position IS NOT NULL")
    return cells_df.select(
        "plan_row_id", "sheet", "column_name", "output_state", "stored_state", "status"
    )


def compare_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison status of each planned row, with its mismatched and uncertain columns."""
    rows_df = summarize_rows(_cells(spark, data_dir))
    return rows_df.select(
        "plan_row_id",
        "sheet",
        "stored_count",
        "mismatch_columns",
        "uncertain_columns",
        "row_status",
    )


def compare_plan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each planned column matches the ledger, to identify rules that need review."""
    return summarize_columns(_cells(spark, data_dir))


def compare_plan_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each counter's current value matches the value expected by a saved plan."""
    ledger = Ledger.from_folder(spark, data_dir)
    return compare_counters(ledger["plan_rows"], ledger["counterstbl"]).select(
        *COUNTER_REPORT_COLUMNS
    )
