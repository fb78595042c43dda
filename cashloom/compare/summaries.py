"""Aggregate cell comparison results by row, column and sheet, and write the reports."""

from pyspark.sql import DataFrame

from cashloom.compare.cells import (
    ROW_COLUMNS,
    STATUSES,
    Tolerances,
    compare_ledger_cells,
)
from cashloom.compare.counters import compare_counters, compare_counter_cells
from cashloom.functions.expressions import derive_columns, literals, named_columns
from cashloom.operators.joins import count_by, union_by_name
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_tables

COUNTER_REPORT_COLUMNS = (
    "plan_row_id",
    "role",
    "counter_after",
    "stored_count",
    "stored_counter",
    "status",
)

_STATUS_COUNT_COLUMNS = {f"{status.lower()}_cells": status for status in STATUSES}
_ROW_STATUS = """CASE WHEN mismatch_cells + row_not_found_cells + row_not_unique_cells > 0 THEN 'MISMATCH'
                      WHEN empty_state_unknown_cells > 0 THEN 'EMPTY_STATE_UNKNOWN'
                      ELSE 'MATCH' END"""


def _collect_columns_with_status(*statuses: str) -> str:
    """Build an aggregate expression listing the columns with any of the given statuses, in cell order.

    ``collect_list`` is bounded here: each group holds the cells of one plan row, which came from a single array.
    """
    collect_expr = f"collect_list(if(status IN ({literals(statuses)}), struct(position, column_name), NULL))"
    return f"array_join(sort_array({collect_expr}).column_name, ', ')"


def summarize_rows(cells_df: DataFrame) -> DataFrame:
    """Return the cell counts, mismatched and uncertain columns, and ``row_status`` for each plan row.

    Nearly all cells match, so matches are pre-aggregated to a count per row and only the rest are collected.
    """
    detail_exprs = {
        name: f"if(status = 'MATCH', NULL, {name})"
        for name in ("position", "column_name")
    }
    counts_df = count_by(
        derive_columns(cells_df, **detail_exprs),
        [*ROW_COLUMNS, "status", *detail_exprs],
        "cells",
    )
    summary_df = counts_df.groupBy(*ROW_COLUMNS).agg(
        *named_columns(
            **{
                name: f"sum(if(status = '{status}', cells, 0))"
                for name, status in _STATUS_COUNT_COLUMNS.items()
            },
            mismatch_columns=_collect_columns_with_status(
                "MISMATCH", "ROW_NOT_FOUND", "ROW_NOT_UNIQUE"
            ),
            uncertain_columns=_collect_columns_with_status("EMPTY_STATE_UNKNOWN"),
            output_only_columns=_collect_columns_with_status("OUTPUT_ONLY_COLUMN"),
        )
    )
    return derive_columns(summary_df, row_status=_ROW_STATUS)


def summarize_columns(cells_df: DataFrame) -> DataFrame:
    """Count cells by status for each sheet and column."""
    count_exprs = {
        name: f"count_if(status = '{status}')"
        for name, status in _STATUS_COUNT_COLUMNS.items()
    }
    return (
        cells_df.filter("position IS NOT NULL")
        .groupBy("sheet", "column_name")
        .agg(*named_columns(**count_exprs))
    )


def summarize_tables(row_summary_df: DataFrame) -> DataFrame:
    """Count cells and rows by status for each sheet, from the output of ``summarize_rows``."""
    return row_summary_df.groupBy("sheet").agg(
        *named_columns(
            **{name: f"sum({name})" for name in _STATUS_COUNT_COLUMNS},
            output_rows="count(*)",
            matched_rows="count_if(row_status = 'MATCH')",
            mismatch_rows="count_if(row_status = 'MISMATCH')",
            uncertain_rows="count_if(row_status = 'EMPTY_STATE_UNKNOWN')",
        )
    )


def write_comparison(
    plan_rows_df: DataFrame, ledger: Ledger, output: str, tolerances: Tolerances
) -> dict[str, DataFrame]:
    """Compare the sheets present in the plans; write ``cells``, ``counters``, ``rows``, ``columns`` and ``tables``."""
    counters_df = compare_counters(plan_rows_df, ledger["counterstbl"])
    cells_df = union_by_name(
        [
            compare_ledger_cells(plan_rows_df, ledger, tolerances),
            compare_counter_cells(counters_df, tolerances),
        ]
    )
    reports = write_tables(
        {"cells": cells_df, "counters": counters_df.select(*COUNTER_REPORT_COLUMNS)},
        output,
    )
    cells_df = reports["cells"]
    reports |= write_tables(
        {"rows": summarize_rows(cells_df), "columns": summarize_columns(cells_df)},
        output,
    )
    return reports | write_tables({"tables": summarize_tables(reports["rows"])}, output)
