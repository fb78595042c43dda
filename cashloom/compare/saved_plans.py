"""Saved plan format: one record per sheet row, with key columns and an array of the remaining cells as strings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from cashloom.functions.cells import format_cell, value_state
from cashloom.functions.expressions import literal, named_columns
from cashloom.functions.text import is_filled, standard, stripped
from cashloom.operators.joins import union_by_name
from cashloom.sources.exports import conform_table
from cashloom.sources.layouts import SHEET_LAYOUTS
from cashloom.sources.sheets import ROW_NUMBER

COUNTER_SHEET = "COUNTER_UPDATE"


class LedgerSheet(NamedTuple):
    """A sheet's target table and the key expressions that identify a row in both the sheet and the table."""

    table: str
    key: dict[str, str]


LEDGER_SHEETS = {
    "CHECK_HDR": LedgerSheet("check_hdr", {"doc_no": "doc_no"}),
    "CHECK_LINE": LedgerSheet("check_line", {"doc_no": "doc_no", "line": "line"}),
    "ARAP_UPDATE": LedgerSheet(
        "account_ar_ap",
        {
            "doc_no": "doc_no",
            "line": "coalesce(line, 0)",
            "doc_category": standard("doc_category"),
            "acctno": standard("acctno"),
        },
    ),
}


def cell_state(cell: str) -> str:
    """Build SQL for a cell's state: ``NULL`` or ``BLANK`` if recorded, otherwise ``VALUE`` if non-empty.

    Empty cells with no recorded state, as in older plans, are ``EMPTY_UNKNOWN``.
    """
    recorded_state = stripped(f"{cell}.state")
    return f"""CASE WHEN {recorded_state} IN ('NULL', 'BLANK') THEN {recorded_state}
                    WHEN {is_filled(f"{cell}.value")} THEN 'VALUE' ELSE 'EMPTY_UNKNOWN' END"""


def first_cell(name: str) -> str:
    """Build SQL that returns the row's first cell with the given name, or null if there is none."""
    return f"get(filter(cells, cell -> {standard('cell.name')} = {literal(name)}), 0)"


def _cell(field: StructField) -> str:
    value = format_cell(field.name, field.dataType)
    state = value_state(field.name, field.dataType)
    return f"struct('{field.name.upper()}' AS name, {value} AS value, nullif({state}, 'VALUE') AS state)"


def as_saved_plan(sheets: Mapping[str, DataFrame], plan_file: str) -> DataFrame:
    """Convert a plan generated by this library to the saved plan format, so it can be compared or resumed."""
    sheet_dfs = []
    for index, (name, sheet_df) in enumerate(sheets.items()):
        key_columns = (
            LEDGER_SHEETS[name.upper()].key if name.upper() in LEDGER_SHEETS else ()
        )
        cells_sql = ", ".join(
            _cell(field)
            for field in SHEET_LAYOUTS[name].schema
            if field.name not in key_columns
        )
        plan_columns = named_columns(
            plan_row_id=f"{ROW_NUMBER} * {len(sheets)} + {index}",
            plan_file=literal(plan_file),
            sheet=literal(name.upper()),
            output_row_number=f"try_cast({ROW_NUMBER} AS int)",
            cells=f"array({cells_sql})",
        )
        sheet_dfs.append(sheet_df.select(*key_columns, *plan_columns))
    return conform_table(union_by_name(sheet_dfs), "plan_rows")
