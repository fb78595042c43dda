"""Resume posting saved plans by inserting only the rows missing from the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from cashloom.compare.saved_plans import cell_state
from cashloom.functions.cells import parse_cell
from cashloom.functions.expressions import (
    derive_columns,
    literal,
    literals,
    named_columns,
)
from cashloom.functions.text import standard
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.sources.exports import align_to_schema
from cashloom.sources.layouts import SHEET_LAYOUTS
from cashloom.sources.scratch import materialize
from cashloom.sources.store import TableStore

# Key columns of each table that a saved plan inserts into, headers first.
RESUMED_TABLES = {"check_hdr": ("doc_no",), "check_line": ("doc_no", "line")}
_RECORD_KEY = ("table_name", "doc_no", "key_line")


def resume_posting(plan_rows: DataFrame, store: TableStore) -> DataFrame:
    """Insert saved headers and lines missing from the working copy, and return the ``action`` for each row.

    Also appends to ``rejected_plan_rows`` and ``unreadable_cells``. Unparseable cells are inserted as null.
    """
    actions = materialize(_assign_actions(plan_rows, store))
    inserts, parse_errors = {}, []
    for table, key in RESUMED_TABLES.items():
        schema = store.read(table).schema
        fields = [
            field
            for field in schema
            if field.name in SHEET_LAYOUTS[table].schema.names and field.name not in key
        ]
        pivoted = _pivot_cells(
            actions.filter(f"action = 'INSERTED' AND table_name = '{table}'"),
            table,
            fields,
        )
        typed = derive_columns(
            pivoted,
            **{field.name: parse_cell(field.name, field.dataType) for field in fields},
        )
        inserts[table] = align_to_schema(typed.drop("plan_row_id"), schema)
        parse_errors.append(_unparseable_cells(pivoted, fields))

    rejected = actions.filter("action = 'REJECTED'").select(*plan_rows.columns)
    if "rejected_plan_rows" in store:
        rejected = rejected.join(
            store.read("rejected_plan_rows"), "plan_row_id", "left_anti"
        )
    store.append("check_hdr", inserts.pop("check_hdr"))
    store.append_all(
        inserts
        | {
            "rejected_plan_rows": rejected,
            "unreadable_cells": union_by_name(parse_errors),
        }
    )
    store.commit()
    return actions.select(
        "plan_row_id", "sheet", "doc_no", "line", "stored_count", "action"
    )


def _assign_actions(plan_rows: DataFrame, store: TableStore) -> DataFrame:
    def with_record_key(df: DataFrame, table_name: str) -> DataFrame:
        line_expr = "line" if "line" in df.columns else "NULL"
        return derive_columns(
            df,
            table_name=table_name,
            key_line=f"if(table_name = 'check_line', {line_expr}, 0L)",
        )

    sheets = literals(table.upper() for table in RESUMED_TABLES)
    saved_rows = with_record_key(
        plan_rows.filter(f"{standard('sheet')} IN ({sheets})"),
        f"lower({standard('sheet')})",
    )
    stored_keys = [
        with_record_key(store.read(table), literal(table)).select(*_RECORD_KEY)
        for table in RESUMED_TABLES
    ]
    key_stats = (
        union_by_name([saved_rows.select(*_RECORD_KEY, "plan_row_id"), *stored_keys])
        .groupBy(*_RECORD_KEY)
        .agg(
            *named_columns(
                stored_count="count_if(plan_row_id IS NULL)",
                first_id="min(plan_row_id)",
            )
        )
    )
    actions = derive_columns(
        lookup_join(
            saved_rows,
            key_stats.filter("first_id IS NOT NULL"),
            _RECORD_KEY,
            counts=["stored_count"],
        ),
        action="""CASE WHEN doc_no IS NULL OR key_line IS NULL THEN 'REJECTED'
                       WHEN stored_count > 0 THEN 'ALREADY_STORED'
                       WHEN plan_row_id > first_id THEN 'DUPLICATE'
                       ELSE 'INSERTED' END""",
    )
    return derive_columns(
        actions, cells="if(action IN ('REJECTED', 'INSERTED'), cells, NULL)"
    )


def _pivot_cells(
    saved_rows: DataFrame, table: str, fields: Sequence[StructField]
) -> DataFrame:
    """Pivot cells into one string column per field, using the first matching cell or else the table's default."""
    text_expr = f"CASE {cell_state('cell')} WHEN 'VALUE' THEN cell.value WHEN 'BLANK' THEN '' END"
    cell_arrays = derive_columns(
        saved_rows,
        names=f"transform(cells, cell -> {standard('cell.name')})",
        texts=f"transform(cells, cell -> {text_expr})",
    )

    def build_cell_expr(column: str) -> str:
        position = f"array_position(names, '{column.upper()}')"
        default = literal(SHEET_LAYOUTS[table].defaults.get(column))
        return f"if({position} > 0, get(texts, int({position}) - 1), string({default}))"

    cell_columns = named_columns(
        **{field.name: build_cell_expr(field.name) for field in fields}
    )
    return cell_arrays.select("plan_row_id", *RESUMED_TABLES[table], *cell_columns)


def _unparseable_cells(pivoted: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    checks = (
        f"struct('{field.name.upper()}' AS column_name, {field.name} AS cell,"
        f" {field.name} <> '' AND {parse_cell(field.name, field.dataType)} IS NULL AS unreadable)"
        for field in fields
        if not isinstance(field.dataType, StringType)
    )
    cells = pivoted.selectExpr("plan_row_id", f"inline(array({', '.join(checks)}))")
    return cells.filter("unreadable").drop("unreadable")
